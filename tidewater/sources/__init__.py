"""Feed parsers and the layered table store."""
