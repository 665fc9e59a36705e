"""DataFrame -> DataFrame operators: resampling, series windows, features, joins, exploration."""
