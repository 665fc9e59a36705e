"""Column-level functions: value parsing, bar cleaning, display encoding."""

from tidewater.functions.cleaning import clean_bars
from tidewater.functions.values import finite, nan_if_missing, parse_number, utc_from_text

__all__ = ["clean_bars", "finite", "nan_if_missing", "parse_number", "utc_from_text"]
