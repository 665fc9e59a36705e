"""Bar cleaning for the silver layer: bad values are marked NaN, rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import nan, nan_if_missing

PRICE_COLUMNS = ("open", "high", "low", "close")


def invalid_range(high, low):
    """``high < low or low < 0``, where any comparison with NaN or null is false."""
    h, l = F.col(high), F.col(low)
    known = ~F.isnan(h) & ~F.isnan(l) & h.isNotNull() & l.isNotNull()
    return F.coalesce((known & (h < l)) | ((~F.isnan(l)) & (l < 0)), F.lit(False))


def clean_bars(df: DataFrame, value_columns: list[str] | None = None) -> DataFrame:
    """Clean OHLC(V) bars in the silver order of rules.

    1. In every value column (default: open, high, low, close, volume and any other
       double column present), null and +/-infinity become NaN.
    2. If ``high < low`` or ``low < 0`` the four prices become NaN.
    3. A negative volume becomes NaN.
    """
    if value_columns is None:
        value_columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    present = set(df.columns)
    out = df.withColumns({c: nan_if_missing(c) for c in value_columns if c in present})
    if {"high", "low"} <= present:
        bad = invalid_range("high", "low")
        out = out.withColumns({c: F.when(bad, nan()).otherwise(F.col(c)) for c in PRICE_COLUMNS if c in present})
    if "volume" in present:
        out = out.withColumn("volume", F.when(F.col("volume") < 0, nan()).otherwise(F.col("volume")))
    return out
