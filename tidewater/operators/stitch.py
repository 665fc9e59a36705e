"""Two-feed stitching: price-level offset between feeds and a single merged series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.values import finite
from tidewater.operators.stats import exact_median

PRICES = ["open", "high", "low", "close"]


def close_differences(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """``primary close - secondary close`` on timestamps present in both with finite closes."""
    p = primary.select("symbol", "timestamp", F.col("close").alias("__p"))
    s = secondary.select("symbol", "timestamp", F.col("close").alias("__s"))
    return (
        p.join(s, ["symbol", "timestamp"], "inner")
        .where(finite("__p") & finite("__s"))
        .select("symbol", "timestamp", (F.col("__p") - F.col("__s")).alias("diff"))
    )


def source_offset(primary: DataFrame, secondary: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Per symbol: exact median of the close differences (``offset``) and the overlap size.

    The median of an even count is the mean of the two middle values; a symbol without
    overlap gets offset 0.  The median is exact but memory-bounded per symbol
    (:func:`tidewater.operators.stats.exact_median`), so a heavy instrument never sits
    whole in one task.  ``symbols`` (one column ``symbol``) lists the symbols to
    report; by default every symbol of ``primary``.
    """
    diffs = close_differences(primary, secondary)
    stats = diffs.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_overlap")).join(
        exact_median(diffs, ["symbol"], "diff", name="offset"), "symbol", "inner")
    if symbols is None:
        symbols = primary.select("symbol").distinct()
    return symbols.join(stats, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("offset"), F.lit(0.0)).alias("offset"),
        F.coalesce(F.col("n_overlap"), F.lit(0)).cast("long").alias("n_overlap"),
    )


def offset_diagnostics(primary: DataFrame, secondary: DataFrame, top: int = 5) -> DataFrame:
    """Overlap size, mean and median difference and the ``top`` largest absolute differences.

    The top-k is a ``row_number <= k`` filter, which Spark evaluates as a partial
    per-task group limit before the shuffle, so no group is collected whole.
    """
    diffs = close_differences(primary, secondary)
    stats = diffs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_overlap"),
        F.avg("diff").alias("mean_diff"),
    ).join(exact_median(diffs, ["symbol"], "diff", name="median_diff"), "symbol", "inner")
    w = Window.partitionBy("symbol").orderBy(F.abs("diff").desc())
    largest = (
        diffs.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= top)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(F.abs("diff")), asc=False).alias("top_abs_diff"))
    )
    return stats.join(largest, "symbol", "inner")


def shift_prices(df: DataFrame, offset_col: str = "offset") -> DataFrame:
    """Add an offset column to open, high, low and close."""
    return df.withColumns({c: F.col(c) + F.col(offset_col) for c in PRICES if c in df.columns})


def stitch(primary: DataFrame, secondary: DataFrame, offsets: DataFrame) -> DataFrame:
    """One row per (symbol, timestamp) in either feed: primary rows where present,
    else secondary rows shifted by the symbol's offset."""
    cols = ["symbol", "timestamp", *PRICES]
    p = primary.select(*cols)
    s = secondary.select(*cols).join(primary.select("symbol", "timestamp"), ["symbol", "timestamp"], "left_anti")
    shifted = shift_prices(s.join(offsets.select("symbol", "offset"), "symbol", "left")
                           .fillna({"offset": 0.0})).select(*cols)
    return p.unionByName(shifted)
