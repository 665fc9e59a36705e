"""Bar resampling: epoch-aligned, left-closed buckets labelled by their start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import nan
from tidewater.timeframes import bucket_start


def _nan_skipping(agg, c: str):
    x = F.col(c)
    return F.coalesce(agg(F.when(~F.isnan(x), x)), nan())


def resample_bars(df: DataFrame, tf: str | int, keys=("symbol",), time_col: str = "timestamp",
                  with_count: bool = False) -> DataFrame:
    """Resample bars to timeframe ``tf`` per key.

    One row per key and bucket ``[k*tf, (k+1)*tf)`` that holds at least one bar:
    ``open`` of the earliest bar, largest non-NaN ``high``, smallest non-NaN ``low``
    (NaN if all are NaN), ``close`` of the latest bar and, when a volume column is
    present, the summed ``volume`` (NaN if any is NaN).  Other columns are dropped.

    It is one grouped aggregation; every aggregate has a partial form, so each map task
    reduces its rows before the shuffle and a heavy symbol spreads over its buckets.
    """
    keys = list(keys)
    return (
        df.withColumn("__bucket", bucket_start(time_col, tf))
        .groupBy(*keys, "__bucket")
        .agg(*bar_aggregates(df, time_col, with_count))
        .withColumnRenamed("__bucket", time_col)
    )


def bar_aggregates(df: DataFrame, time_col: str = "timestamp", with_count: bool = False) -> list:
    """The OHLC(V) bar aggregates for the value columns present in ``df``."""
    ts = F.col(time_col)
    aggs = []
    cols = set(df.columns)
    if "open" in cols:
        aggs.append(F.min_by("open", ts).alias("open"))
    if "high" in cols:
        aggs.append(_nan_skipping(F.max, "high").alias("high"))
    if "low" in cols:
        aggs.append(_nan_skipping(F.min, "low").alias("low"))
    if "close" in cols:
        aggs.append(F.max_by("close", ts).alias("close"))
    if "volume" in cols:
        aggs.append(F.sum("volume").alias("volume"))
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_bars"))
    return aggs


def resample_timeframes(df: DataFrame, timeframes: dict[str, int], keys=("symbol",), time_col: str = "timestamp",
                        as_of=None) -> DataFrame:
    """Bars at several timeframes in one aggregation, with a ``tf`` column.

    Each input row is copied once per timeframe with its bucket start, and one grouped
    aggregation over ``(key, tf, bucket)`` builds every timeframe (one shuffle instead
    of one per timeframe).  With ``as_of``, only buckets closed at that time are kept.
    """
    keys = list(keys)
    specs = F.array(*[F.struct(F.lit(name).alias("tf"), F.lit(sec * 1_000_000).cast("long").alias("us"))
                      for name, sec in timeframes.items()])
    us = F.unix_micros(F.col(time_col))
    copies = df.withColumn("__t", F.explode(specs)).withColumns({
        "tf": F.col("__t.tf"),
        "__us": F.col("__t.us"),
        "__bucket": F.timestamp_micros(F.floor(us / F.col("__t.us")) * F.col("__t.us")),
    })
    bars = (copies.groupBy(*keys, "tf", "__us", "__bucket").agg(*bar_aggregates(df, time_col))
            .withColumnRenamed("__bucket", time_col))
    if as_of is not None:
        now = F.unix_micros(as_of)
        cutoff = F.floor(now / F.col("__us")) * F.col("__us") - F.col("__us")
        bars = bars.where(F.unix_micros(F.col(time_col)) <= cutoff)
    return bars.withColumn("timestamp_close", F.timestamp_micros(F.unix_micros(F.col(time_col)) + F.col("__us"))
                           ).drop("__us")


def ticks_to_bars(df: DataFrame, tf: str | int, price_col: str = "price", keys=("symbol",),
                  time_col: str = "timestamp") -> DataFrame:
    """OHLC bars from price samples: first, largest finite, smallest finite and last price."""
    keys = list(keys)
    p, ts = F.col(price_col), F.col(time_col)
    fin = ~F.isnan(p) & p.isNotNull() & (F.abs(p) != F.lit(float("inf")))
    return (
        df.withColumn("__bucket", bucket_start(time_col, tf))
        .groupBy(*keys, "__bucket")
        .agg(
            F.min_by(p, ts).alias("open"),
            F.coalesce(F.max(F.when(fin, p)), nan()).alias("high"),
            F.coalesce(F.min(F.when(fin, p)), nan()).alias("low"),
            F.max_by(p, ts).alias("close"),
        )
        .withColumnRenamed("__bucket", time_col)
    )
