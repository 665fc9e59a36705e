"""Bar-table helpers: partition columns, closed-bar trimming, gold metadata, range filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.timeframes import add_seconds, bucket_start, seconds

GOLD_META = ["timestamp_close", "ingested_at", "latency_ms", "live"]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def as_timestamp(value) -> Column:
    """A literal UTC timestamp from a datetime, ISO text or a column."""
    if isinstance(value, Column):
        return value
    if value is None:
        value = utc_now()
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value).cast("timestamp")


def partition_columns(df: DataFrame, symbol: str | None = None, time_col: str = "timestamp",
                      with_ingested_at: bool = True) -> DataFrame:
    """Set ``symbol`` (when given), ``year`` and ``month``; add ``ingested_at`` only if absent."""
    out = df
    if symbol is not None:
        out = out.withColumn("symbol", F.lit(symbol))
    out = out.withColumns({
        "year": F.year(time_col).cast("int"),
        "month": F.month(time_col).cast("int"),
    })
    if with_ingested_at and "ingested_at" not in out.columns:
        out = out.withColumn("ingested_at", F.current_timestamp())
    return out


def closed_bars(df: DataFrame, tf: str | int, as_of=None, time_col: str = "timestamp") -> DataFrame:
    """Keep bars whose bucket has closed at ``as_of``: ``timestamp <= floor(as_of/tf)*tf - tf``."""
    step = seconds(tf)
    cutoff = add_seconds(bucket_start(as_timestamp(as_of), step), -step)
    return df.where(F.col(time_col) <= cutoff)


def gold_metadata(df: DataFrame, tf: str | int, live: bool = False, latency_ms: Column | None = None,
                  time_col: str = "timestamp") -> DataFrame:
    """Stamp gold bars: close = open + tf, ingestion time, latency and the live flag."""
    return df.withColumns({
        "timestamp_close": add_seconds(time_col, seconds(tf)),
        "ingested_at": F.current_timestamp(),
        "latency_ms": latency_ms if latency_ms is not None else F.lit(None).cast("long"),
        "live": F.lit(live),
    })


def filter_range(df: DataFrame, symbols=None, ts_from=None, ts_to=None, column: str = "timestamp") -> DataFrame:
    """Optional symbol list (exact match) and inclusive bounds on ``column``.

    With a bound given, rows whose ``column`` is null are excluded.  The predicates are
    plain comparisons, so they reach the Parquet scan (partition pruning on ``symbol``,
    row-group pruning on the time column).
    """
    out = df
    if symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    if ts_from is not None:
        out = out.where(F.col(column) >= as_timestamp(ts_from))
    if ts_to is not None:
        out = out.where(F.col(column) <= as_timestamp(ts_to))
    return out
