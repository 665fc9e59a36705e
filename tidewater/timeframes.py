"""Bar timeframes and epoch-aligned bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The project's bar timeframes and their length in seconds.
TIMEFRAMES: dict[str, int] = {
    "1m": 60,
    "3m": 180,
    "5m": 300,
    "15m": 900,
    "30m": 1800,
    "1h": 3600,
    "4h": 14400,
    "1d": 86400,
}


def seconds(tf: str | int) -> int:
    """Length of a timeframe in seconds; accepts a name or a number of seconds."""
    if isinstance(tf, int):
        return tf
    if tf not in TIMEFRAMES:
        raise ValueError(f"unknown timeframe {tf!r}; expected one of {list(TIMEFRAMES)}")
    return TIMEFRAMES[tf]


def bucket_start(ts: Column | str, tf: str | int) -> Column:
    """Start of the epoch-aligned bucket ``[k*tf, (k+1)*tf)`` holding ``ts``."""
    step = F.lit(seconds(tf) * 1_000_000).cast("long")
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(us / step) * step)


def add_seconds(ts: Column | str, n: int | Column) -> Column:
    """``ts`` shifted by ``n`` seconds."""
    col = F.col(ts) if isinstance(ts, str) else ts
    n_col = (n if isinstance(n, Column) else F.lit(n)).cast("long")
    return F.timestamp_micros(F.unix_micros(col) + n_col * F.lit(1_000_000).cast("long"))


def last_closed_start(as_of, tf: str | int) -> Column:
    """Start of the last bucket that has fully closed at ``as_of``: ``floor(as_of/tf)*tf - tf``."""
    step = seconds(tf)
    as_of_col = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    return add_seconds(bucket_start(as_of_col, step), -step)
