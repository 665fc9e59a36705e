"""Gaps in per-symbol minute series: missing-minute ranges and the minutes they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.series import BLOCK, IDX, blocked, own_rows, sequence_index


def detect_gaps(candles: DataFrame, keys=("symbol",), time_col: str = "timestamp", step_seconds: int = 60) -> DataFrame:
    """One row per step larger than ``step_seconds`` between consecutive distinct times.

    ``gap_start`` = previous + step and ``gap_end`` = next - step (inclusive);
    ``n_missing`` = steps from start to end.  The previous time comes from a one-row
    look-back over blocked series, so no window spans a whole symbol.
    """
    keys = list(keys)
    distinct = candles.select(*keys, time_col).distinct()
    seq = blocked(sequence_index(distinct, keys, time_col), before=1)
    w = Window.partitionBy(*keys, BLOCK).orderBy(IDX)
    step_us = step_seconds * 1_000_000
    with_prev = own_rows(seq.withColumn("__prev", F.lag(time_col, 1).over(w)))
    diff = F.unix_micros(time_col) - F.unix_micros("__prev")
    start_us = F.unix_micros("__prev") + F.lit(step_us)
    end_us = F.unix_micros(time_col) - F.lit(step_us)
    return with_prev.where(diff > F.lit(step_us)).select(
        *keys,
        F.timestamp_micros(start_us).alias("gap_start"),
        F.timestamp_micros(end_us).alias("gap_end"),
        ((end_us - start_us) / F.lit(step_us) + 1).cast("long").alias("n_missing"),
    )


def gap_minutes(gaps: DataFrame, keys=("symbol",), step_seconds: int = 60) -> DataFrame:
    """Expand gap ranges into one row per missing time (work proportional to missing minutes)."""
    keys = list(keys)
    return gaps.select(*keys, F.explode(F.sequence(
        "gap_start", "gap_end", F.expr(f"INTERVAL {step_seconds} SECONDS"))).alias("timestamp"))
