"""Ordered per-key series without one task per key.

A window ``partitionBy(symbol).orderBy(timestamp)`` sends every row of a symbol to a
single task, so one heavy symbol becomes one straggler.  Here each row first gets its
exact 0-based position in its key's series (:func:`sequence_index`): rows are numbered
inside ``(key, time chunk)`` partitions and shifted by the row counts of earlier chunks,
which come from a small per-chunk count table.  Positions then cut each series into
blocks of a bounded number of rows (:func:`blocked`); rows near a block edge are copied
into the neighbouring block as read-only context, so bounded look-back (and look-ahead)
windows over ``partitionBy(key, block)`` see exactly the rows they would see over the
whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDX = "__idx"
BLOCK = "__blk"
OWN = "__own"

DEFAULT_CHUNK_SECONDS = 30 * 86400
DEFAULT_BLOCK_ROWS = 1 << 16


def sequence_index(df: DataFrame, keys, order: str, tiebreak=(), chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                   by_time: bool = True) -> DataFrame:
    """Add ``__idx``: the row's 0-based position within its key, ordered by ``order``.

    ``order`` must be a timestamp (``by_time``) or a number that is cut into chunks of
    ``chunk_seconds`` units.  The per-chunk count table has one row per key and chunk,
    so its size is bounded by the time span, not by the number of rows.
    """
    keys = list(keys)
    o = F.col(order)
    if by_time:
        chunk = F.floor(F.unix_micros(o) / F.lit(chunk_seconds * 1_000_000))
    else:
        chunk = F.floor(o / F.lit(chunk_seconds))
    ordering = [o] + [F.col(t) for t in tiebreak]
    w = Window.partitionBy(*keys, "__chunk").orderBy(*ordering)
    numbered = df.withColumn("__chunk", chunk).withColumn("__rn", F.row_number().over(w) - 1)
    # Counting from the numbered rows (not from df) lets the plan reuse their shuffle.
    counts = numbered.groupBy(*keys, "__chunk").agg((F.max("__rn") + 1).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return (
        numbered.join(offsets, keys + ["__chunk"], "inner")
        .withColumn(IDX, (F.col("__off") + F.col("__rn")).cast("long"))
        .drop("__chunk", "__rn", "__off")
    )


def blocked(df: DataFrame, before: int = 0, after: int = 0, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Assign rows (with ``__idx``) to blocks of ``block_rows`` positions.

    The last ``before`` rows of a block are also copied into the next block and the
    first ``after`` rows into the previous one; copies carry ``__own = false``.
    """
    if before >= block_rows or after >= block_rows:
        raise ValueError("block_rows must exceed the window reach")
    idx = F.col(IDX)
    blk = F.floor(idx / F.lit(block_rows)).cast("long")
    pos = idx - blk * F.lit(block_rows)
    targets = [F.array(blk)]
    if before > 0:
        targets.append(F.when(pos >= F.lit(block_rows - before), F.array(blk + 1)).otherwise(F.array().cast("array<bigint>")))
    if after > 0:
        targets.append(F.when((pos < F.lit(after)) & (blk > 0), F.array(blk - 1)).otherwise(F.array().cast("array<bigint>")))
    all_targets = F.flatten(F.array(*targets)) if len(targets) > 1 else targets[0]
    return (
        df.withColumn("__home", blk)
        .withColumn(BLOCK, F.explode(all_targets))
        .withColumn(OWN, F.col(BLOCK) == F.col("__home"))
        .drop("__home")
    )


def block_window(keys) -> Window:
    """Window over one key's block, in series order."""
    return Window.partitionBy(*list(keys), BLOCK).orderBy(IDX)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop context copies and helper columns."""
    return df.where(F.col(OWN)).drop(BLOCK, OWN)


def lag_in_block(c: str | Column, n: int, keys) -> Column:
    return F.lag(c, n).over(block_window(keys))


def lead_in_block(c: str | Column, n: int, keys) -> Column:
    return F.lead(c, n).over(block_window(keys))
