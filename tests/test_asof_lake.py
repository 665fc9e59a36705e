import datetime as dt
import math
import os

from pyspark.sql import functions as F
from tidewater.sources.lake import merge_insert, merge_update, read_table

T0 = dt.datetime(2024, 1, 1)


def h(n):
    return T0 + dt.timedelta(hours=n)


def brute_asof(left, right, by=False):
    out = {}
    for key, t in left:
        cands = [r for r in right if r[1] <= t and (not by or r[0] == key)]
        out[(key, t)] = max(cands, key=lambda r: r[1])[2] if cands else None
    return out


SCHEMA = "symbol string, timestamp timestamp, close double, year int, month int"


def _bars(spark, rows):
    return spark.createDataFrame([(s, t, c, t.year, t.month) for s, t, c in rows], SCHEMA)


def _table(spark, path):
    return sorted((r.symbol, r.timestamp, r.close) for r in read_table(spark, path).collect())


def test_merge_insert_keeps_stored_rows_and_replay_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    merge_insert(spark, _bars(spark, [("a", h(1), 1.0), ("a", h(1), 1.0), ("b", h(2), 2.0)]), path)
    merge_insert(spark, _bars(spark, [("a", h(1), 9.0), ("a", h(3), 3.0)]), path)
    first = _table(spark, path)
    assert first == [("a", h(1), 1.0), ("a", h(3), 3.0), ("b", h(2), 2.0)]
    merge_insert(spark, _bars(spark, [("a", h(1), 9.0), ("a", h(3), 3.0)]), path)
    assert _table(spark, path) == first


def test_merge_update_replaces_matches_and_only_touches_batch_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "u")
    old = dt.datetime(2023, 5, 1)
    merge_insert(spark, _bars(spark, [("a", h(1), 1.0), ("a", old, 0.5), ("b", h(2), 2.0)]), path)
    untouched = [f for f in read_table(spark, path).inputFiles() if "year=2023" in f]
    batch = _bars(spark, [("a", h(1), 7.0), ("a", h(4), 4.0)])
    merge_update(spark, batch, path)
    once = _table(spark, path)
    assert once == [("a", old, 0.5), ("a", h(1), 7.0), ("a", h(4), 4.0), ("b", h(2), 2.0)]
    assert [f for f in read_table(spark, path).inputFiles() if "year=2023" in f] == untouched
    merge_update(spark, batch, path)
    assert _table(spark, path) == once
