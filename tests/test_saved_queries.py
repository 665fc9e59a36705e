"""Saved-query results on made-up executions, and bronze quotes that land in any order."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.plans import feeds
from tidewater.plans.saved_queries import query_values, save_results, saved_query_ingest
from tidewater.sources.klines import rest_payload_to_bars
from tidewater.sources.lake import Lake, read_table

SCHEMA = ("execution_id long, query_id long, table_name string, symbol string, time_column string, rename_from array<string>, "
          "rename_to array<string>, executed_at timestamp, state string, body string")


def result(*rows):
    return json.dumps({"query_id": 1, "result": {"rows": rows}})


def executions(spark):
    at = lambda h: dt.datetime(2025, 1, 1, h)
    t = lambda h: f"2025-01-0{1 + h // 24} {h % 24:02d}:00:00.000 UTC"
    rows = [
        (1, 1, "fees", "GAS", "hour", ["a", "Fee"], ["b", "open"], at(1), "COMPLETED", result({"hour": t(1), "a": 0})),
        (2, 1, "fees", "GAS", "hour", ["a", "Fee", "gone"], ["b", "open", "x"], at(2), "COMPLETED", result(
            {"hour": t(5), "a": 1, "b": "text", "Fee": 2.5}, {"hour": t(5), "a": 9, "b": "later"}, {"hour": None, "a": 7}, {"a": 8},
            {"hour": t(30), "a": None, "fee": "12", "Fee": 1e3}, {"hour": "no time", "a": 1})),
        (3, 1, "fees", "GAS", "hour", [], [], at(3), "FAILED", None),
        (4, 2, "gone", "GAS", "hour", [], [], at(3), "FAILED", None),
        (5, 3, "odd", "ODD", "a b", [], [], at(3), "COMPLETED", "{not json"), (6, 3, "odd", "ODD", "a b", [], [], at(3), "COMPLETED", result({"a b": t(0), "x.y": 1}))]
    return spark.createDataFrame(rows, SCHEMA)


def test_values_of_the_latest_results(spark):
    got = {(r.query_id, r.timestamp.day, r.timestamp.hour, r.field): (r.number, r.text) for r in query_values(executions(spark)).collect()}
    assert got == {(1, 1, 5, "a"): (1.0, None), (1, 1, 5, "b"): (None, "text"), (1, 1, 5, "open"): (2.5, None),
                   (1, 2, 6, "fee"): (None, "12"), (1, 2, 6, "open"): (1000.0, None), (3, 1, 0, "x.y"): (1.0, None)}
    assert query_values(executions(spark), "2025-01-01 05:00:00", "2025-01-01 05:00:00").count() == 3


def test_one_table_per_query_grows_by_new_times(spark, scratch_dir):
    path, lake = f"{scratch_dir}/saved_query_results.parquet", Lake(f"{scratch_dir}/lake")
    made = executions(spark)
    made.where("execution_id = 1 or query_id > 1").write.parquet(path)
    saved_query_ingest(spark, scratch_dir, lake=lake)
    made.where("execution_id = 2").write.mode("append").parquet(path)
    for _ in range(2):
        saved_query_ingest(spark, scratch_dir, lake=lake)
    rows = spark.read.option("mergeSchema", "true").parquet(lake.path("bronze", "fees")).collect()
    assert sorted((r.timestamp.day, r.timestamp.hour, r.a, r.b, r["b:text"], r.open, r["fee:text"]) for r in rows) == [
        (1, 1, None, 0.0, None, None, None), (1, 5, 1.0, None, "text", 2.5, None), (2, 6, None, None, None, 1000.0, "12")]
    assert read_table(spark, lake.path("bronze", "odd")).count() == 1


def test_tables_take_few_tasks_each(spark, scratch_dir):
    tables, lake, tracker = 6, Lake(f"{scratch_dir}/lake"), spark.sparkContext.statusTracker()
    rows = [(i, f"t{i}", "GAS", dt.datetime(2025, 1, 1, h), "a", 1.0 * h, None) for i in range(tables) for h in range(4)]
    values = spark.createDataFrame(rows, "query_id long, table_name string, symbol string, timestamp timestamp, field string, number double, text string")
    before, partitions = set(tracker.getJobIdsForGroup(None)), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        save_results(spark, values, lake)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    jobs = [tracker.getJobInfo(j) for j in set(tracker.getJobIdsForGroup(None)) - before]
    stages = {stage for job in jobs for stage in job.stageIds}
    assert jobs and sum(tracker.getStageInfo(s).numCompletedTasks for s in stages if tracker.getStageInfo(s)) <= 20 + 4 * tables
    assert [read_table(spark, lake.path("bronze", f"t{i}")).agg(F.sum("a")).first()[0] for i in range(tables)] == [6.0] * tables


def test_quotes_land_in_any_order(spark, sf0001, scratch_dir):
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    quotes, instruments = read("quote_prices"), read("instruments")
    half = F.pmod(F.xxhash64("epic", "fetched_at", "snapshot_time_utc"), F.lit(2)) == 0
    datafeed = feeds.land_datafeed(spark, sf0001, Lake(f"{scratch_dir}/datafeed"))
    tables = []
    for parts in ([quotes], [quotes.where(half), quotes.where(~half), quotes.where(half)]):
        lake = Lake(f"{scratch_dir}/{len(parts)}")
        for part in parts:
            bars = read_table(spark, feeds.ingest_quotes(spark, part, instruments, lake))
            silver, _ = feeds.build_stitched_silver(spark, lake, bars, datafeed, instruments)
        tables.append([sorted(map(str, t.collect())) for t in (bars.select(*feeds.QUOTE_COLUMNS), read_table(spark, silver).select(*feeds.STITCHED_COLUMNS))])
    assert tables[0][0] and tables[0] == tables[1]


def test_rest_elements_are_read_one_by_one(spark):
    bar = ["60000", "1", "2", "0.5", "1.5", "9", 119999, "x"]
    bodies = ["[[]]", json.dumps([[60000, "1"], {"code": 1}, bar, "text", None, 5]), '{"code": -1003}', "[", "[]", None, json.dumps([["no time"], bar])]
    rows = rest_payload_to_bars(spark.createDataFrame([("AAA", b) for b in bodies], "symbol string, payload string")).collect()
    assert sorted((r.timestamp.minute, r.open, r.close or 0, r.volume or 0, r.timestamp_close is None) for r in rows) == [
        (1, 1.0, 0, 0, True), (1, 1.0, 1.5, 9.0, False), (1, 1.0, 1.5, 9.0, False)]
