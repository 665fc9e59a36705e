"""Data that lands after a first run, feeds of several files, and inputs that once stopped a job."""

import os
import shutil

from pyspark.sql import functions as F
from tidewater.plans import klines


def test_second_run_merges_what_landed_since(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/kline_archive.parquet")
    feed, early = f"{scratch_dir}/kline_archive.parquet", F.pmod(F.xxhash64("symbol", "open_time"), F.lit(2)) == 0
    lines.where(early).coalesce(1).write.parquet(feed)
    first = klines.silver_bars_ingest(spark, scratch_dir).count()
    lines.where(~early).coalesce(1).write.mode("append").parquet(feed)
    second = klines.silver_bars_ingest(spark, scratch_dir).count()
    assert first < second == klines.silver_bars_ingest(spark, sf0001).count()
    assert klines.silver_bars_ingest(spark, scratch_dir).count() == second


