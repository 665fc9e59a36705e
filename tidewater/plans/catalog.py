"""Catalogue of the lake: every table under the bronze, silver and gold roots.

Files are listed with Spark's ``binaryFile`` source (paths and modification times
only; contents are never read), tables are the folders that hold them (gold tables
are ``<name>/<timeframe>``), and each table's rows and symbols come from one
aggregate over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans import crop, fx, gas, klines, ml
from tidewater.sources.lake import LAYERS, Lake, read_table

CATALOG_SCHEMA = ("layer string, table string, rows bigint, n_symbols bigint, last_update timestamp, "
                  "column string, dtype string, numeric boolean")


def _root_prefix(root: str) -> str:
    """The lake root as Spark spells file paths (``file:/...`` for local folders)."""
    r = root.rstrip("/")
    if "://" in r or r.startswith("file:"):
        return r
    return "file:" + r


def list_tables(spark: SparkSession, lake: Lake) -> list[tuple[str, str, object]]:
    """(layer, table, last write time) of every table folder in the lake."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(lake.root).select("path", "modificationTime"))
    prefix = _root_prefix(lake.root) + "/"
    rel = F.substring_index(F.col("path"), prefix, -1)
    parts = F.split(rel, "/")
    layer = parts[0]
    is_gold = layer == F.lit("gold")
    table = F.when(is_gold, F.concat_ws("/", parts[1], parts[2])).otherwise(parts[1])
    listed = (files.select(layer.alias("layer"), table.alias("table"), "modificationTime")
              .where(F.col("layer").isin(list(LAYERS)) & ~F.col("table").startswith("_"))
              .groupBy("layer", "table").agg(F.max("modificationTime").alias("last_update")))
    return [(r["layer"], r["table"], r["last_update"]) for r in listed.orderBy("layer", "table").collect()]


def table_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per (layer, table, column): rows, symbols, last update, type and numeric flag."""
    rows = []
    for layer, table, last_update in list_tables(spark, lake):
        path = lake.path(layer, *table.split("/"))
        df = read_table(spark, path)
        if df is None:
            continue
        has_symbol = "symbol" in df.columns
        stats = df.agg(F.count(F.lit(1)).alias("n"),
                       (F.countDistinct("symbol") if has_symbol else F.lit(0)).alias("s")).first()
        for f in df.schema.fields:
            rows.append((layer, table, int(stats["n"]), int(stats["s"]), last_update, f.name,
                         f.dataType.simpleString(), isinstance(f.dataType, T.NumericType)))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def build_lake(spark: SparkSession, folder: str, lake: Lake) -> None:
    """Run the ingest, silver and gold jobs over an input folder, all into ``lake``."""
    klines.write_gold(spark, klines.build_gold(klines.prepare_silver(spark, folder, lake), "5m"), lake, "momentum", "5m")
    for job in (klines.multi_timeframe_gold, fx.gold_fx, fx.gold_macro, gas.gold_gas, crop.gold_crop_stress, ml.gold_ml_signal):
        job(spark, folder, lake=lake)


def table_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue of the tables the project's jobs write over the given inputs."""
    lake = Lake.fresh(spark, "table_summary")
    build_lake(spark, folder, lake)
    return table_summary(spark, lake)
