"""Bronze and silver jobs for the broker, datafeed, macro, weather, crop and gas feeds.

Every job reads landed input rows, parses them with :mod:`tidewater.sources.feeds`
and merges them into a layer table (insert-only: a stored key is never replaced).
Feeds that re-deliver the same key with different values (overlapping polls,
forecast revisions, data vintages) pick the winner explicitly before the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.cleaning import clean_bars
from tidewater.operators.bars import partition_columns
from tidewater.operators.resample import ticks_to_bars
from tidewater.operators.stitch import source_offset, stitch
from tidewater.sources import feeds
from tidewater.sources.inputs import read_input
from tidewater.sources.lake import BAR_KEYS, Lake, dedup_keys, merge_insert, merge_replacing, once_per_lake, read_table

QUOTE_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "spread_open", "spread_close",
                 "year", "month"]
GAS_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "avg_gas", "avg_time", "avg_tx", "year", "month"]
STITCHED_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "year", "month"]


def _bronze(df: DataFrame) -> DataFrame:
    return partition_columns(df, with_ingested_at=False)


def merge_quotes(spark: SparkSession, quotes: DataFrame, instruments: DataFrame, path: str) -> None:
    """Merge broker price rows into a table of quote bars; of each bar the earliest poll stays.

    The table keeps the time of each bar's poll, so polls may land late and in any order.
    """
    bars = _bronze(feeds.quote_bars(quotes, instruments).drop("resolution")).select(*QUOTE_COLUMNS, "fetched_at")
    merge_replacing(spark, dedup_keys(bars, BAR_KEYS, prefer=["fetched_at"]), path, lambda new, old: new["fetched_at"] < old["fetched_at"])


def ingest_quotes(spark: SparkSession, quotes: DataFrame, instruments: DataFrame, lake: Lake) -> str:
    """Broker price rows -> ``bronze/quotes``; the earliest poll of a bar wins."""
    path = lake.path("bronze", "quotes")
    merge_quotes(spark, quotes, instruments, path)
    return path


def ingest_candle_files(spark: SparkSession, files: DataFrame, instruments: DataFrame, lake: Lake) -> str:
    """Datafeed candle files -> ``bronze/datafeed`` one-minute mid bars."""
    path = lake.path("bronze", "datafeed")
    merge_insert(spark, _bronze(feeds.candle_mid_bars(files, instruments)), path)
    return path


def ingest_macro(spark: SparkSession, observations: DataFrame, lake: Lake) -> str:
    """Macro observations -> ``bronze/macro``; the latest vintage of a date wins."""
    path = lake.path("bronze", "macro")
    rel = _bronze(feeds.macro_releases(observations))
    merge_insert(spark, rel, path, prefer=["realtime_start"], latest=True, drop_after=["realtime_start"])
    return path


def ingest_weather(spark: SparkSession, responses: DataFrame, lake: Lake) -> str:
    """Weather responses -> ``bronze/weather``; the earliest response holding a day wins."""
    path = lake.path("bronze", "weather")
    merge_insert(spark, _bronze(feeds.weather_days(responses)), path, prefer=["requested_at"],
                 drop_after=["requested_at"])
    return path


ACREAGE_KEYS = ["commodity", "class_desc", "state", "year"]


def ingest_acreage(spark: SparkSession, reports: DataFrame, lake: Lake) -> str:
    """Crop survey records -> ``silver/acreage`` (one row per commodity, class, state, year)."""
    path = lake.path("silver", "acreage")
    merge_insert(spark, feeds.acreage_releases(reports), path, keys=ACREAGE_KEYS, partition_by=(),
                 sort_by=("state", "year"))
    return path


def ingest_gas_history(spark: SparkSession, history: DataFrame, lake: Lake, symbol: str = "ETH",
                       start=None, end=None) -> str:
    """Exported hourly gas OHLC -> ``bronze/gas_history``."""
    path = lake.path("bronze", "gas_history")
    bars = feeds.gas_history_bars(history)
    if start is not None:
        bars = bars.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        bars = bars.where(F.col("timestamp") <= F.lit(end).cast("timestamp"))
    bars = partition_columns(bars, symbol=symbol, with_ingested_at=False)
    merge_insert(spark, bars.select(*GAS_COLUMNS), path)
    return path


def ingest_gas_snapshots(spark: SparkSession, snapshots: DataFrame, lake: Lake, symbol: str = "ETH") -> str:
    """Gas snapshot polls -> ``bronze/gas_snapshots``; the earliest poll of a time wins."""
    path = lake.path("bronze", "gas_snapshots")
    samples = partition_columns(feeds.gas_samples(snapshots), symbol=symbol, with_ingested_at=False)
    cols = ["symbol", "timestamp", "price", "avg_gas", "avg_time", "avg_tx", "year", "month", "polled_at"]
    merge_insert(spark, samples.select(*cols), path, prefer=["polled_at"], drop_after=["polled_at"])
    return path


def conform(df: DataFrame, columns: list[str], double_columns: list[str]) -> DataFrame:
    """Project onto a fixed schema: present columns are cast, absent ones become typed nulls."""
    present = set(df.columns)
    out = []
    for c in columns:
        if c in present:
            out.append(F.col(c).cast("double").alias(c) if c in double_columns else F.col(c))
        else:
            out.append(F.lit(None).cast("double" if c in double_columns else "string").alias(c))
    return df.select(*out)


GAS_DOUBLES = ["open", "high", "low", "close", "avg_gas", "avg_time", "avg_tx"]


def build_gas_silver(spark: SparkSession, lake: Lake, history: DataFrame, samples: DataFrame,
                     symbol: str = "ETH") -> str:
    """Hourly silver gas table: exported history first, then hourly bars built from polls.

    Both sources are conformed to the gas schema and cleaned; the history is merged
    first, so it wins every hour it holds.
    """
    path = lake.path("silver", "gas")
    keep = ["symbol", "timestamp"] + GAS_DOUBLES
    hist = conform(history.withColumn("symbol", F.lit(symbol)), keep, GAS_DOUBLES)
    polled = ticks_to_bars(samples.withColumn("symbol", F.lit(symbol)), "1h")
    polled = conform(polled, keep, GAS_DOUBLES)
    for part in (hist, polled):
        cleaned = partition_columns(clean_bars(part, GAS_DOUBLES), with_ingested_at=False)
        merge_insert(spark, cleaned.select(*keep, "year", "month"), path)
    return path


def build_stitched_silver(spark: SparkSession, lake: Lake, broker: DataFrame, datafeed: DataFrame,
                          instruments: DataFrame) -> tuple[str, str]:
    """Stitch broker and datafeed minute bars into ``silver/macro`` on the broker's level.

    The per-symbol offset (exact median of close differences) is saved as
    ``silver/offsets``.  The broker wins every minute it has.  Prices are cleaned; there is
    no volume.  If later data moves an offset, or brings an earlier poll, the stored rows
    that it changes are replaced, so a series never lies on two price levels.
    """
    symbols = broker.select("symbol").distinct()
    offsets = source_offset(broker, datafeed, symbols)
    off_path = lake.path("silver", "offsets")
    offsets.write.mode("overwrite").parquet(off_path)
    offsets = read_table(spark, off_path)
    path, prices = lake.path("silver", "macro"), ["open", "high", "low", "close"]
    bars = partition_columns(clean_bars(stitch(broker, datafeed, offsets), prices), with_ingested_at=False)
    merge_replacing(spark, bars.select(*STITCHED_COLUMNS), path, lambda new, old: ~new.eqNullSafe(old))
    return path, off_path


# ---------------------------------------------------------------- whole-folder helpers


@once_per_lake("land_quotes")
def land_quotes(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    return read_table(spark, ingest_quotes(spark, read_input(spark, folder, "quote_prices"),
                                           read_input(spark, folder, "instruments"), lake))


@once_per_lake("land_datafeed")
def land_datafeed(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    path = ingest_candle_files(spark, read_input(spark, folder, "candle_files"),
                               read_input(spark, folder, "instruments"), lake)
    return read_table(spark, path)


@once_per_lake("land_stitched")
def land_stitched(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    broker = land_quotes(spark, folder, lake)
    datafeed = land_datafeed(spark, folder, lake)
    if datafeed is None:
        datafeed = broker.limit(0)
    path, _ = build_stitched_silver(spark, lake, broker, datafeed, read_input(spark, folder, "instruments"))
    return read_table(spark, path)


@once_per_lake("land_macro")
def land_macro(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    return read_table(spark, ingest_macro(spark, read_input(spark, folder, "macro_observations"), lake))


@once_per_lake("land_weather")
def land_weather(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    return read_table(spark, ingest_weather(spark, read_input(spark, folder, "weather_responses"), lake))


@once_per_lake("land_acreage")
def land_acreage(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    return read_table(spark, ingest_acreage(spark, read_input(spark, folder, "crop_reports"), lake))


@once_per_lake("land_gas_silver")
def land_gas_silver(spark: SparkSession, folder: str, lake: Lake, symbol: str = "ETH") -> DataFrame:
    hist = read_table(spark, ingest_gas_history(spark, read_input(spark, folder, "gas_history"), lake, symbol))
    samples = read_table(spark, ingest_gas_snapshots(spark, read_input(spark, folder, "gas_snapshots"), lake, symbol))
    own = F.col("symbol") == symbol
    return read_table(spark, build_gas_silver(spark, lake, hist.where(own), samples.where(own), symbol)).where(own)


# ---------------------------------------------------------------- DuckDB reference SQL
# Reference results over the raw input tables (views named after them), used by tests.

MACRO_RELEASES_CTE = """
releases_all AS (
  SELECT series_id AS symbol,
         timezone('UTC', timezone('America/New_York', CAST(date AS TIMESTAMP) + INTERVAL 990 MINUTE)) AS timestamp,
         coalesce(TRY_CAST(trim(value) AS DOUBLE), 'NaN'::DOUBLE) AS value, realtime_start
  FROM macro_observations
),
releases AS (
  SELECT DISTINCT ON (symbol, timestamp) symbol, timestamp, value
  FROM releases_all ORDER BY symbol, timestamp, realtime_start DESC, value
)"""
