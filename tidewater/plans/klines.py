"""Exchange kline jobs: archive lines -> bronze -> silver -> gold bar tables.

Table layout under a lake root:

* ``bronze/kline``            bars as landed, partitioned by symbol, year, month
* ``silver/kline``            cleaned bars (insert-only; one row per bronze row)
* ``gold/<name>/<timeframe>`` resampled bars with features and metadata (updatable)
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.cleaning import clean_bars
from tidewater.operators.bars import closed_bars, gold_metadata, partition_columns
from tidewater.operators.features import Feature, add_features, ema, sma
from tidewater.operators.resample import resample_bars
from tidewater.sources.inputs import read_input
from tidewater.sources.klines import archive_to_bars
from tidewater.sources.lake import Lake, merge_insert, merge_update, once_per_lake, read_table
from tidewater.timeframes import TIMEFRAMES

BRONZE_KLINE = "kline"
SILVER_KLINE = "kline"
BRONZE_COLUMNS = ["symbol", "timestamp", "timestamp_close", "open", "high", "low", "close", "volume",
                  "year", "month", "ingested_at"]
SILVER_COLUMNS = ["symbol", "timestamp", "timestamp_close", "open", "high", "low", "close", "volume",
                  "year", "month"]
GOLD_BAR_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]


def default_features() -> list[Feature]:
    """The project's standard gold features: 20-bar SMA and EMA of the close."""
    return [sma("close", 20, "close_sma_20"), ema("close", 20, "close_ema_20")]


def ingest_archive_lines(spark: SparkSession, lines: DataFrame, lake: Lake) -> str:
    """Land archive lines as bronze bars; keys already stored keep their stored row."""
    bars = partition_columns(archive_to_bars(lines))
    path = lake.path("bronze", BRONZE_KLINE)
    merge_insert(spark, bars.select(*BRONZE_COLUMNS), path)
    return path


def ingest_silver(spark: SparkSession, lake: Lake, bronze: DataFrame | None = None) -> str:
    """Clean bronze bars into silver (insert-only, one silver row per bronze row)."""
    # The stored bronze table is keyed by (symbol, timestamp), so its rows need no
    # reduction per key; a batch passed in by the caller does.
    keyed = bronze is None
    if bronze is None:
        bronze = read_table(spark, lake.path("bronze", BRONZE_KLINE))
    silver = clean_bars(bronze.select(*SILVER_COLUMNS), ["open", "high", "low", "close", "volume"])
    path = lake.path("silver", SILVER_KLINE)
    merge_insert(spark, silver, path, unique=keyed)
    return path


def build_gold(silver: DataFrame, tf: str, as_of=None, symbols=None, features: list[Feature] | None = None,
               transform=None) -> DataFrame:
    """Gold bars from silver minutes: resample, drop unfinished buckets, hook, features, metadata.

    ``transform`` is an optional ``DataFrame -> DataFrame`` hook applied to the bars
    before features (overlays such as as-of joins).
    """
    if symbols is not None:
        silver = silver.where(F.col("symbol").isin(list(symbols)))
    bars = closed_bars(resample_bars(silver.select(*GOLD_BAR_COLUMNS), tf), tf, as_of)
    if transform is not None:
        bars = transform(bars)
    feats = default_features() if features is None else features
    out = add_features(bars, feats) if feats else bars
    return partition_columns(gold_metadata(out, tf), with_ingested_at=False)


def write_gold(spark: SparkSession, gold: DataFrame, lake: Lake, name: str, tf: str) -> str:
    """Upsert gold bars into ``gold/<name>/<tf>``: matching keys are replaced.

    Gold bars come out of the resampling aggregation (one row per symbol and bucket),
    so the batch is not reduced per key again.
    """
    path = lake.path("gold", name, tf)
    merge_update(spark, gold, path, unique=True)
    return path


@once_per_lake("land_bronze")
def land_bronze(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Land the archive lines of the input folder as bronze bars; return the table."""
    return read_table(spark, ingest_archive_lines(spark, read_input(spark, folder, "kline_archive"), lake))


@once_per_lake("prepare_silver")
def prepare_silver(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Run the archive -> bronze -> silver steps over the input folder; return silver."""
    land_bronze(spark, folder, lake)
    return read_table(spark, ingest_silver(spark, lake))


def rebuild_gold(spark: SparkSession, folder: str, lake: Lake, name: str, tf: str, as_of=None, symbols=None,
                 features=None, transform=None) -> DataFrame:
    """Rebuild a gold table from stored silver bars for all (or the listed) symbols at once."""
    silver = prepare_silver(spark, folder, Lake.staged(spark, folder))
    gold = build_gold(silver, tf, as_of, symbols, features, transform)
    return read_table(spark, write_gold(spark, gold, lake, name, tf))


ALL_TIMEFRAMES = list(TIMEFRAMES)


# ---------------------------------------------------------------- queries over the input folder


def kline_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the exchange archive lines as the bronze bar table and return it."""
    return land_bronze(spark, folder, Lake.staged(spark, folder)).select(*BRONZE_COLUMNS)


def silver_bars_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the bronze bars into the insert-only silver table and return it."""
    return prepare_silver(spark, folder, Lake.staged(spark, folder)).select(*SILVER_COLUMNS)


def resample_bars_query(spark: SparkSession, folder: str, tf: str = "5m") -> DataFrame:
    """Silver bars resampled to ``tf`` per symbol, with the number of minutes per bar."""
    silver = prepare_silver(spark, folder, Lake.staged(spark, folder))
    return resample_bars(silver, tf, with_count=True).select(
        "symbol", "timestamp", "open", "high", "low", "close", "volume", "n_bars")


GOLD_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "close_sma_20", "close_ema_20",
                "timestamp_close", "ingested_at", "latency_ms", "live", "year", "month"]


def gold_bars_rebuild(spark: SparkSession, folder: str, tf: str = "5m", as_of=None) -> DataFrame:
    """Rebuild the gold bar table at ``tf`` from stored silver bars of every symbol."""
    lake = Lake.fresh(spark, "gold_bars_rebuild")
    return rebuild_gold(spark, folder, lake, "bars", tf, as_of).select(*GOLD_COLUMNS)


def gold_momentum(spark: SparkSession, folder: str, symbols=None, as_of=None) -> DataFrame:
    """Gold 5-minute bars with 20-bar SMA and EMA of the close for the listed (or all) symbols."""
    lake = Lake.fresh(spark, "gold_momentum")
    return rebuild_gold(spark, folder, lake, "momentum", "5m", as_of, symbols).select(*GOLD_COLUMNS[:-2])


def multi_timeframe_gold(spark: SparkSession, folder: str, as_of=None, timeframes=None,
                         lake: Lake | None = None) -> DataFrame:
    """Gold bars with moving averages for every symbol at every timeframe, one table per timeframe."""
    layers, lake = Lake.of_job(spark, folder, "multi_timeframe_gold", lake)
    return timeframe_tables(spark, prepare_silver(spark, folder, layers), lake, "bars", timeframes or ALL_TIMEFRAMES, as_of)


def timeframe_tables(spark: SparkSession, silver: DataFrame, lake: Lake, name: str, timeframes, as_of=None) -> DataFrame:
    """Write minute bars to ``gold/<name>/<tf>`` for each timeframe; returns all of them with ``tf``.

    All timeframes are resampled in one aggregation and get their features in one
    blocked pass keyed by (symbol, timeframe); the result is checkpointed once and each
    timeframe's rows are merged into their own gold table.  The merges are
    independent jobs over the checkpoint, so they are submitted together from a thread
    pool and the scheduler runs their tasks side by side.
    """

    from tidewater.operators.bars import as_timestamp
    from tidewater.operators.resample import resample_timeframes

    tfs = {tf: TIMEFRAMES[tf] for tf in timeframes}
    bars = resample_timeframes(silver.select(*GOLD_BAR_COLUMNS), tfs, as_of=as_timestamp(as_of))
    gold = add_features(bars, default_features(), keys=("symbol", "tf"))
    gold = partition_columns(gold.withColumns({
        "ingested_at": F.current_timestamp(), "latency_ms": F.lit(None).cast("long"), "live": F.lit(False),
    }), with_ingested_at=False).checkpoint(eager=True)

    def merge_one(tf: str) -> str:
        return write_gold(spark, gold.where(F.col("tf") == tf).drop("tf"), lake, name, tf)

    with ThreadPoolExecutor(max_workers=len(tfs)) as pool:
        paths = dict(zip(tfs, pool.map(merge_one, tfs)))
    out = None
    for tf in tfs:
        part = read_table(spark, paths[tf]).withColumn("tf", F.lit(tf))
        out = part if out is None else out.unionByName(part)
    return out.select("symbol", "tf", "timestamp", "open", "high", "low", "close", "volume", "close_sma_20",
                      "close_ema_20", "timestamp_close", "live")


def high_water_mark_query(spark: SparkSession, folder: str, symbol: str | None = None) -> DataFrame:
    """Latest stored bar time per symbol of the bronze bar table."""
    from tidewater.sources.lake import high_water_mark

    bronze = kline_archive_ingest(spark, folder)
    if symbol is not None:
        bronze = bronze.where(F.col("symbol") == F.lit(symbol))
    return high_water_mark(bronze)


SILVER_SCHEMA = ("symbol string, timestamp timestamp, timestamp_close timestamp, open double, high double, "
                 "low double, close double, volume double, year int, month int")


def scan_table(spark: SparkSession, folder: str, symbol: str = "ORBUSDT", path: str | None = None) -> DataFrame:
    """One symbol's stored rows of the bronze bar table; a missing table reads as empty."""
    if path is None:
        lake = Lake.fresh(spark, "scan_table")
        path = ingest_archive_lines(spark, read_input(spark, folder, "kline_archive"), lake)
    stored = read_table(spark, path)
    if stored is None:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return stored.where(F.col("symbol") == F.lit(symbol)).select(*SILVER_COLUMNS)


def resume_ingest(spark: SparkSession, bars: DataFrame, path: str, default_start) -> DataFrame:
    """Insert bars from each symbol's last stored bar plus one minute (or ``default_start``).

    The high-water mark is one row per symbol; bars earlier than a symbol's start are
    never read, even if storage misses them.  Returns the rows this run inserted.
    """
    from tidewater.operators.bars import as_timestamp
    from tidewater.sources.lake import dedup_keys, high_water_mark

    stored = read_table(spark, path)
    default = as_timestamp(default_start)
    if stored is None:
        start = bars.select("symbol").distinct().withColumn("__start", default)
    else:
        hwm = high_water_mark(stored)
        start = bars.select("symbol").distinct().join(hwm, "symbol", "left").select(
            "symbol", F.coalesce(F.timestamp_micros(F.unix_micros("last_timestamp") + F.lit(60_000_000)),
                                 default).alias("__start"))
    wanted = bars.join(start, "symbol", "inner").where(F.col("timestamp") >= F.col("__start")).drop("__start")
    new = dedup_keys(wanted, ["symbol", "timestamp"])
    if stored is not None:
        new = new.join(stored.select("symbol", "timestamp", "year", "month"), ["symbol", "timestamp", "year", "month"],
                       "left_anti")
    new = new.checkpoint(eager=True)
    merge_insert(spark, new, path)
    return new


def backfill(spark: SparkSession, lake: Lake, archive_lines: DataFrame, rest_payloads: DataFrame, symbols, start, end,
             as_of) -> str:
    """Fill bronze bars for ``symbols`` (None: all) and ``[start, end]``: archive files for
    months before the month of ``as_of``, REST payloads for that month.  Stored keys are kept.

    The months of the range are generated as rows (``sequence`` by one month), so the
    archive scan is limited to the listed files with a semi join.
    """
    from tidewater.operators.bars import as_timestamp
    from tidewater.sources.klines import rest_payload_to_bars

    lo, hi, now = as_timestamp(start), as_timestamp(end), as_timestamp(as_of)
    current = F.date_format(F.date_trunc("month", now), "yyyy-MM")
    months = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.date_trunc("month", lo)), F.to_date(F.date_trunc("month", hi)), F.expr("INTERVAL 1 MONTH"))
    ).alias("m")).select(F.date_format("m", "yyyy-MM").alias("file_month"))
    past_months = months.where(F.col("file_month") < current)
    if symbols is not None:
        archive_lines = archive_lines.where(F.col("symbol").isin(list(symbols)))
        rest_payloads = rest_payloads.where(F.col("symbol").isin(list(symbols)))
    lines = archive_lines.join(past_months, "file_month", "left_semi")
    archived = archive_to_bars(lines)
    rest = rest_payload_to_bars(rest_payloads)
    rest = rest.where(F.date_format("timestamp", "yyyy-MM") == current)
    bars = archived.unionByName(rest).where((F.col("timestamp") >= lo) & (F.col("timestamp") <= hi))
    path = lake.path("bronze", BRONZE_KLINE)
    merge_insert(spark, partition_columns(bars, with_ingested_at=False), path)
    return path


# ---------------------------------------------------------------- DuckDB reference SQL
# Reference results over the raw input tables (views named after them), used by tests.

BRONZE_BARS_CTE = """
units AS (
  SELECT symbol, file_month, max(open_time) > 1000000000000000 AS micros
  FROM kline_archive GROUP BY symbol, file_month
),
lines AS (
  SELECT a.symbol,
         make_timestamp(CASE WHEN u.micros THEN a.open_time ELSE a.open_time * 1000 END) AS timestamp,
         make_timestamp(CASE WHEN u.micros THEN a.close_time ELSE a.close_time * 1000 END) AS timestamp_close,
         a.open, a.high, a.low, a.close, a.volume
  FROM kline_archive a JOIN units u USING (symbol, file_month)
),
bronze AS (
  SELECT DISTINCT ON (symbol, timestamp) symbol, timestamp, timestamp_close, open, high, low, close, volume,
         CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month
  FROM lines
  ORDER BY symbol, timestamp, timestamp_close NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST,
           close NULLS FIRST, volume NULLS FIRST
)"""

SILVER_BARS_CTE = BRONZE_BARS_CTE + """,
filled AS (
  SELECT symbol, timestamp, timestamp_close, year, month,
         CASE WHEN open IS NULL OR isinf(open) THEN 'NaN'::DOUBLE ELSE open END AS o,
         CASE WHEN high IS NULL OR isinf(high) THEN 'NaN'::DOUBLE ELSE high END AS h,
         CASE WHEN low IS NULL OR isinf(low) THEN 'NaN'::DOUBLE ELSE low END AS l,
         CASE WHEN close IS NULL OR isinf(close) THEN 'NaN'::DOUBLE ELSE close END AS c,
         CASE WHEN volume IS NULL OR isinf(volume) THEN 'NaN'::DOUBLE ELSE volume END AS v
  FROM bronze
),
flagged AS (
  SELECT *, ((NOT isnan(h) AND NOT isnan(l) AND h < l) OR (NOT isnan(l) AND l < 0)) AS bad FROM filled
),
silver AS (
  SELECT symbol, timestamp, timestamp_close,
         CASE WHEN bad THEN 'NaN'::DOUBLE ELSE o END AS open,
         CASE WHEN bad THEN 'NaN'::DOUBLE ELSE h END AS high,
         CASE WHEN bad THEN 'NaN'::DOUBLE ELSE l END AS low,
         CASE WHEN bad THEN 'NaN'::DOUBLE ELSE c END AS close,
         CASE WHEN v < 0 THEN 'NaN'::DOUBLE ELSE v END AS volume,
         year, month
  FROM flagged
)"""

SILVER_BARS_SQL = "WITH " + SILVER_BARS_CTE + "\nSELECT * FROM silver"

BARS_5M_CTE = SILVER_BARS_CTE + """,
bars AS (
  SELECT symbol, make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000) AS timestamp,
         arg_min(open, timestamp) AS open,
         coalesce(max(high) FILTER (WHERE NOT isnan(high)), 'NaN'::DOUBLE) AS high,
         coalesce(min(low) FILTER (WHERE NOT isnan(low)), 'NaN'::DOUBLE) AS low,
         arg_max(close, timestamp) AS close,
         sum(volume) AS volume,
         count(*) AS n_bars
  FROM silver GROUP BY 1, 2
)"""

RESAMPLE_BARS_5M_SQL = "WITH " + BARS_5M_CTE + "\nSELECT * FROM bars"

SCAN_TABLE_ORBUSDT_SQL = ("WITH " + BRONZE_BARS_CTE + "\nSELECT symbol, timestamp, timestamp_close, open, high, low, "
                          "close, volume, year, month FROM bronze WHERE symbol = 'ORBUSDT'")

HIGH_WATER_MARK_SQL = ("WITH " + BRONZE_BARS_CTE +
                       "\nSELECT symbol, max(timestamp) AS last_timestamp FROM bronze GROUP BY symbol")

BARS_CTE_TEMPLATE = SILVER_BARS_CTE + """,
bars AS (
  SELECT symbol, make_timestamp(CAST(floor(epoch_us(timestamp) / {us}) AS BIGINT) * {us}) AS timestamp,
         arg_min(open, timestamp) AS open,
         coalesce(max(high) FILTER (WHERE NOT isnan(high)), 'NaN'::DOUBLE) AS high,
         coalesce(min(low) FILTER (WHERE NOT isnan(low)), 'NaN'::DOUBLE) AS low,
         arg_max(close, timestamp) AS close,
         sum(volume) AS volume
  FROM silver GROUP BY 1, 2
)"""

BARS_1H_CTE = BARS_CTE_TEMPLATE.format(us=3_600_000_000)

# The bronze bar table after landing the archive (the run time column is left out).
KLINE_ARCHIVE_INGEST_SQL = ("WITH " + BRONZE_BARS_CTE + "\nSELECT symbol, timestamp, timestamp_close, open, high, low, "
                            "close, volume, year, month FROM bronze")

# Gold 5-minute bars with SMA 20 and the SMA-seeded EMA 20 of the close.  A run of
# finite closes starts after every NaN close; the EMA is seeded on a run's 20th bar and
# then follows alpha * close + (1 - alpha) * previous, computed recursively.
GOLD_5M_CTE = BARS_5M_CTE + """,
runs AS (
  SELECT *, sum(CASE WHEN isfinite(close) THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY timestamp) AS run_id
  FROM bars
),
pos AS (
  SELECT *,
         row_number() OVER (PARTITION BY symbol, run_id ORDER BY timestamp)
           - CASE WHEN run_id > 0 THEN 1 ELSE 0 END AS k,
         CASE WHEN sum(CASE WHEN isfinite(close) THEN 1 ELSE 0 END) OVER w20 = 20 THEN avg(close) OVER w20 END
           AS close_sma_20
  FROM runs
  WINDOW w20 AS (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
ema AS (
  SELECT symbol, run_id, k, timestamp, close_sma_20 AS e FROM pos WHERE k = 20 AND isfinite(close)
  UNION ALL
  SELECT p.symbol, p.run_id, p.k, p.timestamp,
         (CAST(2 AS DOUBLE) / 21) * p.close + (1 - CAST(2 AS DOUBLE) / 21) * ema.e
  FROM ema JOIN pos p ON p.symbol = ema.symbol AND p.run_id = ema.run_id AND p.k = ema.k + 1
),
gold AS (
  SELECT p.symbol, p.timestamp, p.open, p.high, p.low, p.close, p.volume, p.close_sma_20, ema.e AS close_ema_20,
         p.timestamp + INTERVAL 5 MINUTE AS timestamp_close, CAST(NULL AS BIGINT) AS latency_ms, false AS live
  FROM pos p LEFT JOIN ema ON ema.symbol = p.symbol AND ema.timestamp = p.timestamp
)"""

GOLD_MOMENTUM_SQL = "WITH RECURSIVE " + GOLD_5M_CTE + "\nSELECT * FROM gold"

EMA_CLOSE_20_5M_SQL = "WITH RECURSIVE " + GOLD_5M_CTE + "\nSELECT symbol, timestamp, close_ema_20 AS value FROM gold"

# The rebuilt 5-minute gold table (the run time column is left out).
GOLD_BARS_REBUILD_5M_SQL = ("WITH RECURSIVE " + GOLD_5M_CTE + "\nSELECT *, CAST(year(timestamp) AS INTEGER) AS year, "
                            "CAST(month(timestamp) AS INTEGER) AS month FROM gold")

# Gold bars of every symbol at every timeframe: bars per (symbol, timeframe) bucket, then
# SMA 20 and the recursive SMA-seeded EMA 20 per (symbol, timeframe).
MULTI_TIMEFRAME_GOLD_SQL = "WITH RECURSIVE " + SILVER_BARS_CTE + """,
tfs AS (SELECT * FROM (VALUES """ + ", ".join(f"('{tf}', {sec * 1_000_000})" for tf, sec in TIMEFRAMES.items()) + """)
        t(tf, us)),
bars AS (
  SELECT s.symbol, t.tf, t.us,
         make_timestamp(CAST(floor(epoch_us(s.timestamp) / t.us) AS BIGINT) * t.us) AS timestamp,
         arg_min(s.open, s.timestamp) AS open,
         coalesce(max(s.high) FILTER (WHERE NOT isnan(s.high)), 'NaN'::DOUBLE) AS high,
         coalesce(min(s.low) FILTER (WHERE NOT isnan(s.low)), 'NaN'::DOUBLE) AS low,
         arg_max(s.close, s.timestamp) AS close,
         sum(s.volume) AS volume
  FROM silver s, tfs t GROUP BY 1, 2, 3, 4
),
runs AS (
  SELECT *, sum(CASE WHEN isfinite(close) THEN 0 ELSE 1 END) OVER (PARTITION BY symbol, tf ORDER BY timestamp) AS run_id
  FROM bars
),
pos AS (
  SELECT *,
         row_number() OVER (PARTITION BY symbol, tf, run_id ORDER BY timestamp)
           - CASE WHEN run_id > 0 THEN 1 ELSE 0 END AS k,
         CASE WHEN sum(CASE WHEN isfinite(close) THEN 1 ELSE 0 END) OVER w20 = 20 THEN avg(close) OVER w20 END
           AS close_sma_20
  FROM runs
  WINDOW w20 AS (PARTITION BY symbol, tf ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
ema AS (
  SELECT symbol, tf, run_id, k, timestamp, close_sma_20 AS e FROM pos WHERE k = 20 AND isfinite(close)
  UNION ALL
  SELECT p.symbol, p.tf, p.run_id, p.k, p.timestamp,
         (CAST(2 AS DOUBLE) / 21) * p.close + (1 - CAST(2 AS DOUBLE) / 21) * ema.e
  FROM ema JOIN pos p ON p.symbol = ema.symbol AND p.tf = ema.tf AND p.run_id = ema.run_id AND p.k = ema.k + 1
)
SELECT p.symbol, p.tf, p.timestamp, p.open, p.high, p.low, p.close, p.volume, p.close_sma_20, ema.e AS close_ema_20,
       make_timestamp(epoch_us(p.timestamp) + p.us) AS timestamp_close, false AS live
FROM pos p LEFT JOIN ema ON ema.symbol = p.symbol AND ema.tf = p.tf AND ema.timestamp = p.timestamp"""
