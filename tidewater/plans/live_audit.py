"""Bars captured live, completed from REST responses and audited against the published archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.bars import partition_columns
from tidewater.operators.gaps import detect_gaps, gap_minutes
from tidewater.sources.inputs import read_input
from tidewater.sources.klines import archive_to_bars, closed_candles, rest_payload_to_bars
from tidewater.sources.lake import Lake, dedup_keys, merge_insert, read_table

PRICES = ["open", "high", "low", "close", "volume"]
MINUTE_COLUMNS = ["symbol", "timestamp", "timestamp_close", *PRICES, "live"]


def live_minutes(frames: DataFrame) -> DataFrame:
    """The first arrival of each closed candle, one row per symbol and minute."""
    return dedup_keys(closed_candles(frames), ["symbol", "timestamp"], prefer=["ingested_at"]).drop("ingested_at")


def final_rest_bars(responses: DataFrame) -> DataFrame:
    """Bars of answered REST requests that had closed when they were asked for, earliest request first."""
    answered = responses.where("status = 200")
    bars = rest_payload_to_bars(answered, "body", ("requested_at",)).where("timestamp_close < requested_at")
    return dedup_keys(bars, ["symbol", "timestamp"], prefer=["requested_at"]).drop("requested_at")


def rest_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Live one-minute bars, with the minutes that the stream missed taken from REST responses."""
    path = Lake.fresh(spark, "rest_gap_fill").path("bronze", "kline_minutes")
    live = partition_columns(live_minutes(read_input(spark, folder, "kline_messages")), with_ingested_at=False)
    merge_insert(spark, live.withColumn("live", F.lit(True)), path, unique=True)
    missing = gap_minutes(detect_gaps(read_table(spark, path).select("symbol", "timestamp")))
    bars = final_rest_bars(read_input(spark, folder, "kline_rest_pages")).join(missing, ["symbol", "timestamp"], "left_semi")
    merge_insert(spark, partition_columns(bars, with_ingested_at=False).withColumn("live", F.lit(False)), path, unique=True)
    return read_table(spark, path).select(*MINUTE_COLUMNS)


def same_values(left: str, right: str) -> Column:
    """Whether two structs agree in all prices and the volume; null equals null and NaN equals NaN."""
    return reduce(Column.__and__, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in PRICES))


def live_archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes where live bars are missing, surplus or unlike every archive line of that minute."""
    live = live_minutes(read_input(spark, folder, "kline_messages")).select("symbol", "timestamp", F.struct(*PRICES).alias("live"))
    spans = live.groupBy("symbol").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    lines = archive_to_bars(read_input(spark, folder, "kline_archive"))
    lines = (lines.join(spans, "symbol").where("timestamp between first and last")
             .select("symbol", "timestamp", F.struct(*PRICES).alias("archive")))
    both = live.join(lines, ["symbol", "timestamp"], "full")
    minutes = both.groupBy("symbol", "timestamp").agg(
        F.max(F.col("live").isNotNull()).alias("streamed"), F.max(F.col("archive").isNotNull()).alias("archived"),
        F.max(F.col("live").isNotNull() & F.col("archive").isNotNull() & same_values("live", "archive")).alias("same"),
        F.min("live.close").alias("live_close"), F.min("archive.close").alias("archive_close"))
    issue = (F.when(~F.col("streamed"), "missing_live").when(~F.col("archived"), "missing_archive").when(~F.col("same"), "changed"))
    return minutes.select("symbol", "timestamp", issue.alias("issue"), "live_close", "archive_close").where("issue is not null")


# ---------------------------------------------------------------- DuckDB reference SQL
# Reference results over the raw input tables (views named after them), used by tests.

LIVE_MINUTES_CTE = """
live AS (
  SELECT json_extract_string(payload, '$.data.k.s') AS symbol,
         make_timestamp(CAST(json_extract_string(payload, '$.data.k.t') AS BIGINT) * 1000) AS timestamp,
         make_timestamp(TRY_CAST(json_extract_string(payload, '$.data.k.T') AS BIGINT) * 1000) AS timestamp_close,
         TRY_CAST(json_extract_string(payload, '$.data.k.o') AS DOUBLE) AS open,
         TRY_CAST(json_extract_string(payload, '$.data.k.h') AS DOUBLE) AS high,
         TRY_CAST(json_extract_string(payload, '$.data.k.l') AS DOUBLE) AS low,
         TRY_CAST(json_extract_string(payload, '$.data.k.c') AS DOUBLE) AS close,
         TRY_CAST(json_extract_string(payload, '$.data.k.v') AS DOUBLE) AS volume
  FROM kline_messages
  WHERE json_valid(payload) AND json_type(payload, '$.data.k') = 'OBJECT'
    AND lower(json_extract_string(payload, '$.data.k.x')) = 'true'
    AND TRY_CAST(json_extract_string(payload, '$.data.k.t') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY recv_time) = 1
)"""

REST_GAP_FILL_SQL = "WITH " + LIVE_MINUTES_CTE + """,
k AS (
  SELECT symbol, requested_at, unnest(CAST(body AS JSON[])) AS bar FROM kline_rest_pages
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
rest AS (
  SELECT symbol, make_timestamp(CAST(bar->>0 AS BIGINT) * 1000) AS timestamp,
         make_timestamp(CAST(bar->>6 AS BIGINT) * 1000) AS timestamp_close, CAST(bar->>1 AS DOUBLE) AS open,
         CAST(bar->>2 AS DOUBLE) AS high, CAST(bar->>3 AS DOUBLE) AS low, CAST(bar->>4 AS DOUBLE) AS close,
         CAST(bar->>5 AS DOUBLE) AS volume
  FROM k WHERE make_timestamp(CAST(bar->>6 AS BIGINT) * 1000) < timezone('UTC', requested_at)
  QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY requested_at) = 1
),
span AS (SELECT symbol, min(timestamp) AS a, max(timestamp) AS b FROM live GROUP BY 1)
SELECT *, true AS live FROM live
UNION ALL
SELECT rest.*, false FROM rest JOIN span USING (symbol)
WHERE timestamp > a AND timestamp < b AND (symbol, timestamp) NOT IN (SELECT (symbol, timestamp) FROM live)"""

LIVE_ARCHIVE_AUDIT_SQL = "WITH " + LIVE_MINUTES_CTE + """,
span AS (SELECT symbol, min(timestamp) AS a, max(timestamp) AS b FROM live GROUP BY 1),
unit AS (SELECT symbol, file_month, CASE WHEN max(open_time) > 100000000000000 THEN 1 ELSE 1000 END AS f FROM kline_archive GROUP BY 1, 2),
archive AS (
  SELECT k.symbol, make_timestamp(k.open_time * f) AS timestamp, true AS found, open, high, low, close, volume
  FROM kline_archive k JOIN unit USING (symbol, file_month) JOIN span USING (symbol)
  WHERE make_timestamp(k.open_time * f) BETWEEN a AND b
),
m AS (
  SELECT symbol, timestamp, count(l.timestamp_close) > 0 AS streamed, count(a.found) > 0 AS archived,
         bool_or(l.open IS NOT DISTINCT FROM a.open AND l.high IS NOT DISTINCT FROM a.high AND l.low IS NOT DISTINCT FROM a.low
                 AND l.close IS NOT DISTINCT FROM a.close AND l.volume IS NOT DISTINCT FROM a.volume) AS same,
         min(l.close) AS live_close, min(a.close) AS archive_close
  FROM live l FULL JOIN archive a USING (symbol, timestamp) GROUP BY 1, 2
)
SELECT symbol, timestamp, CASE WHEN NOT streamed THEN 'missing_live' WHEN NOT archived THEN 'missing_archive' ELSE 'changed' END AS issue,
       live_close, archive_close
FROM m WHERE NOT (streamed AND archived AND same)"""
