"""Parsers for the broker, datafeed, macro, weather, crop-survey and gas feeds.

Each function takes the landed rows of one feed (as a DataFrame) and returns typed
bronze rows.  All parsing is JVM-side (``from_json``, ``try_cast``, ``inline``) except
the binary candle files, whose LZMA records are decoded per file in an Arrow batch
function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.values import nan, parse_number_or_nan

# ---------------------------------------------------------------- broker quotes


def _mid(price: Column) -> Column:
    bid, ask = price["bid"], price["ask"]
    return F.coalesce((bid + ask) / F.lit(2.0), bid, ask)


def quote_bars(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Broker price rows to mid-price bars with spreads, one row per poll and bar.

    Rows whose broker code is unknown are dropped (inner join to the instrument map,
    which is a small dimension).  ``fetched_at`` is kept so merges can let the earliest
    poll win.
    """
    inst = instruments.select(F.col("capital_epic").alias("epic"), "symbol")
    q = quotes.join(inst, "epic", "inner")
    return q.select(
        "symbol",
        F.col("snapshot_time_utc").try_cast("timestamp").alias("timestamp"),
        _mid(F.col("open_price")).alias("open"),
        _mid(F.col("high_price")).alias("high"),
        _mid(F.col("low_price")).alias("low"),
        _mid(F.col("close_price")).alias("close"),
        F.coalesce(F.col("last_traded_volume").cast("double"), F.lit(0.0)).alias("volume"),
        (F.col("open_price.ask") - F.col("open_price.bid")).alias("spread_open"),
        (F.col("close_price.ask") - F.col("close_price.bid")).alias("spread_close"),
        "fetched_at",
        F.col("resolution"),
    )


# ---------------------------------------------------------------- datafeed candle files

# One candle record: big-endian uint32 seconds, open, close, low, high, float32 volume.
CANDLE_RECORD = ">u4,>u4,>u4,>u4,>u4,>f4"
CANDLE_RECORD_BYTES = 24


def _decode_candle_batches(batches):
    """One batch of records per file, so that a task holds the records of one file at a time."""
    import lzma

    import numpy as np
    import pyarrow as pa

    dtype = np.dtype([("s", ">u4"), ("o", ">u4"), ("c", ">u4"), ("l", ">u4"), ("h", ">u4"), ("v", ">f4")])
    schema = _CANDLE_ARROW_SCHEMA()
    for batch in batches:
        for code, day, side, content in zip(*(batch.column(c) for c in ("datafeed_code", "day", "side", "content"))):
            blob = content.as_py()
            if not blob:
                continue
            try:
                raw = lzma.decompress(blob, format=lzma.FORMAT_ALONE)
            except lzma.LZMAError:
                raw = lzma.decompress(blob)
            rec = np.frombuffer(raw, dtype=dtype, count=len(raw) // CANDLE_RECORD_BYTES)
            of_file = [pa.repeat(value, len(rec)) for value in (code, day, side)]
            numbers = [pa.array(rec[c].astype("int64")) for c in "soclh"] + [pa.array(rec["v"].astype("float64"))]
            yield pa.RecordBatch.from_arrays(of_file + numbers, schema=schema)


def _CANDLE_ARROW_SCHEMA():
    import pyarrow as pa

    return pa.schema([
        ("datafeed_code", pa.string()), ("day", pa.date32()), ("side", pa.string()),
        ("seconds", pa.int64()), ("open", pa.int64()), ("close", pa.int64()),
        ("low", pa.int64()), ("high", pa.int64()), ("volume", pa.float64()),
    ])


DECODED_CANDLE_SCHEMA = (
    "datafeed_code string, day date, side string, seconds bigint, open bigint, close bigint, "
    "low bigint, high bigint, volume double"
)


def decode_candle_files(files: DataFrame) -> DataFrame:
    """Decode LZMA candle files into one row per record (integer prices, float volume).

    Each task decodes whole files from its own Arrow batches; empty files give no rows.
    Decompression is CPU-bound, so when the landed table has fewer input partitions
    than the cluster has cores, the (compressed) files are first spread round-robin
    over that many tasks; a large input keeps its own splits and is not shuffled.
    """
    nonempty = files.where(F.col("size_bytes") > 0).select("datafeed_code", "day", "side", "content")
    cores = nonempty.sparkSession.sparkContext.defaultParallelism
    if nonempty.rdd.getNumPartitions() < cores:
        nonempty = nonempty.repartition(cores)
    return nonempty.mapInArrow(_decode_candle_batches, DECODED_CANDLE_SCHEMA)


def candle_mid_bars(files: DataFrame, instruments: DataFrame) -> DataFrame:
    """Datafeed bid and ask candle files to one-minute mid bars with summed volume and spreads.

    Prices are divided by the instrument's ``price_scale``.  Bid and ask records are
    paired by one aggregation per (symbol, minute) that keeps one record of each side
    (files decoded once, partial aggregation before the shuffle); minutes with only
    one side give no rows.
    """
    inst = instruments.where(F.col("datafeed_code").isNotNull()).select("datafeed_code", "symbol", "price_scale")
    rec = decode_candle_files(files).join(inst, "datafeed_code", "inner")
    scale = F.col("price_scale")
    typed = rec.select(
        "symbol", "side",
        (F.unix_micros(F.col("day").cast("timestamp")) + F.col("seconds") * F.lit(1_000_000)).alias("__us"),
        F.struct(*[(F.col(c) / scale).alias(c) for c in ("open", "high", "low", "close")], "volume").alias("__r"),
    )
    pairs = typed.groupBy("symbol", "__us").agg(
        F.max(F.when(F.col("side") == "BID", F.col("__r"))).alias("b"),
        F.max(F.when(F.col("side") == "ASK", F.col("__r"))).alias("a"),
    ).where(F.col("b").isNotNull() & F.col("a").isNotNull())

    def b(c):
        return F.col(f"b.{c}")

    def a(c):
        return F.col(f"a.{c}")

    return pairs.select(
        "symbol",
        F.timestamp_micros("__us").alias("timestamp"),
        *[((b(c) + a(c)) / F.lit(2.0)).alias(c) for c in ("open", "high", "low", "close")],
        (b("volume") + a("volume")).alias("volume"),
        (a("open") - b("open")).alias("spread_open"),
        (a("close") - b("close")).alias("spread_close"),
    )


# ---------------------------------------------------------------- macro series

# Macro series are released at 16:30 New York time on their observation date.
MACRO_RELEASE_TIME = "16:30:00"
MACRO_RELEASE_ZONE = "America/New_York"


def macro_releases(observations: DataFrame) -> DataFrame:
    """Macro observations to releases stamped at their UTC release time.

    ``value`` is the text as a double; '.', empty text and null give NaN.  The
    ``realtime_start`` vintage is kept so the current vintage can win a merge.
    """
    local = F.concat_ws(" ", F.col("date"), F.lit(MACRO_RELEASE_TIME)).try_cast("timestamp")
    return observations.select(
        F.col("series_id").alias("symbol"),
        F.to_utc_timestamp(local, MACRO_RELEASE_ZONE).alias("timestamp"),
        F.coalesce(F.trim(F.col("value")).try_cast("double"), nan()).alias("value"),
        F.col("realtime_start"),
    ).where(F.col("timestamp").isNotNull())


# ---------------------------------------------------------------- weather

WEATHER_MEASURES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precip": "precipitation_sum",
    "wind_speed_max": "wind_speed_10m_max",
}


def weather_days(responses: DataFrame) -> DataFrame:
    """Explode daily weather responses (parallel lists) into one row per location and day.

    A null element, a null list or a non-numeric value gives NaN.  ``requested_at``
    is kept so the earliest response can win a merge.
    """
    pos_values = {
        name: F.coalesce(F.try_element_at(F.col(src), F.col("__i") + 1).cast("double"), nan())
        for name, src in WEATHER_MEASURES.items()
    }
    exploded = responses.select(
        F.col("location").alias("symbol"), "requested_at",
        *WEATHER_MEASURES.values(),
        F.posexplode("time").alias("__i", "__day"),
    )
    return exploded.select(
        "symbol",
        F.try_to_timestamp(F.col("__day"), F.lit("yyyy-MM-dd")).alias("timestamp"),
        *[c.alias(n) for n, c in pos_values.items()],
        "requested_at",
    ).where(F.col("timestamp").isNotNull())


# ---------------------------------------------------------------- crop surveys

# Approximate publication dates of planted-acreage figures (16:00 UTC in the crop year):
# winter wheat on Jan 12; spring wheat, durum, corn and soybeans on Jun 30; others Jul 1.
ACREAGE_RELEASE_HOUR = 16
ACREAGE_JAN_12 = [("WHEAT", "WINTER")]
ACREAGE_JUN_30 = [("WHEAT", "SPRING, (EXCL DURUM)"), ("WHEAT", "DURUM"), ("CORN", "ALL"), ("SOYBEANS", "ALL")]


def acreage_releases(reports: DataFrame) -> DataFrame:
    """Planted acreage per commodity, class, state and year, stamped at publication time."""
    rows = reports.where(
        (F.col("statisticcat_desc") == "AREA PLANTED") & (F.col("agg_level_desc") == "STATE")
        & (F.col("reference_period_desc") == "YEAR")
        & F.col("value").isNotNull() & F.col("year").isNotNull() & F.col("state_alpha").isNotNull()
    )
    commodity = F.col("commodity_desc")
    cls = F.coalesce(F.trim(F.col("class_desc")), F.lit("ALL"))

    def any_of(pairs):
        cond = F.lit(False)
        for c, k in pairs:
            cond = cond | ((commodity == F.lit(c)) & (cls == F.lit(k)))
        return cond

    month = F.when(any_of(ACREAGE_JAN_12), F.lit(1)).when(any_of(ACREAGE_JUN_30), F.lit(6)).otherwise(F.lit(7))
    day = F.when(any_of(ACREAGE_JAN_12), F.lit(12)).when(any_of(ACREAGE_JUN_30), F.lit(30)).otherwise(F.lit(1))
    return rows.select(
        F.make_timestamp_ntz(F.col("year"), month, day, F.lit(ACREAGE_RELEASE_HOUR), F.lit(0), F.lit(0))
        .cast("timestamp").alias("timestamp"),
        F.col("state_alpha").alias("state"),
        F.col("year").cast("int").alias("year"),
        commodity.alias("commodity"),
        cls.alias("class_desc"),
        parse_number_or_nan("value").alias("planted_acres"),
    )


# ---------------------------------------------------------------- gas

GAS_BODY_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("avgTime", T.DoubleType()),
    T.StructField("avgTx", T.DoubleType()),
    T.StructField("avgGas", T.DoubleType()),
    T.StructField("speeds", T.ArrayType(T.StructType([
        T.StructField("acceptance", T.DoubleType()),
        T.StructField("maxFeePerGas", T.DoubleType()),
        T.StructField("maxPriorityFeePerGas", T.DoubleType()),
        T.StructField("baseFee", T.DoubleType()),
        T.StructField("estimatedFee", T.DoubleType()),
    ]))),
])


def gas_samples(snapshots: DataFrame) -> DataFrame:
    """Gas snapshot bodies to price samples; bodies that are not valid JSON give no row.

    price = ``maxFeePerGas`` of the first speed (NaN when speeds are missing or empty);
    averages are 0 when missing.  ``polled_at`` is kept so the earliest poll can win.
    """
    body = F.from_json(F.col("body"), GAS_BODY_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = snapshots.select("polled_at", body.alias("b"), F.json_object_keys("body").alias("__keys"))
    # json_object_keys is null for anything but a complete JSON object (e.g. truncated bodies).
    valid = parsed.where(F.col("b").isNotNull() & F.col("__keys").isNotNull())
    first_speed = F.try_element_at(F.col("b.speeds"), F.lit(1))
    return valid.select(
        F.coalesce(F.col("b.timestamp").try_cast("timestamp"), F.col("polled_at")).alias("timestamp"),
        F.coalesce(first_speed["maxFeePerGas"], nan()).alias("price"),
        F.coalesce(F.col("b.avgGas"), F.lit(0.0)).alias("avg_gas"),
        F.coalesce(F.col("b.avgTime"), F.lit(0.0)).alias("avg_time"),
        F.coalesce(F.col("b.avgTx"), F.lit(0.0)).alias("avg_tx"),
        "polled_at",
    )


GAS_HISTORY_RENAMES = {"gas_open": "open", "gas_high": "high", "gas_low": "low", "gas_close": "close"}


def gas_history_bars(history: DataFrame) -> DataFrame:
    """Exported hourly gas OHLC rows: ``' UTC'`` stripped from the time, columns renamed.

    A column is renamed only when its target name is not already present.
    """
    present = set(history.columns)
    renames = {src: dst for src, dst in GAS_HISTORY_RENAMES.items() if src in present and dst not in present}
    out = history.withColumnsRenamed(renames) if renames else history
    ts = F.regexp_replace(F.col("timestamp_1h"), r"\s*UTC$", "").try_cast("timestamp")
    return out.withColumn("timestamp", ts).drop("timestamp_1h").where(F.col("timestamp").isNotNull())


GAS_CANDLES_SCHEMA = T.StructType([
    T.StructField("candles", T.ArrayType(T.StructType([
        T.StructField("timestamp", T.StringType()),
        T.StructField("gasPrice", T.StructType([
            T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
            T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
        ])),
        T.StructField("samples", T.LongType()),
    ]))),
])


def gas_candles(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Nested gas candle payloads to flat OHLC rows.

    The time is epoch seconds or ISO text (either parses as UTC); missing samples are 0.
    """
    doc = F.from_json(F.col(payload_col), GAS_CANDLES_SCHEMA)
    c = F.col("c")
    t = c["timestamp"]
    as_epoch = F.when(t.rlike(r"^\s*-?\d+(\.\d+)?\s*$"), F.timestamp_seconds(t.try_cast("double").cast("long")))
    return payloads.select(F.explode(doc["candles"]).alias("c")).select(
        F.coalesce(as_epoch, t.try_cast("timestamp")).alias("timestamp"),
        c["gasPrice"]["open"].alias("open"),
        c["gasPrice"]["high"].alias("high"),
        c["gasPrice"]["low"].alias("low"),
        c["gasPrice"]["close"].alias("close"),
        F.coalesce(c["samples"], F.lit(0)).cast("long").alias("samples"),
    )
