"""Exchange 1-minute kline feeds: monthly archive lines, REST payloads and websocket frames.

Each parser turns landed payloads into typed bars with the bronze bar columns
``symbol, timestamp, timestamp_close, open, high, low, close, volume``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.values import epoch_to_timestamp

# The 12 columns of an exchange kline archive CSV line, in file order.
ARCHIVE_COLUMNS = T.StructType([
    T.StructField("open_time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("close_time", T.LongType()),
    T.StructField("quote_volume", T.DoubleType()),
    T.StructField("trades", T.LongType()),
    T.StructField("taker_buy_volume", T.DoubleType()),
    T.StructField("taker_buy_quote_volume", T.DoubleType()),
    T.StructField("ignore", T.StringType()),
])

# An archive file's epochs are microseconds when its largest open time exceeds this.
MICROS_THRESHOLD = 10 ** 15

BAR_COLUMNS = ["symbol", "timestamp", "timestamp_close", "open", "high", "low", "close", "volume"]


def conform_archive_lines(lines: DataFrame) -> DataFrame:
    """Project landed archive lines onto ``symbol, file_month`` plus the 12-column schema."""
    cols = [F.col("symbol").cast("string"), F.col("file_month").cast("string")]
    cols += [F.col(f.name).cast(f.dataType).alias(f.name) for f in ARCHIVE_COLUMNS.fields]
    return lines.select(*cols)


def parse_archive_csv(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Headerless archive CSV text lines (with ``symbol`` and ``file_month``) to typed lines."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARCHIVE_COLUMNS.fields)
    parsed = F.from_csv(F.col(text_col), ddl, {"mode": "PERMISSIVE"})
    return lines.select("symbol", "file_month", parsed.alias("l")).select("symbol", "file_month", "l.*")


def read_archive_zips(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly archive ZIP files ``<SYMBOL>-1m-<YYYY-MM>.zip`` into archive lines.

    Only the first member of each ZIP is read.  Files are decoded in parallel, one
    Arrow batch at a time; each output row is one CSV line.
    """
    import io
    import zipfile

    import pyarrow as pa

    def unzip(batches):
        for batch in batches:
            paths, contents = batch.column("path").to_pylist(), batch.column("content").to_pylist()
            syms, months, texts = [], [], []
            for p, blob in zip(paths, contents):
                name = p.rsplit("/", 1)[-1]
                stem = name[:-4] if name.lower().endswith(".zip") else name
                parts = stem.split("-")
                symbol, month = parts[0], "-".join(parts[-2:])
                with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                    members = zf.namelist()
                    if not members:
                        continue
                    text = zf.read(members[0]).decode("utf-8", "replace")
                for line in text.splitlines():
                    if line.strip():
                        syms.append(symbol)
                        months.append(month)
                        texts.append(line)
            yield pa.RecordBatch.from_pydict({"symbol": syms, "file_month": months, "value": texts})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    raw = files.select("path", "content").mapInArrow(unzip, "symbol string, file_month string, value string")
    return parse_archive_csv(raw)


def archive_to_bars(lines: DataFrame) -> DataFrame:
    """Typed archive lines to bars; the epoch unit is decided per file (symbol, file_month).

    The per-file maximum is a small aggregate (one row per file) joined back to the lines.
    """
    lines = conform_archive_lines(lines)
    units = (
        lines.groupBy("symbol", "file_month")
        .agg((F.max("open_time") > F.lit(MICROS_THRESHOLD)).alias("__micros"))
    )
    with_unit = lines.join(units, ["symbol", "file_month"], "inner")
    return with_unit.select(
        "symbol",
        epoch_to_timestamp("open_time", F.col("__micros")).alias("timestamp"),
        epoch_to_timestamp("close_time", F.col("__micros")).alias("timestamp_close"),
        "open", "high", "low", "close", "volume",
    )


def rest_payload_to_bars(payloads: DataFrame, payload_col: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """REST kline payloads (JSON lists of positional lists, with ``symbol``) to bars.

    A bar is ``[open ms, open, high, low, close, volume, close ms, ...]``.  Each is read by
    itself: an element that is no list, or has no open time, gives no bar and harms no other,
    and a short list leaves its last values null.  A payload that is no JSON list gives none.
    Bars carry the ``keep`` columns of their payload.
    """
    elements = payloads.select("symbol", *keep, F.explode(F.from_json(F.col(payload_col), "array<string>")).alias("element"))
    lists = elements.where(F.ltrim("element").startswith("[")).withColumn("k", F.from_json("element", "array<string>"))
    item = lambda i, kind: F.get("k", F.lit(i)).try_cast(kind)
    return lists.select(
        "symbol", *keep, F.timestamp_millis(item(0, "long")).alias("timestamp"), F.timestamp_millis(item(6, "long")).alias("timestamp_close"),
        *(item(i, "double").alias(c) for i, c in enumerate(("open", "high", "low", "close", "volume"), 1)),
    ).where(F.col("timestamp").isNotNull())


def encode_rest_payloads(bars: DataFrame, per: list[str] | None = None) -> DataFrame:
    """Encode bars as REST kline payloads, one JSON document per symbol and month.

    Used to land archive data in the REST form the exchange serves for the current month.
    """
    per = per or ["symbol", F.date_format("timestamp", "yyyy-MM").alias("__month")]
    row = F.array(
        F.unix_millis("timestamp").cast("string"),
        F.col("open").cast("string"), F.col("high").cast("string"),
        F.col("low").cast("string"), F.col("close").cast("string"),
        F.col("volume").cast("string"),
        F.unix_millis("timestamp_close").cast("string"),
    )
    return (
        bars.select(*[p if not isinstance(p, str) else F.col(p) for p in per], row.alias("r"))
        .groupBy("symbol", "__month")
        .agg(F.to_json(F.collect_list("r")).alias("payload"))
    )


# The websocket kline frame as far as the parser reads it.  The candle object ``data.k``
# is read as a map because its keys differ only in case ("t" open time, "T" close time),
# which struct field resolution would treat as the same name.
FRAME_SCHEMA = "struct<data: struct<k: map<string, string>>>"


def closed_candles(frames: DataFrame, payload_col: str = "payload", recv_col: str = "recv_time") -> DataFrame:
    """Websocket frames to closed one-minute candles (works on batch and streaming frames).

    A frame counts when it is valid JSON with an object ``data.k`` whose ``x`` is true.
    Subscription acknowledgements, open-candle updates and truncated frames are dropped
    without failing the job.
    """
    parsed = F.from_json(F.col(payload_col), FRAME_SCHEMA, {"mode": "PERMISSIVE"})
    k = F.col("f.data.k")
    return (
        frames.select(parsed.alias("f"), F.col(recv_col).alias("ingested_at"),
                      F.json_object_keys(F.col(payload_col)).alias("__keys"))
        .where(F.col("__keys").isNotNull() & k.isNotNull() & (F.lower(k["x"]) == F.lit("true")) & k["t"].try_cast("long").isNotNull())
        .select(
            k["s"].alias("symbol"),
            F.timestamp_millis(k["t"].try_cast("long")).alias("timestamp"),
            F.timestamp_millis(k["T"].try_cast("long")).alias("timestamp_close"),
            k["o"].try_cast("double").alias("open"),
            k["h"].try_cast("double").alias("high"),
            k["l"].try_cast("double").alias("low"),
            k["c"].try_cast("double").alias("close"),
            k["v"].try_cast("double").alias("volume"),
            "ingested_at",
        )
    )
