"""Layered Parquet tables with idempotent, keyed merges.

Tables live under ``<root>/<layer>/<name>`` (gold: ``<root>/gold/<name>/<timeframe>``),
partitioned by ``symbol, year, month`` unless a job says otherwise.

Parquet has no atomic MERGE, so the two merge modes are built from joins:

* :func:`merge_insert` - stored rows win; only keys not yet stored are appended.
  Replaying the same input appends nothing.
* :func:`merge_update` - incoming rows replace matching keys.  Only the partitions
  the batch touches are rewritten (dynamic partition overwrite); the merged rows are
  first checkpointed to the shared checkpoint folder, so the rewrite never reads the
  files it replaces and a retried job produces the same table.

Both assume one writer per table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import _join, fresh_lake_path, lake_root, shared_dir

BAR_PARTITIONS = ("symbol", "year", "month")
BAR_KEYS = ("symbol", "timestamp")
LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """A lake root holding the bronze, silver and gold layers."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Lake":
        """A new, empty lake for one run, under the shared folder of the session."""
        return cls(fresh_lake_path(spark, name))

    @classmethod
    def default(cls, spark: SparkSession) -> "Lake":
        return cls(lake_root(spark))

    @classmethod
    def staged(cls, spark: SparkSession, folder: str) -> "Lake":
        """The session's lake of prerequisite layers landed from one input folder.

        Jobs that only read a layer (silver bars, landed feeds) share it, so each layer
        is built once per session and input folder; every job still writes its own
        outputs to a lake of its own.
        """
        key = (spark.sparkContext.applicationId, folder)
        if key not in _STAGED_ROOTS:
            _STAGED_ROOTS[key] = fresh_lake_path(spark, "staged")
        return cls(_STAGED_ROOTS[key])

    @classmethod
    def of_job(cls, spark: SparkSession, folder: str, name: str, lake: "Lake | None" = None) -> tuple["Lake", "Lake"]:
        """Where a job reads landed layers, and where it writes its table: ``lake`` for both, if given."""
        return (lake, lake) if lake else (cls.staged(spark, folder), cls.fresh(spark, name))

    def path(self, layer: str, name: str, timeframe: str | None = None) -> str:
        if layer not in LAYERS and not layer.startswith("_"):
            raise ValueError(f"unknown layer {layer!r}")
        parts = [layer, name] + ([timeframe] if timeframe else [])
        return _join(self.root, *parts)


_STAGED_ROOTS: dict[tuple[str, str], str] = {}
_DONE: dict[tuple[str, str], tuple[object, DataFrame]] = {}


def landed_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number and total size of the files in a landing folder; both grow when data lands."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path)
    return found.getFileCount(), found.getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at a path."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def once_per_lake(step: str):
    """Decorate ``fn(spark, folder, lake) -> DataFrame`` so it runs once per state of the folder.

    ``fn`` merges the landed input into a table and returns a read of it.  Later calls for
    the same lake get that read back until more data lands; then ``fn`` merges again.
    """
    def wrap(fn):
        def run(spark, folder, lake, *args, **kwargs):
            if args or kwargs:
                return fn(spark, folder, lake, *args, **kwargs)
            key, state = (lake.root, step), (folder, *landed_size(spark, folder))
            if key not in _DONE or _DONE[key][0] != state:
                _DONE[key] = state, fn(spark, folder, lake)
            return _DONE[key][1]
        run.__name__ = fn.__name__
        run.__doc__ = fn.__doc__
        return run
    return wrap


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a stored table, or ``None`` when nothing has been written there yet."""
    try:
        reader = spark.read.option("mergeSchema", "false")
        if schema is not None:
            reader = reader.schema(schema)
        return _normalise_partitions(reader.parquet(path))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table; a missing table reads as an empty frame of ``schema``."""
    df = read_table(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return df


def _normalise_partitions(df: DataFrame) -> DataFrame:
    # Partition discovery infers value types; symbols are always text, years and months ints.
    casts = {}
    if "symbol" in df.columns:
        casts["symbol"] = F.col("symbol").cast("string")
    for c in ("year", "month"):
        if c in df.columns:
            casts[c] = F.col(c).cast("int")
    return df.withColumns(casts) if casts else df


def dedup_keys(df: DataFrame, keys: list[str] | tuple[str, ...], prefer: list | None = None,
               latest: bool = False) -> DataFrame:
    """One row per key.

    With ``prefer`` (columns or column expressions), the row with the smallest ``prefer``
    values wins (the largest with ``latest``); otherwise the smallest row by value, which
    makes "any one" deterministic.
    It is an aggregation, so exact copies collapse map-side before the shuffle even when
    one key holds most of the rows.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    row = F.struct(*[F.col(c) for c in others])
    if prefer:
        order = F.struct(*[F.col(p) if isinstance(p, str) else p for p in prefer])
        picked = F.max_by(row, order) if latest else F.min_by(row, order)
    else:
        picked = F.min(row)
    return df.groupBy(*keys).agg(picked.alias("__row")).select(*keys, "__row.*").select(*df.columns)


def _write(df: DataFrame, path: str, partition_by, mode: str, sort_by=None, by_size: bool = False) -> None:
    """Write with one writer task per table partition and rows sorted by time inside files.

    The shuffle uses the session's partition count explicitly, so adaptive execution does
    not collapse a many-partition write into one or two tasks, unless ``by_size`` asks for it.
    """
    parts = list(partition_by or [])
    if parts:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = (df.repartition(*parts) if by_size else df.repartition(n, *parts)).sortWithinPartitions(*parts, *(sort_by or []))
    else:
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def merge_insert(spark: SparkSession, df: DataFrame, path: str, keys=BAR_KEYS,
                 partition_by=BAR_PARTITIONS, prefer: list | None = None, sort_by=("timestamp",),
                 latest: bool = False, drop_after=(), unique: bool = False) -> None:
    """Insert rows whose key is not stored yet; stored rows always win.

    The incoming batch is first reduced to one row per key (``prefer`` decides which;
    ``drop_after`` names helper columns, such as poll times, removed after that).
    ``unique=True`` skips that reduction (and its shuffle) for batches whose keys are
    unique by construction, such as the output of a keyed aggregation.
    The anti join includes the partition columns, so dynamic partition pruning limits the
    stored-side scan to partitions the batch touches.
    """
    keys = list(keys)
    incoming = (df if unique else dedup_keys(df, keys, prefer, latest)).drop(*drop_after)
    stored = read_table(spark, path)
    sort_cols = [c for c in (sort_by or ()) if c in df.columns]
    if stored is None:
        _write(incoming, path, partition_by, "overwrite", sort_cols)
        return
    join_keys = keys + [c for c in (partition_by or []) if c not in keys and c in stored.columns]
    new_rows = incoming.join(stored.select(*join_keys), join_keys, "left_anti")
    _write(new_rows.select(*stored.columns), path, partition_by, "append", sort_cols)


def append_rows(df: DataFrame, path: str, partition_by=BAR_PARTITIONS, sort_by=("timestamp",), by_size: bool = False) -> None:
    """Add rows whose keys are known to be new, without looking at the stored ones.

    With ``by_size`` their size decides the number of writer tasks, which suits many small tables.
    """
    _write(df, path, partition_by, "append", sort_by, by_size)


def merge_update(spark: SparkSession, df: DataFrame, path: str, keys=BAR_KEYS,
                 partition_by=BAR_PARTITIONS, prefer: list | None = None, sort_by=("timestamp",),
                 latest: bool = False, drop_after=(), unique: bool = False) -> None:
    """Upsert: incoming rows replace stored rows with the same key, new keys are added.

    Only partitions the batch touches are rewritten.  The merged partitions are
    checkpointed before the overwrite, so the job never reads the files it replaces.
    ``unique=True`` skips the per-key reduction of the batch (see :func:`merge_insert`).
    """
    keys = list(keys)
    incoming = (df if unique else dedup_keys(df, keys, prefer, latest)).drop(*drop_after)
    stored = read_table(spark, path)
    sort_cols = [c for c in (sort_by or ()) if c in df.columns]
    if stored is None:
        _write(incoming, path, partition_by, "overwrite", sort_cols)
        return
    parts = list(partition_by or [])
    incoming = incoming.select(*stored.columns)
    if parts:
        touched = incoming.select(*parts).distinct()
        stored_touched = stored.join(touched, parts, "left_semi")
    else:
        stored_touched = stored
    kept = stored_touched.join(incoming.select(*keys), keys, "left_anti")
    shared_dir(spark)
    merged = kept.unionByName(incoming).checkpoint(eager=True)
    if parts:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (merged.repartition(n, *parts).sortWithinPartitions(*parts, *sort_cols).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))
    else:
        merged.write.mode("overwrite").parquet(path)


def merge_replacing(spark: SparkSession, df: DataFrame, path: str, replaces: Callable[[Column, Column], Column], keys=BAR_KEYS,
                    partition_by=BAR_PARTITIONS, sort_by=("timestamp",)) -> None:
    """Add rows with new keys, and replace stored rows where ``replaces(new, stored)`` says so.

    The two rows are passed as structs.  ``df`` has one row per key.  Only partitions in which
    a row is replaced are rewritten; a batch that was merged before changes nothing.
    """
    stored = read_table(spark, path)
    if stored is None:
        _write(df, path, partition_by, "overwrite", sort_by)
        return
    join_keys = [*keys, *(c for c in partition_by if c not in keys)]
    new, old = (d.select(*join_keys, F.struct(*(d[c] for c in stored.columns)).alias(n)) for d, n in ((df, "new"), (stored, "old")))
    shared_dir(spark)
    news = new.join(old, join_keys, "left").where(F.col("old").isNull() | replaces(F.col("new"), F.col("old"))).checkpoint(eager=True)
    append_rows(news.where("old is null").select("new.*"), path, partition_by, sort_by)
    changed = news.where("old is not null").select("new.*")
    if not changed.isEmpty():
        merge_update(spark, changed, path, keys, partition_by, sort_by=sort_by, unique=True)


def high_water_mark(df: DataFrame, key: str = "symbol", time_col: str = "timestamp") -> DataFrame:
    """Latest stored time per key, whatever the row's values."""
    return df.groupBy(key).agg(F.max(time_col).alias("last_timestamp"))
