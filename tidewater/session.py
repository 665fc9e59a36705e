"""Spark session settings the library relies on.

All times are UTC microseconds, so the session time zone is pinned to UTC.
ANSI mode stays on; the library uses ``try_cast`` / ``try_divide`` where input
may be malformed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.tidewater.lake.root"


def build_session(master: str = "local[*]", app: str = "tidewater", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session-level settings every job needs (idempotent)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    # Partitioned tables are rewritten partition by partition (merge_update).
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir()
    if not ckpt:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if not ckpt:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            ckpt = tempfile.mkdtemp(prefix="tidewater-ckpt-")
        sc.setCheckpointDir(ckpt)
        ckpt = sc.getCheckpointDir() or ckpt
    return ckpt


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake: ``spark.tidewater.lake.root`` or a folder under the shared dir."""
    root = spark.conf.get(LAKE_CONF, None)
    if root:
        return root
    return _join(shared_dir(spark), "lake")


def fresh_lake_path(spark: SparkSession, name: str) -> str:
    """A new, empty lake folder for one run of a job."""
    return _join(lake_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
