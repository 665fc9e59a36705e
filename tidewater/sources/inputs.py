"""Reading the raw landed input tables (one Parquet dataset per feed)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import prepare


def input_path(folder: str, name: str) -> str:
    if "://" in folder:
        return f"{folder.rstrip('/')}/{name}.parquet"
    return os.path.join(folder, f"{name}.parquet")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed input ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    prepare(spark)
    return spark.read.parquet(input_path(folder, name))
