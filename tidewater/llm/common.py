"""Helpers shared by the corpus operators: staged tables and Arrow passes over text columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

from tidewater.session import shared_dir

#: Rows of an Arrow batch handled at once, so that intermediate lists stay small beside the batch.
ROWS_AT_ONCE = 256


def col(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it back.

    This cuts the lineage with files that outlive any executor.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_text_columns(docs: DataFrame, added: str,
                      measure: Callable[[pa.RecordBatch], dict[str, list]],
                      keep: list[str] | None = None) -> DataFrame:
    """Add the columns of the DDL string ``added``, computed from Arrow batches by ``measure``.

    ``keep`` names the input columns to return (all by default).  An input column whose
    name is also in ``added`` is replaced.
    """
    new: StructType = _parse_datatype_string(added)
    taken = {f.name.lower() for f in new.fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    types = {f.name: to_arrow_type(f.dataType) for f in new.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = measure(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(made[n], t) for n, t in types.items()],
                    names=[*kept, *types])

    return docs.mapInArrow(run, schema)
