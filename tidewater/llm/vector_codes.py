"""Vector compression: each quarter of a vector becomes the number of its nearest codebook entry.

Orchard's search finds the entry: every entry has a list of the others by distance.  From the
best entry so far its list is walked outwards; a nearer entry takes over with its own list,
entries seen before are skipped, and the walk stops beyond twice the current distance, where
the triangle inequality leaves nothing nearer.  A whole batch of vectors takes each step together.

Components are integers (1/1024 of a unit), so that sums and codes do not depend on how the
rows are spread.  Each round of training is one aggregation to a few numbers per entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import col, staged

PARTS, ENTRIES, ROUNDS, UNIT = 4, 256, 4, 1024
#: Components count as at most this far from zero, so that squared distances fit 64 bits.
FARTHEST = float(1 << 16)


@dataclass(frozen=True)
class Codebooks:
    """One array of entries (rows) per part of the vectors."""

    entries: np.ndarray  # part, entry, position within the part

    def text(self) -> str:
        """All integers by part, entry and position, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and its squared distance."""
    between = ((entries[:, None] - entries[None]) ** 2).sum(2)
    lists = np.argsort(between, axis=1, kind="stable")
    apart = np.take_along_axis(between, lists, 1)
    best, least = np.zeros(len(points), np.int64), ((points - entries[0]) ** 2).sum(1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    at, walking = np.zeros(len(points), np.int64), np.arange(len(points))
    while len(walking):
        walking = walking[at[walking] < len(entries)]
        walking = walking[apart[best[walking], at[walking]] <= 4 * least[walking]]
        entry = lists[best[walking], at[walking]]
        at[walking] += 1
        new = ~seen[walking, entry]
        point, entry = walking[new], entry[new]
        seen[point, entry] = True
        far = ((points[point] - entries[entry]) ** 2).sum(1)
        nearer = (far < least[point]) | (far == least[point]) & (entry < best[point])
        point = point[nearer]
        best[point], least[point], at[point] = entry[nearer], far[nearer], 0
    return best, least


def quarters(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors as row, part, position."""
    flat = batch.column("whole").flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, PARTS, -1)


def trained(vectors: DataFrame, start: np.ndarray, rounds: int) -> Codebooks:
    """Move each entry to the mean (rounded down) of the parts nearest to it, ``rounds`` times."""
    size = start.shape[2]
    sums = [f"s{i}" for i in range(size)]
    for _ in range(rounds):
        def collect(batches: Iterator[pa.RecordBatch], entries: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            total = np.zeros((PARTS, len(entries[0]), size + 1), np.int64)
            for batch in batches:
                points = quarters(batch)
                for part in range(PARTS):
                    code, _ = nearest(points[:, part], entries[part])
                    np.add.at(total[part], code, np.hstack([np.ones((len(code), 1), np.int64), points[:, part]]))
            part, entry = np.nonzero(total[:, :, 0])
            found = total[part, entry]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, *found.T)], ["part", "entry", "n", *sums])

        partial = vectors.select("whole").mapInArrow(collect, ", ".join(f"{c} long" for c in ("part", "entry", "n", *sums)))
        start = start.copy()
        for row in partial.groupBy("part", "entry").agg(*(F.sum(c) for c in ("n", *sums))).collect():
            start[row[0], row[1]] = np.array(row[3:], np.int64) // row[2]
    return Codebooks(start)


def compressed(rows: DataFrame, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding",
               keep: list[str] | None = None) -> tuple[DataFrame, Codebooks | None]:
    """The rows with ``codes`` (one entry number per part) and ``error``, their squared distance, and the codebooks.

    Rows are left out if their vector is null, empty or holds a null or a number that is not
    finite, or if its length is not that of the first kept id, or no multiple of four.  The
    codebooks start as the parts of the 256 smallest ids (or all, if fewer) and are None for
    a table without vectors.  Repeated rows count as often as they occur; ``keep`` names the
    input columns to return (all by default), and those named like an added one are replaced.
    """
    columns = [c for c in (rows.columns if keep is None else keep) if c.lower() not in ("codes", "error")]
    usable = F.forall(col(vector_col), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(col(vector_col), lambda x: F.floor(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), x.cast("double"))) * UNIT))
    table = rows.where(usable & (F.size(col(vector_col)) > 0) & (F.size(col(vector_col)) % PARTS == 0))
    table = staged(table.select(F.struct(*map(col, columns)).alias("row"), col(id_col).alias("id"), whole.alias("whole")), "whole-vectors")
    first = table.select("id", "whole").orderBy("id", "whole").limit(1).collect()
    table = table.where(F.size("whole") == (len(first[0].whole) if first else 0))
    start = [r.whole for r in table.select("id", "whole").orderBy("id", "whole").limit(ENTRIES).collect()]
    schema = "codes array<int>, error long"
    if not start:
        return table.select("row.*", *(F.lit(None).cast(x.split()[1]).alias(x.split()[0]) for x in schema.split(", "))), None
    books = trained(table, np.array(start, np.int64).reshape(len(start), PARTS, -1).transpose(1, 0, 2), rounds)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = quarters(batch)
            found = [nearest(points[:, part], books.entries[part]) for part in range(PARTS)]
            codes, error = np.stack([c for c, _ in found], 1), sum(e for _, e in found)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(error)], ["row", "codes", "error"])

    row = table.schema["row"].dataType.simpleString()
    return table.select("row", "whole").mapInArrow(code, f"row {row}, {schema}").select("row.*", "codes", "error"), books
