"""Exact repeated passages: bytes covered by a long string that occurs elsewhere too.

Finding every repeated string of ``LENGTH`` bytes amounts to sorting all suffixes by that
many bytes.  This follows bucket-pointer refinement: suffixes start in buckets of equal
short strings, and a bucket's identifier at a later offset refines the one at this offset,
so 1, 2, 4, ... bytes reach the full length in a few steps that reuse each other's results.
The identifiers are hashes, so each task refines its own texts without a global order.

Sorting one row per byte would shuffle many times the corpus.  Instead, each window of
``LENGTH`` bytes is tied to its anchor, the smallest short-string bucket inside it, and
neighbouring windows with one anchor form a block.  A block that repeats as a whole is
settled at once.  A block whose common core repeats is split and refined further, down to
single windows; the rest cannot hold a repeated window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import col, staged, with_text_columns

LENGTH, GRAM = 400, 32
#: Windows to a block, by distance from the anchor, in each round of refinement.
BLOCKS = (192, 16, 1)
PIECE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
UNITS = "k1 long, k2 long, anchor int, first int, last int, core long, whole long"


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of pairs of identifiers."""
    out = (left * MIX[0] + right) * MIX[1]
    out ^= out >> np.uint64(32)
    return out


def bucket_ids(raw: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the identifier of the string of that many bytes at every offset.

    A length that is no power of two joins two overlapping strings of the next smaller one.
    """
    found, size, ids = {}, 1, (raw.astype(np.uint64) + MIX[1]) * MIX[0]
    while size <= max(lengths):
        for n in lengths:
            if size <= n < 2 * size:
                found[n] = ids if n == size else joined(ids[:len(ids) - (n - size)], ids[n - size:])
        ids, size = joined(ids[:-size], ids[size:]) if len(ids) > size else ids[:0], 2 * size
    return [found[n] for n in lengths]


def anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` grams, the place of its smallest, the leftmost if equal."""
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def blocks(raw: np.ndarray, size: int, open_blocks: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, first and last window, core and whole identifier of blocks of up to ``size`` windows.

    All windows of the text are cut into blocks, or only those in ``open_blocks`` (anchor,
    first, last by row).  Blocks end at multiples of ``size`` from their anchor, wherever
    they begin, so that equal text gives equal cores.
    """
    for base in range(0, len(raw) - LENGTH + 1, PIECE):
        part = raw[base:base + PIECE + LENGTH - 1]
        count = len(part) - LENGTH + 1
        if open_blocks is None:
            grams, core, whole = bucket_ids(part, (GRAM, LENGTH - size + 1, LENGTH))
            at, anchor = np.arange(count), anchors(grams, LENGTH - GRAM + 1)
        else:
            own = open_blocks[(open_blocks[:, 2] >= base) & (open_blocks[:, 1] < base + count)] - base
            if not len(own):
                continue
            core, whole = bucket_ids(part, (LENGTH - size + 1, LENGTH)) if size > 1 else bucket_ids(part, (LENGTH,)) * 2
            first, last = np.maximum(own[:, 1], 0), np.minimum(own[:, 2], count - 1)
            n = last - first + 1
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)
            anchor = np.repeat(own[:, 0], n)
        place = (anchor - at) // size
        new = np.flatnonzero((np.diff(at, prepend=-9) != 1) | (np.diff(anchor, prepend=-9) != 0) | (np.diff(place, prepend=-9) != 0))
        first, last, anchor, place = at[new], at[np.append(new[1:], len(at)) - 1], anchor[new], place[new]
        # the core is what all windows of a full block share; it lies inside every window that is there
        yield (anchor + base, first + base, last + base, joined(core[anchor - place * size], place.astype(np.uint64)),
               joined(joined(whole[first], whole[last]), ((anchor - first) * LENGTH + anchor - last).astype(np.uint64)))


def block_rows(texts: DataFrame, size: int) -> DataFrame:
    """Blocks of every text (``k1, k2, text``), or of its ``open`` blocks if it has such a column."""
    names = [x.split()[0] for x in UNITS.split(", ")]
    refine = "open" in texts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, rows = [], 0
            for i in range(batch.num_rows):
                raw = np.frombuffer(batch.column("text")[i].as_py().encode("utf-8", "surrogatepass"), np.uint8)
                part = np.array([list(x.values()) for x in batch.column("open")[i].as_py()]) if refine else None
                for found in blocks(raw, size, part):
                    keys = (np.full(len(found[0]), batch.column(k)[i].as_py(), np.int64) for k in ("k1", "k2"))
                    waiting.append((*keys, *(x.astype(np.int32) for x in found[:3]), *(x.view(np.int64) for x in found[3:])))
                    rows += len(found[0])
                if rows > 50_000 or i == batch.num_rows - 1 and rows:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*waiting, strict=True)], names)
                    waiting, rows = [], 0

    return texts.mapInArrow(run, UNITS)


def settled(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks that repeat as a whole, and those to split: unique ones whose core repeats.

    One member of each repeated block with such a core is split too, as a witness for the
    windows that it shares with a unique one.
    """
    same = staged(units.groupBy("core", "whole").agg(
        F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("k1", "k2", "anchor", "first", "last"))), "block-classes")
    repeated = units.join(same.where("n > 1").select("core", "whole"), ["core", "whole"]).select("k1", "k2", "first", "last")
    cores = same.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    return repeated, same.join(cores.select("core"), "core").select("k1", "k2", "anchor", "first", "last")


def text_key(text: Column) -> tuple[Column, Column]:
    """A 128-bit name of a text, as two numbers."""
    return F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_kept: bool = False) -> DataFrame:
    """One row per document: its id, ``n_bytes``, removed ``spans``, ``n_removed`` and ``kept_sha256``.

    A byte is removed if a string of ``LENGTH`` bytes that covers it also starts at another
    place in the corpus, in the same text or elsewhere.  Spans are maximal runs of removed
    bytes (start, end exclusive).  With ``with_kept`` the remaining bytes come as ``kept``,
    null where nothing is removed.  Null texts count as empty; repeated rows repeat each
    other's text.
    """
    text = F.coalesce(col(text_col), F.lit(""))
    rows = docs.select(col(id_col).alias("id"), *text_key(text), text.alias("text"))
    units = staged(block_rows(rows.where(F.octet_length("text") >= LENGTH).select("k1", "k2", "text"), BLOCKS[0]), "passage-blocks")
    repeated, left = settled(units)
    repeated, left = staged(repeated, "repeated-blocks"), staged(left, "open-blocks")
    wanted = repeated.select("k1", "k2").union(left.select("k1", "k2")).distinct()
    texts = staged(rows.select("k1", "k2", "text").join(wanted, ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"]), "passage-texts")
    for size in BLOCKS[1:]:
        lists = left.groupBy("k1", "k2").agg(F.collect_set(F.struct("anchor", "first", "last")).alias("open"))
        units = staged(block_rows(texts.join(lists, ["k1", "k2"]), size), "passage-blocks")
        more, left = settled(units)
        repeated = repeated.union(more)

    def measure(part: pa.RecordBatch) -> dict[str, list]:
        out = {"spans": [], "n_removed": [], "kept_sha256": [], "kept": []}
        for body, found in zip(part.column("text").to_pylist(), part.column("found").to_pylist(), strict=True):
            raw = np.frombuffer(body.encode("utf-8", "surrogatepass"), np.uint8)
            places = np.array([list(x.values()) for x in found])
            depth = np.zeros(len(raw) + 1, np.int64)
            np.add.at(depth, places[:, 0], 1)
            np.add.at(depth, places[:, 1] + LENGTH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).tolist()
            kept = raw[~gone].tobytes()
            out["spans"].append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
            out["n_removed"].append(int(gone.sum()))
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept"].append(kept if with_kept else None)
        return out

    found = repeated.groupBy("k1", "k2").agg(F.collect_set(F.struct("first", "last")).alias("found"))
    cut = staged(with_text_columns(texts.join(found, ["k1", "k2"]), "spans array<struct<start:long,end:long>>, n_removed long, kept_sha256 string, kept binary",
                                   measure, ["k1", "k2"]), "cut-texts")
    whole = rows.select("id", "k1", "k2", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha"))
    done = whole.join(cut, ["k1", "k2"], "left")
    none = F.array().cast("array<struct<start:long,end:long>>")
    return done.select(F.col("id").alias(id_col), "n_bytes", F.coalesce("spans", none).alias("spans"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                       F.coalesce("kept_sha256", "sha").alias("kept_sha256"), *(["kept"] if with_kept else []))
