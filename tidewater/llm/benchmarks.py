"""Benchmark decontamination: find test-set windows in training documents.

Texts are lower-cased (A-Z) and cut into words of digits, letters and non-ASCII
characters.  A test item's windows are its runs of ``window`` consecutive words; a shorter
item is one window as a whole.  The windows of one block of items go to every task as a
hash set; document windows that hit it are verified word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import col, with_text_columns

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 13
MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """Words of a text; byte-wise, since every non-ASCII character consists of high bytes."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def rolling(ids: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` ids."""
    out = np.zeros(max(0, len(ids) - n + 1), np.uint64)
    for i in range(n):
        out = (out ^ ids[i:len(ids) - n + 1 + i].astype(np.uint64)) * MIX
        out ^= out >> np.uint64(29)
    return out


class WindowSet:
    """The distinct windows of some test items, by length and hash."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[int, dict[tuple[int, ...], set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)]
            n = min(window, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                owners[n][tuple(ids[i:i + n])].add(item)
        self.by_length = {}
        for n, found in owners.items():
            runs = np.array(list(found), np.int64)
            hashes = np.concatenate([rolling(r, n) for r in runs])
            order = np.argsort(hashes, kind="stable")
            self.by_length[n] = (hashes[order], runs[order], [list(found.values())[i] for i in order])

    def scan(self, text_words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie inside an occurrence of a window, and the items that occur."""
        hit, items = np.zeros(len(text_words), bool), set()
        ids = np.fromiter(map(self.vocabulary.get, text_words, (-1 for _ in text_words)), np.int64, len(text_words))
        for n, (hashes, runs, owners) in self.by_length.items():
            if len(ids) < n:
                continue
            known = np.concatenate(([0], np.cumsum(ids < 0)))
            starts = np.flatnonzero(known[n:] == known[:-n])
            if not len(starts):
                continue
            found = rolling(ids, n)[starts]
            at = np.searchsorted(hashes, found)
            near = at < len(hashes)
            near[near] = hashes[at[near]] == found[near]
            for start, k in zip(starts[near].tolist(), at[near].tolist(), strict=True):
                # windows with equal hashes lie side by side
                while k < len(hashes) and not np.array_equal(runs[k], ids[start:start + n]):
                    k = k + 1 if k + 1 < len(hashes) and hashes[k + 1] == hashes[k] else len(hashes)
                if k < len(hashes):
                    hit[start:start + n] = True
                    items |= owners[k]
        return hit, items


def spans(hit: np.ndarray) -> list[int]:
    """Start and end (exclusive) of each run of hit words, flattened."""
    return np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).tolist()


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple]]:
    """Test items in blocks of about ``block_chars`` characters; one empty block if there are none."""
    block, size = [], 0
    for item, text in benchmark.select(col(item_col).cast("string"), col(text_col)).toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", keep: list[str] | None = None,
                   block_chars: int = 20_000_000) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` (word positions) and ``hit_items`` to each document.

    At most ``block_chars`` characters of test items are broadcast at a time; a larger
    benchmark takes one pass over the documents per block, each starting from the
    checkpointed hits of the one before.  A null or wordless text has no words and no hits.
    Items without an id mark words but are not listed; repeated ids count once.
    """
    state = "n_words long, n_hit long, hit_spans array<int>, hit_items array<string>"
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_hit", "hit_spans", "hit_items")]
    carried = list(dict.fromkeys([*keep, text_col]))
    hits = docs.select(*map(col, carried)).withColumns(
        {"hit_spans": F.array().cast("array<int>"), "hit_items": F.array().cast("array<string>")})
    first = True
    for block in item_blocks(benchmark, item_col, item_text_col, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        known: list[WindowSet] = []

        def measure(part: pa.RecordBatch, shared=shared, known=known) -> dict[str, list]:
            if not known:
                known.append(WindowSet(shared.value, window))
            out = {"n_words": [], "n_hit": [], "hit_spans": [], "hit_items": []}
            for text, before, items in zip(*(part.column(c).to_pylist() for c in (text_col, "hit_spans", "hit_items")), strict=True):
                found = words(text)
                hit, more = known[0].scan(found)
                for start, end in zip(before[::2], before[1::2], strict=True):
                    hit[start:end] = True
                out["n_words"].append(len(found))
                out["n_hit"].append(int(hit.sum()))
                out["hit_spans"].append(spans(hit))
                out["hit_items"].append(sorted({*items, *more} - {None}))
            return out

        if not first:
            hits = hits.checkpoint()
        hits, first = with_text_columns(hits, state, measure, carried), False
    return hits.select(*map(col, keep), "n_words", "n_hit", "hit_spans", "hit_items")


def contaminated(share_of_words: int = 20):
    """True where at least one word in ``share_of_words`` is part of a test item."""
    return (F.col("n_hit") > 0) & (share_of_words * F.col("n_hit") >= F.col("n_words"))


def without_spans(text: str | None, cut: list[int]) -> str | None:
    """The text without the words of the given spans and what lies between them."""
    if not text or not cut:
        return text
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in WORD.finditer(raw.lower())]
    out, at = [], 0
    for start, end in zip(cut[::2], cut[1::2], strict=True):
        out.append(raw[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*out, raw[at:]]).decode("utf-8", "surrogatepass")


def decontaminated(docs: DataFrame, benchmark: DataFrame, cut_spans: bool = False) -> DataFrame:
    """Documents that are not contaminated, with their own columns.

    With ``cut_spans`` the documents stay and lose the words of test items instead.  A document
    without a text is never contaminated; copies of a row get the same verdict.
    """
    packed = docs.select(F.struct(*map(col, docs.columns)).alias("row"), "text")
    found = benchmark_hits(packed, benchmark)
    if not cut_spans:
        return found.where(~contaminated()).select("row.*")

    def measure(part: pa.RecordBatch) -> dict[str, list]:
        return {"text": [without_spans(t, s) for t, s in zip(part.column("text").to_pylist(), part.column("hit_spans").to_pylist(), strict=True)]}

    cut = with_text_columns(found, "text string", measure)
    return cut.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
