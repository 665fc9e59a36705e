"""Near-duplicate documents by the Jaccard similarity of their five-word shingles.

A forest of MinHash tries proposes pairs: each tree orders the texts by a signature of its
own, and texts below one node share a prefix of it.  The search starts at long prefixes,
which only close copies share, and shortens them until pairs at the threshold meet with the
target recall; nodes whose texts are all connected by then are not looked at again.
Proposed pairs are verified on the texts themselves.  Below a node texts are compared with
a hub instead of with each other, so a large group of near copies costs one comparison per
member.  Only the few texts that this leaves unconnected are compared with each other,
within tasks that return no more links than connect them.

How many texts each one is similar to is counted afterwards, over all pairs of a group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import col, staged, with_text_columns

SHINGLE, SIMILAR = 5, 0.8
TREES, DEEPEST = 40, 12
#: About the most texts and characters of a block; every two blocks of a group are compared in one go.
BLOCK, BLOCK_CHARS = 256, 2_000_000


def prefix_length(recall: float, similarity: float = SIMILAR, trees: int = TREES) -> int:
    """The longest prefix at which a pair this similar shares a node with probability ``recall``."""
    fits = (k for k in range(DEEPEST, 0, -1) if 1 - (1 - similarity**k) ** trees >= recall)
    return next(fits, 1)


@lru_cache(maxsize=4)
def permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``n`` hash functions on 32 bits."""
    rng = np.random.default_rng(20250101)
    return (rng.integers(0, 1 << 31, (n, 1), np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, (n, 1), np.uint32))


def words(text: str | None) -> list[bytes]:
    """Lower-case words between white space."""
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    """All runs of five words; a shorter text is one shingle as a whole."""
    w = words(text)
    return set(zip(*(w[i:] for i in range(SHINGLE)), strict=False)) if len(w) >= SHINGLE else {tuple(w)} if w else set()


def signature(text: str | None, prefix: int) -> tuple[list[int], list[int]]:
    """The text's node in each tree and the path from there to its leaf; empty for a text without words."""
    w = words(text)
    if not w:
        return [], []
    ids = np.fromiter(map(zlib.crc32, w), np.uint64, len(w))
    n = min(SHINGLE, len(ids))
    run = np.zeros(len(ids) - n + 1, np.uint64)
    for i in range(n):
        run = (run ^ ids[i:len(ids) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(32)
    run = np.unique(run.astype(np.uint32))
    times, plus = permutations(TREES * DEEPEST)
    least = np.full(TREES * DEEPEST, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(run), 512):
        np.minimum(least, (run[start:start + 512] * times + plus).min(1), out=least)
    key = np.arange(1, TREES + 1, dtype=np.uint64)
    node = key
    for depth, part in enumerate(least.reshape(TREES, DEEPEST).T.astype(np.uint64), 1):
        key = (key ^ part) * np.uint64(0xBF58476D1CE4E5B9)
        key ^= key >> np.uint64(31)
        node = key if depth == prefix else node
    return node.view(np.int64).tolist(), key.astype(np.uint32).view(np.int32).tolist()


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b, similarity`` of each pair of texts, computed on their shingles."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, set()
        for batch in batches:
            out = []
            for a, left, right in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b")), strict=True):
                if a != last:
                    last, own = a, shingles(left)
                other = shingles(right)
                both = len(own & other)
                out.append(both / max(1, len(own) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(out, pa.float64())], ["a", "b", "similarity"])

    rows = (pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a").select("a", "b", "text_a", "text_b"))
    return staged(rows.mapInArrow(measure, "a binary, b binary, similarity double"), "verified-pairs")


def with_hubs(buckets: DataFrame) -> DataFrame:
    """Adds ``hub`` to the rows of buckets with company: the member that shares most buckets with other texts.

    The original of many edited copies is closer to each of them than they are to each other.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n"))
    central = buckets.join(sizes, "bucket").groupBy("key").agg(F.sum("n").alias("n"))
    hubs = buckets.join(central, "key").groupBy("bucket").agg(F.max(F.struct("n", "key")).alias("hub"), F.count("*").alias("members")).where("members > 1")
    return buckets.join(staged(hubs.select("bucket", "hub.key").withColumnRenamed("key", "hub"), "hubs"), "bucket")


def unconnected(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of buckets whose texts are not all connected yet, with each text's ``root``."""
    placed = staged(buckets.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")), "placed-texts")
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return staged(placed.join(staged(split.select("bucket"), "split-buckets"), "bucket"), "open-buckets")


def linked(forest: DataFrame, texts: DataFrame, similar: float, hub_rounds: int = 2) -> DataFrame:
    """``key, root`` of all texts that verified pairs connect: similar texts which share a node get one root.

    ``forest`` has a row per text and tree with its ``node`` and the ``path`` from there to its
    leaf.  The leaves come first, then the nodes that leaves have not connected.  Each round
    compares the texts of a bucket (a leaf or node) with its hub, then leaves out buckets
    whose texts are all connected.  In what the shortest prefix still leaves, each bucket's
    texts are compared with each other.
    """
    roots = None
    for leaves in (True, False):
        if leaves:
            buckets = forest.select(F.xxhash64("node", "path").alias("bucket"), "key")
        else:
            buckets = unconnected(forest.select(F.col("node").alias("bucket"), "key"), roots).drop("root")
        for _ in range(1 if leaves else hub_rounds):
            members = staged(with_hubs(buckets), "bucket-members")
            pairs = members.where("key <> hub").select(F.col("hub").alias("a"), F.col("key").alias("b")).distinct()
            checked = verified(pairs, texts)
            roots = connected(roots, checked.where(F.col("similarity") >= similar).select("a", "b"))
            if not leaves:
                met = members.join(checked.withColumnsRenamed({"a": "hub", "b": "key"}), ["hub", "key"], "left")
                # a hub has met everyone in its bucket, also for texts of the same shingles
                placed = unconnected(met, roots).where("similarity < 1").withColumnRenamed("similarity", "s")
                buckets = placed.select("bucket", "key")
    return connected(roots, links(placed.select(F.col("bucket").alias("group"), "key"), texts, similar))


def connected(roots: DataFrame | None, edges: DataFrame) -> DataFrame:
    """``key, root`` after more links: only the roots that the links join are looked at again."""
    if roots is None:
        return components(edges)
    ends = edges.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    known = staged(roots.join(ends, "key", "full").select("key", F.coalesce("root", "key").alias("root")), "roots")
    for end in "ab":
        edges = edges.join(known.select(F.col("key").alias(end), F.col("root").alias(f"root_{end}")), end)
    merged = components(edges.where("root_a <> root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    moved = merged.select(F.col("key").alias("root"), F.col("root").alias("new"))
    return staged(known.join(moved, "root", "left").select("key", F.coalesce("new", "root").alias("root")), "roots")


def components(edges: DataFrame) -> DataFrame:
    """``key, root`` of every linked text: the smallest key of its connected component.

    Labels spread over the links and then jump to their label's label, so the number of
    rounds grows with the logarithm of the longest chain.
    """
    both = staged(edges.union(edges.select("b", "a")), "links")
    labels = staged(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.min("a")).alias("root")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("key", "b"), "b").groupBy(F.col("a").alias("key")).agg(F.min("root").alias("near")))
        spread = labels.join(near, "key").select("key", "root", F.least("root", "near").alias("next"))
        jump = labels.select(F.col("key").alias("next"), F.col("root").alias("far"))
        new = staged(spread.join(jump, "next").select("key", F.col("far").alias("new"), (F.col("far") != F.col("root")).alias("moved")), "labels")
        labels = new.select("key", F.col("new").alias("root"))
        if new.where("moved").isEmpty():
            return labels


def in_common(grams: list[np.ndarray], a: np.ndarray, b: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many shingles each text of the mask ``a`` shares with each text of the mask ``b``."""
    text = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, gram, n = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = n[gram] > 1
    text, gram = text[shared], (np.cumsum(n > 1) - 1)[gram[shared]]
    order = np.argsort(gram)
    text, gram = text[order], gram[order]
    both = np.zeros((a.sum(), b.sum()), np.int64)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        part = slice(*np.searchsorted(gram, (start, start + width)))
        holds = np.zeros((len(grams), min(width, int(gram[-1]) + 1 - start)), np.float32)
        holds[text[part], gram[part] - start] = 1
        both += (holds[a] @ holds[b].T).astype(np.int64)
    return both


def meetings(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of each group (``group, key``) so that every two of them meet in one task.

    Texts of a large group are dealt into blocks; every two blocks, and each block with
    itself, meet once, sorted together as ``group, low, high`` with each text's ``own`` block.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("chars") / BLOCK_CHARS))
    large = groups.join(texts.select("key", "chars"), "key").groupBy("group").agg(blocks.alias("blocks")).where("blocks > 1")
    dealt = groups.join(staged(large, "large-groups"), "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).alias("own")
    met = dealt.select("group", "key", own, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return (met.select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "key")
            .join(texts.select("key", "text"), "key").select("group", "low", "high", "own", "key", "text")
            .repartition("group", "low", "high").sortWithinPartitions("group", "low", "high"))


def compared(batches: Iterator[pa.RecordBatch], similar: float) -> Iterator[tuple[tuple[bytes, ...], np.ndarray, np.ndarray, np.ndarray]]:
    """For each meeting its keys, masks of the two blocks, and which text of the first is similar to which of the second."""
    names = ("group", "low", "high", "own", "key", "text")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names), strict=True))
    for (_, low, high), met in groupby(rows, itemgetter(0, 1, 2)):
        own, key, grams = zip(*((r[3], r[4], np.fromiter(map(hash, shingles(r[5])), np.int64)) for r in met), strict=True)
        a, b = np.array(own) == low, np.array(own) == high
        size, both = np.array([len(g) for g in grams]), in_common(grams, a, b)
        near = both / np.maximum(1, size[a][:, None] + size[b] - both) >= similar
        if low == high:
            np.fill_diagonal(near, False)
        yield key, a, b, near


def links(groups: DataFrame, texts: DataFrame, similar: float) -> DataFrame:
    """Pairs ``a, b`` that connect the similar texts of each group: at most one per text and meeting."""
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, a, b, near in compared(batches, similar):
            left, right = np.flatnonzero(a), np.flatnonzero(b)
            least, before = np.arange(len(key)), None
            while before is None or (least != before).any():  # the smallest place among all that a text is linked to
                before = least.copy()
                least[left] = np.minimum(least[left], np.where(near, least[right], len(key)).min(1, initial=len(key)))
                least[right] = np.minimum(least[right], np.where(near, least[left][:, None], len(key)).min(0, initial=len(key)))
            moved = np.flatnonzero(least != np.arange(len(key)))
            yield pa.RecordBatch.from_arrays([pa.array([key[i] for i in x], pa.binary()) for x in (least[moved], moved)], ["a", "b"])

    return staged(meetings(groups, texts).mapInArrow(connect, "a binary, b binary").distinct(), "last-links")


def link_counts(roots: DataFrame, texts: DataFrame, similar: float) -> DataFrame:
    """``key, n_links``: to how many other texts each linked text is similar.

    Similar texts have the same root, so all pairs below each root are compared, by 64-bit
    hashes of their shingles, in tasks that return counts and no pairs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        made = lambda: pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(counts, pa.int64())], ["key", "n"])
        for key, a, b, near in compared(batches, similar):
            n = np.zeros(len(key), np.int64)
            n[b] = near.sum(0)
            n[a] = near.sum(1)
            keys += key
            counts += n.tolist()
            if len(keys) >= 4096:
                yield made()
                keys, counts = [], []
        yield made()

    rows = meetings(roots.withColumnRenamed("root", "group"), texts)
    return rows.mapInArrow(count, "key binary, n long").groupBy("key").agg(F.sum("n").alias("n_links"))


def near_duplicates(docs: DataFrame, similar: float = SIMILAR, recall: float = 0.999, id_col: str = "doc_id",
                    text_col: str = "text", count_links: bool = True) -> DataFrame:
    """One row per document: its id, ``text_key``, ``group_id``, ``group_key`` and ``n_links``.

    Documents whose texts are equal or linked by pairs of at least ``similar`` share a group,
    named by its smallest id (null ids last) and that document's text key.  ``n_links`` counts
    the different texts of at least that similarity to the document's own; it is left out
    without ``count_links``.  Null texts count as empty; texts without words are similar only
    to equal texts.
    """
    prefix = prefix_length(recall, similar)
    text = F.coalesce(col(text_col), F.lit(""))
    rows = docs.select(col(id_col).alias("id"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))

    def measure(part: pa.RecordBatch) -> dict[str, list]:
        made = [signature(t, prefix) for t in part.column("text").to_pylist()]
        return dict(zip(("nodes", "paths"), zip(*made, strict=True), strict=True))

    signed = staged(with_text_columns(rows, "nodes array<long>, paths array<int>", measure, ["id", "key"]), "signatures")
    distinct = signed.select("key", "nodes", "paths").dropDuplicates(["key"])
    forest = distinct.select("key", F.inline(F.arrays_zip("nodes", "paths")).alias("node", "path"))
    shared = forest.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    forest = staged(forest.join(shared, "node"), "shared-nodes")
    wanted = forest.select("key").distinct()
    texts = rows.select("key", "text", F.length("text").alias("chars")).dropDuplicates(["key"])
    texts = staged(texts.join(wanted, "key", "left_semi"), "candidate-texts")
    of = linked(forest, texts, similar)
    if count_links:
        of = staged(of.join(link_counts(of, texts, similar), "key"), "linked-texts")
    n_links = [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    placed = signed.select("id", "key").join(of, "key", "left").select("id", "key", F.coalesce("root", "key").alias("root"), *n_links)
    names = placed.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("first"))
    names = staged(names, "group-names")  # a plain join lets Spark split a very large group
    return placed.join(names, "root").select(F.col("id").alias(id_col), F.col("key").alias("text_key"), F.col("first.id").alias("group_id"),
                                             F.col("first.key").alias("group_key"), *placed.columns[3:])


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without all but one of each group of near duplicates: that which names the group.

    Of rows that repeat both its id and its text any one stays.
    """
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col, count_links=False)
    first = groups.select(F.col("group_id").alias("id_"), F.col("group_key").alias("key_")).distinct()
    rows = docs.select(F.struct(*map(col, docs.columns)).alias("row"), col(id_col).alias("id"),
                       F.unhex(F.md5(F.coalesce(col(text_col), F.lit("")))).alias("key"))
    kept = rows.join(first, (rows["key"] == first["key_"]) & rows["id"].eqNullSafe(first["id_"]), "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")
