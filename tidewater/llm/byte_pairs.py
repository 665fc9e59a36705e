"""Byte-level BPE: texts to token ids and back, with the ranks of a given vocabulary.

Spark's own functions fold each distinct word: it starts as its bytes, and each step joins
the neighbours whose joined bytes rank lowest, until no joined bytes are in the vocabulary.
The ranks are a literal map.  A word in the making is a string with one character per token,
so that joining two tokens replaces two characters by one.

The most frequent words of the corpus are folded once, each by itself, and become a literal
map too; the others are folded where they stand.  That map has a fixed size, only saves
time, and never changes a result.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import col, staged

#: Contractions, then runs of letters, digits or other signs with the space before them, then white space.
WORDS = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How many frequent words are folded ahead, and their most characters.
FREQUENT, LONGEST = 1 << 18, 32
#: The character of token 0; those of the others follow it.
FIRST = 0x10000
#: A string of bytes is held as text with one character per byte.
BYTES = "ISO-8859-1"


def read_ranks(path: str | Path) -> list[bytes]:
    """The tokens of a rank file (base64 and rank on each line), in the order of their ids."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(str.split, Path(path).read_text().splitlines()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def constant(value: object, kind: str) -> Column:
    """A literal of any type, given as JSON."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), kind)


def literal_map(entries: Iterable[tuple[str, str]]) -> Column:
    """A literal map between strings, its entries dealt into small maps by checksum, as Spark searches a map key by key."""
    entries = list(entries)
    parts: list[dict[str, str]] = [{} for _ in range(max(1, len(entries) // 3))]
    for key, value in entries:
        parts[zlib.crc32(key.encode()) % len(parts)][key] = value
    return constant(parts, "array<map<string,string>>")


def find(entries: Column, key: Column) -> Column:
    """The key's value in a map of ``literal_map``, null if it has none."""
    return F.try_element_at(entries[(F.crc32(key.cast("binary")) % F.size(entries)).cast("int")], key)


def words(text: Column) -> Column:
    """The words that are encoded apart from each other; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), 0)


class Vocabulary:
    """Encodes and decodes columns with the tokens of a rank file, in the order of their ids."""

    def __init__(self, spark: SparkSession, tokens: list[bytes]):
        if missing := [b for b in range(256) if bytes([b]) not in tokens]:
            raise ValueError(f"bytes without a token: {missing}")
        self.spark, self.tokens = spark, tokens
        self.char_of = {t: chr(FIRST + i) for i, t in enumerate(tokens)}

    def joins(self) -> Column:
        """A literal map from the two tokens that each longer token is joined from to that token and the two.

        The joins inside a token come before its own, so taking tokens by rank finds each pair.
        """
        pairs: dict[str, str] = {}
        for token, joined in self.char_of.items():
            parts = [self.char_of[token[i:i + 1]] for i in range(len(token))]
            while len(parts) > 2:
                found = [(pairs[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in pairs]
                if not found:
                    break
                both, i = min(found)
                parts[i:i + 2] = both[0]
            if len(parts) == 2:
                pairs["".join(parts)] = joined + "".join(parts)
        return literal_map(pairs.items())

    def folded(self, word: Column, joins: Column) -> Column:
        """The tokens of one word, one character each."""
        single = [bytes([b]) for b in range(256)]
        start = F.translate(F.decode(F.encode(word, "UTF-8"), BYTES), "".join(b.decode(BYTES) for b in single), "".join(map(self.char_of.get, single)))

        def best(text: Column) -> Column:
            """The lowest-ranked join of neighbours, null if there is none."""
            short = F.transform(F.sequence(F.lit(2), F.length(text)), lambda i: find(joins, F.substring(text, i - 1, F.lit(2))))
            long = let(F.split(text, ""), lambda c: F.zip_with(c, F.slice(c, 2, F.size(c)), lambda a, b: find(joins, F.concat(a, b))))
            return F.array_min(F.when(F.length(text) <= LONGEST, short).otherwise(long))

        def step(state: Column, _: Column) -> Column:
            text = state["text"]
            return F.when(state["open"], let(best(text), lambda b: F.struct(
                F.when(b.isNull(), text).otherwise(F.replace(text, F.substring(b, 2, 2), F.substring(b, 1, 1))).alias("text"),
                b.isNotNull().alias("open")))).otherwise(state)

        return F.aggregate(F.sequence(F.lit(1), F.length(start)), F.struct(start.alias("text"), F.lit(True).alias("open")), step, lambda s: s["text"])

    def frequent_words(self, docs: DataFrame, text_col: str, joins: Column) -> Column:
        """A literal map from the most frequent short words, at most ``FREQUENT``, to their tokens."""
        counts = docs.select(F.explode(words(col(text_col))).alias("word")).groupBy("word").count()
        counts = staged(counts.where((F.col("count") > 1) & (F.length("word") <= LONGEST)), "word-counts")
        # words of about equal counts go in together, so that only a few sizes reach the driver
        level = F.floor(F.log2("count") * 8)
        levels = sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True)
        least, room = None, FREQUENT
        for at, n in levels:
            room -= n
            if room < 0:
                break
            least = at
        chosen = counts.where(F.lit(False) if least is None else level >= least).repartition("word")
        rows = chosen.select("word", let(joins, lambda j: self.folded(F.col("word"), j)).alias("tokens"))
        return literal_map(map(tuple, rows.collect()))

    def encoded(self, docs: DataFrame, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
        """All rows and columns with the token ids of the text in ``ids_col``, which replaces a column of that name.

        Null and empty texts have no tokens.  A single word of n characters takes time in
        proportion to n times its number of different joins.
        """
        joins = self.joins()
        known = self.frequent_words(docs, text_col, joins)
        tokens = let(known, lambda k: let(joins, lambda j: F.array_join(F.transform(
            words(col(text_col)), lambda w: F.coalesce(find(k, w), self.folded(w, j))), "")))
        ids = F.transform(F.filter(F.split(tokens, ""), lambda c: c != ""), lambda c: F.ascii(c) - FIRST)
        return docs.select(*(col(c) for c in docs.columns if c.lower() != ids_col.lower()), ids.alias(ids_col))

    def decoded(self, ids: Column) -> Column:
        """The bytes of a list of token ids; they need not be whole characters."""
        return self._concatenated(ids, self.tokens)

    def packed(self, ids: Column) -> Column:
        """Token ids as little-endian unsigned 32-bit integers."""
        return self._concatenated(ids, [i.to_bytes(4, "little") for i in range(len(self.tokens))])

    def _concatenated(self, ids: Column, pieces: list[bytes]) -> Column:
        texts = constant([p.decode(BYTES) for p in pieces], "array<string>")
        return let(texts, lambda t: F.encode(F.array_join(F.transform(ids, lambda i: t[i]), ""), BYTES))
