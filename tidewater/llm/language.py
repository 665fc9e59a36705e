"""Language identification with interpolated Kneser-Ney character models.

Every letter folds to one of 63 symbols and everything else to a boundary, so a 4-gram is
a 24-bit number: a model can never hold more than 2**24 grams, whatever the corpus.  The
4-grams of all languages share one sorted array of keys with a row of log probabilities
each; lower orders are small dense tables.  A text gets the language with the lowest
cross-entropy per character.  Confidence and rejection are calibrated on labelled
documents that the counts leave out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import col, with_text_columns

UNKNOWN = "und"
SYMBOLS, BITS, ORDER = 64, 6, 4
BLOCK = 1 << 20


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Symbol of each code point: 0 for non-letters, 1-26 for a-z, else one of the rest."""
    def symbol(char: str) -> int:
        if not char.isalpha():
            return 0
        point = ord(char.lower()[0])
        return point - 96 if 97 <= point <= 122 else 27 + point % 37

    return np.fromiter((symbol(chr(p)) for p in range(0x110000)), np.uint8, 0x110000)


def grams(text: str | None) -> Iterator[np.ndarray]:
    """The text's 4-grams in blocks; nothing if it has no letter."""
    table, tail = symbol_table(), np.zeros(ORDER - 1, np.uint8)
    for start in range(0, len(text or ""), BLOCK):
        points = np.frombuffer(text[start:start + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = table[points]
        before = np.concatenate((tail[-1:], symbols[:-1]))
        symbols = symbols[(symbols > 0) | (before > 0)]
        if not len(symbols):
            continue
        run = np.concatenate((tail, symbols)).astype(np.uint32)
        tail = run[-(ORDER - 1):].astype(np.uint8)
        yield ((run[:-3] << 18) | (run[1:-2] << 12) | (run[2:-1] << 6) | run[3:])


def gram_counts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang, gram, n`` over all of ``docs``, summed inside each task before the shuffle."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list] = defaultdict(list)
        waiting: dict[str, list] = defaultdict(list)
        size: dict[str, int] = defaultdict(int)

        def settle(lang: str) -> None:
            totals[lang] = [merged([*totals[lang], np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)])]
            size[lang] = 0

        for batch in batches:
            for text, lang in zip(*(batch.column(c).to_pylist() for c in (text_col, lang_col)), strict=True):
                for block in grams(text):
                    waiting[lang].append(block)
                    size[lang] += len(block)
                    if size[lang] > 2 * BLOCK:
                        settle(lang)
        for lang in list(waiting):
            settle(lang)
        for lang, [(keys, n)] in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()),
                                              "gram": pa.array(keys.astype(np.int32)), "n": pa.array(n)})

    rows = docs.select(col(text_col), col(lang_col)).mapInArrow(count, "lang string, gram int, n long")
    return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discount(counts: np.ndarray) -> float:
    """Kneser-Ney discount from the numbers of grams seen once and twice."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once and twice else 0.5


def interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities by row of ``counts``, with the discounted mass spread by ``lower``."""
    total, kinds, d = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True), discount(counts)
    return np.where(total > 0, (np.maximum(counts - d, 0) + d * kinds * lower) / np.maximum(total, 1), lower)


@dataclass
class Model:
    """Log2 probabilities of each language (columns) and what calibration found."""

    languages: list[str]
    keys: np.ndarray
    seen: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray
    sharpness: float = 1.0
    cutoffs: np.ndarray | None = None

    def entropies(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of scored characters and bits per character under each language."""
        n, total = 0, np.zeros(len(self.languages))
        for g in grams(text):
            at = np.minimum(np.searchsorted(self.keys, g), len(self.keys) - 1)
            hit = self.keys[at] == g
            total += self.seen[at[hit]].sum(0, dtype=np.float64)
            if len(miss := g[~hit]):
                total += (self.backoff[miss >> BITS] + self.lower[miss & 0x3FFFF]).sum(0, dtype=np.float64)
            n += len(g)
        return n, -total / max(n, 1)

    def posterior(self, n: int, entropy: np.ndarray) -> np.ndarray:
        odds = -self.sharpness * np.sqrt(n) * (entropy - entropy.min())
        return np.exp(odds) / np.exp(odds).sum()


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """The model of all languages from their 4-grams and counts."""
    languages = sorted(counts)
    keys = np.unique(np.concatenate([counts[lang][0] for lang in languages]))
    seen, backoff, lower = [], [], []
    for lang in languages:
        gram, n = counts[lang]
        three = np.bincount(gram & 0x3FFFF, minlength=SYMBOLS**3)
        two = np.bincount(np.flatnonzero(three) & 0xFFF, minlength=SYMBOLS**2)
        one = np.bincount(np.flatnonzero(two) & 0x3F, minlength=SYMBOLS)
        p1 = interpolated(one.reshape(1, -1), np.full((1, SYMBOLS), 1 / SYMBOLS))
        p2 = interpolated(two.reshape(-1, SYMBOLS), p1)
        p3 = interpolated(three.reshape(-1, SYMBOLS), np.tile(p2, (SYMBOLS, 1))).reshape(-1)
        total = np.bincount(gram >> BITS, n, SYMBOLS**3)
        spread = np.where(total > 0, discount(n) * np.bincount(gram >> BITS, minlength=SYMBOLS**3) / np.maximum(total, 1), 1)
        own = np.zeros(len(keys))
        own[np.searchsorted(keys, gram)] = np.maximum(n - discount(n), 0) / total[gram >> BITS]
        seen.append(np.log2(own + spread[keys >> BITS] * p3[keys & 0x3FFFF]))
        backoff.append(np.log2(spread))
        lower.append(np.log2(p3))
    return Model(languages, keys, *(np.stack(x, 1).astype(np.float32) for x in (seen, backoff, lower)))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          calibration_rows: int = 10_000, accepted_share: float = 0.995) -> Model | None:
    """Count all labelled documents but a calibration sample of about ``calibration_rows``.

    The sample (at most a tenth of the rows, chosen by a hash of the text) fits the
    sharpness of the confidence and, per language, the cross-entropy that
    ``accepted_share`` of its documents stay under.  None if nothing is labelled.
    """
    labelled = docs.select(col(text_col).alias("text"), col(lang_col).alias("lang")).where("text is not null and lang is not null")
    parts = 100_000
    aside = F.pmod(F.xxhash64("text"), F.lit(parts)) < int(parts * min(0.1, calibration_rows / max(1, labelled.count())))
    table = gram_counts(labelled.where(~aside), "text", "lang").toPandas()
    if table.empty:
        return None
    model = kneser_ney({lang: (g["gram"].to_numpy(np.uint32), g["n"].to_numpy(np.int64))
                        for lang, g in table.sort_values("gram").groupby("lang")})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(part: pa.RecordBatch) -> dict[str, list]:
        scored = [shared.value.entropies(t) for t in part.column("text").to_pylist()]
        return {"n": [n for n, _ in scored], "bits": [h.tolist() for _, h in scored]}

    rows = with_text_columns(labelled.where(aside), "n long, bits array<double>", measure, ["lang"]).where("n > 0").toPandas()
    rows = rows[rows["lang"].isin(model.languages)]
    model.cutoffs = np.full(len(model.languages), np.inf)
    if len(rows):
        bits, n = np.stack(rows["bits"]), rows["n"].to_numpy()
        truth = np.searchsorted(model.languages, rows["lang"].to_numpy(str))

        def loss(sharpness: float) -> float:
            odds = -sharpness * np.sqrt(n)[:, None] * (bits - bits.min(1, keepdims=True))
            return float((np.log(np.exp(odds).sum(1)) - odds[np.arange(len(n)), truth]).mean())

        model.sharpness = min(2.0 ** np.arange(-6, 5), key=loss)
        for k in np.unique(truth):
            model.cutoffs[k] = np.quantile(bits[truth == k, k], accepted_share)
    return model


def identify(docs: DataFrame, model: Model | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to every document.

    ``und`` with score 0 marks texts that are null or hold no letter, and all texts if
    there is no model.  ``accepted`` is false where the text fits even its best language
    worse than that language's own documents do.  Equal entropies give the first language
    in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def one(text: str | None) -> tuple[str, float, bool]:
        m = shared.value
        n, bits = m.entropies(text) if m else (0, None)
        if not n:
            return UNKNOWN, 0.0, False
        k = int(bits.argmin())
        return m.languages[k], float(m.posterior(n, bits)[k]), bool(bits[k] <= m.cutoffs[k])

    def measure(part: pa.RecordBatch) -> dict[str, list]:
        rows = [one(t) for t in part.column(text_col).to_pylist()]
        return {name: [r[i] for r in rows] for i, name in enumerate(("lang_pred", "score", "accepted"))}

    return with_text_columns(docs, "lang_pred string, score double, accepted boolean", measure, keep)
