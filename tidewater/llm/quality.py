"""Quality rules as a short-circuit cascade.

Each rule looks at one cheap or costly property of a text and may reject it.  The rules'
costs and rejection rates are measured on a sample; the cascade then runs them by
rejections per second, and a rejected document skips the rules that follow.  The order
changes the cost only: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import col, with_text_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


class Measures:
    """Properties of one text, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[str]:
        return WORD.findall(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def worded_lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.worded_lines) - len(set(self.worded_lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a five-word window found at least twice in the text."""
        w = self.words
        windows = list(zip(*(w[i:] for i in range(WINDOW)), strict=False))
        if len(set(windows)) == len(windows):
            return 0
        counts, covered, end = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered += i + WINDOW - max(i, end)
                end = i + WINDOW
        return covered


Rule = Callable[[Measures], bool]

#: Each rule is true for a text to reject.
RULES: dict[str, Rule] = {
    "too_short": lambda m: m.n_words < 10,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > 3 * m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > len(m.worded_lines),
}


def cascade_order(docs: DataFrame, rules: dict[str, Rule] | None = None, text_col: str = "text",
                  sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second, measured on about ``sample_rows`` random rows."""
    rules = rules or RULES
    total = docs.count()
    if not total:
        return list(rules)

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cost, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
            for text in batch.column(0).to_pylist():
                for name, rejects in rules.items():
                    began = time.perf_counter()
                    rejected[name] += rejects(Measures(text))
                    cost[name] += time.perf_counter() - began
            yield pa.RecordBatch.from_pydict(
                {"rule": list(rules), "cost": list(cost.values()), "rejected": list(rejected.values())})

    sample = docs.select(col(text_col)).sample(fraction=min(1.0, sample_rows / total), seed=17)
    rates = {r.rule: r.rejected / max(r.cost, 1e-9)
             for r in sample.mapInArrow(trial, "rule string, cost double, rejected long")
             .groupBy("rule").agg(F.sum("cost").alias("cost"), F.sum("rejected").alias("rejected")).collect()}
    return sorted(rules, key=lambda name: -rates.get(name, 0.0))


def judge(docs: DataFrame, measures: tuple[str, ...] = (), rules: dict[str, Rule] | None = None,
          text_col: str = "text", keep: list[str] | None = None, sample_rows: int = 2000) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (null if kept) to every document.

    ``measures`` names properties of :class:`Measures` to add as columns too; asking for
    them makes rejected documents pay for what the cascade skipped.  A null text counts as
    empty.  A document that several rules reject names the first in cascade order.
    Repeated rows are judged alike; an input column named like an added one is replaced.
    """
    rules = rules or RULES
    order = cascade_order(docs, rules, text_col, sample_rows)
    place = docs.columns if keep is None else keep

    def measure(part: pa.RecordBatch) -> dict[str, list]:
        texts = [Measures(t) for t in part.column(text_col).to_pylist()]
        by = [next((name for name in order if rules[name](m)), None) for m in texts]
        return {"kept": [name is None for name in by], "rejected_by": by} | {
            name: [getattr(m, name) for m in texts] for name in measures}

    added = ", ".join(["kept boolean", "rejected_by string", *(f"{m} long" for m in measures)])
    return with_text_columns(docs, added, measure, place)


def passing(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns.

    A null text counts as empty; copies of a row get the same verdict.
    """
    order = cascade_order(docs)
    rules = RULES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [not any(rules[name](m) for name in order)
                    for m in map(Measures, batch.column("text").to_pylist())]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
