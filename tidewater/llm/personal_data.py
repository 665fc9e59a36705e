"""Personal data: strict patterns plus spans found by weakly supervised labelers.

Strict patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers.  Looser patterns propose further spans.  Three labelers vote on every span,
for, against or not at all: the pattern itself, a gazetteer and the words before it.
Expectation-maximisation over the counts of all vote patterns estimates how reliable each
labeler is, and its posteriors train a logistic classifier that decides on the loose spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import staged, with_text_columns

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

#: Proposals that the strict patterns miss: spelt-out addresses and national phone numbers.
LOOSE = {
    "email": re.compile(r"\b[A-Za-z0-9._-]{2,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63} ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z]{2,12}\b"),
    "phone": re.compile(r"(?<![0-9+().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}

#: Words before a span that speak for each kind.
CUES = {
    "email": re.compile(r"(?i)\b(e-?mail|mail|contact|write to|address|correo|courriel)\b"),
    "ip": re.compile(r"(?i)\b(ip|host|server|client|address|login)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|call|fax|mobile|cell|telefon|teléfono|téléphone)\b"),
}
#: Words before a number that speak against personal data.
COUNTER_CUES = re.compile(r"(?i)\b(version|release|isbn|issn|order|invoice|section|figure|page|build)\b[^\n]{0,8}$")
#: Generic top-level domains in wide use; two-letter country codes count as known too.
TOP_DOMAINS = frozenset("com org net edu gov int mil info biz name io dev app".split())


def luhn(digits: str) -> bool:
    """True if the last digit is the card number's check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each @ with a domain back over the characters of the local part."""
    free = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the strict patterns by kind, then start."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            yield "phone", *m.span()


def known_form(kind: str, span: str) -> str:
    """The gazetteer's vote: y for a known domain, public address range, issuer or country code."""
    digits = NOT_DIGITS.sub("", span)
    if kind == "email":
        top = re.split(r"[^A-Za-z]+", span)[-1].lower()
        return "y" if len(top) == 2 or top in TOP_DOMAINS else "n"
    if kind == "ip":
        return "n" if span.split(".")[0].lstrip("0") in ("", "10", "127", "255") else "y"
    if kind == "card":
        return "y" if digits[0] in "3456" else "n"
    return "-" if span[0] == "+" else "n" if digits[0] in "01" else "-"


def votes(kind: str, strict: bool, text: str, start: int, end: int) -> str:
    """One letter for each labeler (pattern, gazetteer, context): y, n or - for no vote."""
    before = text[max(0, start - 40):start]
    context = "n" if COUNTER_CUES.search(before) else "y" if CUES[kind].search(before) else "-"
    return ("y" if strict else "-") + known_form(kind, text[start:end]) + context


def all_spans(text: str | None) -> list[tuple[str, int, int, bool, str]]:
    """Strict spans, then loose ones that overlap none of them, each with its votes."""
    if not text:
        return []
    found = [(kind, start, end, True) for kind, start, end in strict_spans(text)]
    taken = list(found)
    for kind, pattern in LOOSE.items():
        for m in pattern.finditer(text):
            if all(m.end() <= s or e <= m.start() for _, s, e, _ in taken):
                found.append((kind, *m.span(), False))
    return [(*x, votes(x[0], x[3], text, x[1], x[2])) for x in found]


def reliabilities(patterns: list[tuple[str, int]], rounds: int = 50) -> np.ndarray:
    """Posterior that a span with each vote pattern is personal data, by expectation-maximisation.

    Each labeler has its own rates of y, n and no vote for true and for false spans.
    """
    n = np.array([c for _, c in patterns], float)
    seen = np.array([["yn-".index(v) for v in p] for p, _ in patterns])
    start = np.array([[0.6, 0.1, 0.3], [0.1, 0.6, 0.3]])
    rates, share = np.repeat(start[:, None], seen.shape[1], 1), 0.5
    for _ in range(rounds):
        like = np.stack([rates[t][np.arange(seen.shape[1]), seen].prod(1) for t in (0, 1)])
        true = share * like[0] / (share * like[0] + (1 - share) * like[1])
        share = (n @ true + 1) / (n.sum() + 2)
        for t, weight in enumerate((true, 1 - true)):
            for k in range(seen.shape[1]):
                counts = np.bincount(seen[:, k], n * weight, 3) + 10 * start[t]
                rates[t, k] = counts / counts.sum()
    return true


def features(kind: str, pattern: str) -> np.ndarray:
    """One-hot kind and votes."""
    return np.concatenate(([1.0], [kind == k for k in KINDS], [v == x for v in pattern for x in "yn"])).astype(float)


def span_classifier(counts: list[tuple[str, str, int]], steps: int = 500) -> set[tuple[str, str]]:
    """Kinds and vote patterns that a logistic classifier, trained on the posteriors, accepts."""
    if not counts:
        return set()
    y = np.empty(len(counts))
    for kind in {k for k, _, _ in counts}:
        own = [i for i, c in enumerate(counts) if c[0] == kind]
        y[own] = reliabilities([(counts[i][1], counts[i][2]) for i in own])
    x = np.stack([features(k, p) for k, p, _ in counts])
    weight = np.array([n for _, _, n in counts], float)
    weight = np.sqrt(weight / weight.sum())  # frequent patterns must not drown the others
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        w -= (x.T @ (weight * (1 / (1 + np.exp(-x @ w)) - y)) / weight.sum() + 1e-3 * w) * 1.0
    return {(k, p) for (k, p, _), z in zip(counts, x @ w, strict=True) if z > 0}


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of kind, start, end and ``strict``.

    Positions count code points, ends are exclusive, spans come by kind and start.  Strict
    spans always stay; a loose one stays if the classifier accepts it.  Null and empty texts
    have no spans; repeated rows give repeated rows.
    """
    def measure(part: pa.RecordBatch) -> dict[str, list]:
        return {"found": [[dict(zip(("kind", "start", "end", "strict", "votes"), s, strict=True)) for s in all_spans(t)]
                          for t in part.column(text_col).to_pylist()]}

    shape = "array<struct<kind:string,start:int,end:int,strict:boolean,votes:string>>"
    found = staged(with_text_columns(docs, f"found {shape}", measure, [id_col]), "personal-data")
    counts = found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes").count().collect()
    accepted = span_classifier(sorted((r[0], r[1], r[2]) for r in counts))
    good = F.array(*(F.lit(f"{k}:{p}") for k, p in sorted(accepted))).cast("array<string>")
    order = F.array(*map(F.lit, KINDS))
    spans = F.transform(
        F.array_sort(F.transform(
            F.filter("found", lambda s: s.strict | F.array_contains(good, F.concat(s.kind, F.lit(":"), s.votes))),
            lambda s: F.struct(F.array_position(order, s.kind).alias("k"), s.start.alias("start"), s.end.alias("end"),
                               s.kind.alias("kind"), s.strict.alias("strict")))),
        lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.strict.alias("strict")))
    return found.select(id_col, spans.alias("spans"))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; spans that overlap become one, of the first's kind."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])
