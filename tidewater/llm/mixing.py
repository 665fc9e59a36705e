"""Mixing documents to target weights of domains that are only known softly.

A labelled table defines the domains.  A classifier trained on it gives every document a
posterior over them.  Projected-gradient least squares then finds a nonnegative sampling
rate per document so that the expected tokens of each domain meet its target share.
Everything runs on DataFrame functions and Spark's own logistic regression.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import col, staged

#: Shares of the expected tokens: most from good documents, little from the rest.
TARGETS = {"good": 0.98, "low_quality": 0.015, "toxic": 0.005}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from quality and toxicity marks; toxic wins, rows without a mark are left out."""
    worst = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "good"))
    return worst.select("doc_id", domain.alias("domain")).where("domain is not null")


def tokens(text: Column) -> Column:
    """Lower-case words between white space; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def train(docs: DataFrame, domains: DataFrame, id_col: str, text_col: str, most_labels: int = 20_000) -> PipelineModel | None:
    """Logistic regression over word presence, on at most about ``most_labels`` labelled documents.

    None if fewer than two domains have documents.
    """
    share = min(1.0, most_labels / max(1, domains.count()))
    chosen = domains.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    rows = docs.select(col(id_col).alias("doc_id"), tokens(col(text_col)).alias("tokens_")).join(F.broadcast(chosen), "doc_id")
    rows = staged(rows.select("tokens_", "domain"), "domain-examples")
    if rows.select("domain").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="tokens_", outputCol="features", numFeatures=1 << 15, binary=True),
        LogisticRegression(maxIter=30, regParam=1e-4, family="multinomial", probabilityCol="posterior_"),
    ]).fit(rows)


def fitted_rates(scored: DataFrame, names: list[str], targets: dict[str, float], tolerance: float = 1e-4, steps: int = 100) -> Column:
    """The rate as an expression over ``n_tokens`` and ``posterior``.

    Rates start at one.  Each step measures the domains' expected tokens in one aggregation,
    adds a step against the gradient to those before it, and projects the rates back to zero
    or more.  Scaling the error by the inverse of the posteriors' second moments, taken over
    the documents that still have a rate, makes a step length of one right; it is halved
    where the error grows.  The fit ends when every share is within ``tolerance`` of its
    target.  Targets that no rates can meet end it too, with a warning that says what is reached.
    """
    k = range(len(names))
    p = [F.col("posterior")[i] for i in k]
    weights = np.array([targets.get(n, 0.0) for n in names])
    if not weights.sum():
        return F.lit(1.0)
    weights = weights / weights.sum()

    def rate(moved: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) - sum((x * float(m) for x, m in zip(p, moved, strict=True)), F.lit(0.0)))

    def measured(moved: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """All tokens, each domain's share of them at these rates, and the second moments."""
        r = rate(moved)
        own = F.when(r > 0, F.col("n_tokens")).otherwise(0)
        sums = scored.agg(F.sum("n_tokens"), *(F.sum(r * F.col("n_tokens") * x) for x in p), *(F.sum(own * p[i] * p[j]) for i in k for j in k)).first()
        total = float(sums[0] or 0)
        found = np.array(sums[1:], float) / total if total else np.zeros(len(names) * (len(names) + 1))
        return total, found[:len(names)], found[len(names):].reshape(len(names), -1)

    moved = np.zeros(len(names))
    total, shares, moments = measured(moved)
    if not total:
        return F.lit(1.0)
    length = 1.0
    for _ in range(steps):
        error = shares - weights
        if np.abs(error).max() <= tolerance or length < 1e-3:
            break
        further = moved + length * np.linalg.pinv(moments, rcond=1e-9, hermitian=True) @ error
        _, new_shares, new_moments = measured(further)
        if np.abs(new_shares - weights).sum() < np.abs(error).sum():
            moved, shares, moments, length = further, new_shares, new_moments, min(1.0, 2 * length)
        else:
            length /= 2
    if np.abs(shares - weights).max() > tolerance:
        reached = ", ".join(f"{n} {s:.4f} instead of {w:.4f}" for n, s, w in zip(names, shares, weights, strict=True))
        warnings.warn(f"no rates meet the target shares; expected: {reached}", stacklevel=2)
    return rate(moved)


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None, id_col: str = "doc_id",
          text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``posterior`` (by domain name) and ``rate`` to every document.

    The rate is how often the document should be drawn in one pass over the corpus.  An
    empty text has no tokens and no weight in the fit but gets a rate by its posterior.  With
    fewer than two labelled domains every rate is 1.  Repeated rows get equal rates; input
    columns named like the added ones are replaced.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_tokens", "posterior", "rate")]
    model = train(docs, labelled_domains(labels), id_col, text_col)
    rows = docs.select(F.struct(*map(col, columns)).alias("row"), tokens(col(text_col)).alias("tokens_"))
    count = F.size("tokens_").cast("long").alias("n_tokens")
    if model is None:
        return rows.select("row.*", count, F.create_map().cast("map<string,double>").alias("posterior"), F.lit(1.0).alias("rate"))
    names = model.stages[0].labels
    for stage in model.stages[1:]:
        rows = stage.transform(rows)
    scored = staged(rows.select("row", count, vector_to_array("posterior_").alias("posterior")), "domain-posteriors")
    rate = fitted_rates(scored, names, targets or TARGETS)
    return scored.select("row.*", "n_tokens", F.map_from_arrays(F.array(*map(F.lit, names)), "posterior").alias("posterior"), rate.alias("rate"))
