"""Exact per-key median against numpy, including a heavy key, ties, NaN and nulls."""

import numpy as np

from pyspark.sql import functions as F

from tidewater.operators import stats
from tidewater.operators.stats import exact_median


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {
        "heavy": rng.normal(size=30001).round(3).tolist(),  # many ties after rounding
        "even": [4.0, 1.0, 3.0, 2.0],
        "odd": [5.0, -1.0, 2.0],
        "one": [7.5],
        "flat": [0.1] * 11,
        "gaps": [1.0, float("nan"), None, 3.0, 2.0, 10.0],
    }
    rows = [(k, v) for k, vals in groups.items() for v in vals] + [("empty", None), ("empty", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["m"] for r in exact_median(df, ["k"], "v", name="m").collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        clean = [v for v in vals if v is not None and not np.isnan(v)]
        s = sorted(clean)
        want = (s[(len(s) - 1) // 2] + s[len(s) // 2]) / 2
        assert got[k] == want, (k, got[k], want)


def test_exact_median_with_a_coarse_sketch(spark):
    # A tiny sketch accuracy widens the bracket; the answer stays exact.
    vals = [float(i % 97) for i in range(5000)]
    df = spark.createDataFrame([("a", v) for v in vals], "k string, v double")
    got = exact_median(df, ["k"], "v", accuracy=10).collect()[0]["median"]
    assert got == float(np.median(vals))


def test_exact_median_holds_no_arrays_and_recovers_from_a_bad_bracket(spark, monkeypatch):
    df = spark.createDataFrame([("a", float(i % 7)) for i in range(4001)] + [("b", float(i)) for i in range(100)], "k string, v double")
    assert "collect" not in exact_median(df, ["k"], "v")._jdf.queryExecution().toString()
    # a sketch that misses: both quantiles at the low end
    monkeypatch.setattr(stats.F, "percentile_approx", lambda *a: F.array(F.min("__v"), F.min("__v")))
    assert {r.k: r.m for r in exact_median(df, ["k"], "v", name="m").collect()} == {"a": 3.0, "b": 49.5}
