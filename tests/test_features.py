import datetime as dt
import math
import random

import numpy as np
import pytest

from tidewater.operators.features import add_features, ema, ema_values, skewness, sma

T0 = dt.datetime(2024, 1, 1)


def _series(spark, values_by_symbol):
    rows = [(s, T0 + dt.timedelta(hours=i), v) for s, vals in values_by_symbol.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp, x double")


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_sma_on_the_ramp(spark):
    closes = [100.9 + 0.5 * k for k in range(12)]
    out = add_features(_series(spark, {"X": closes}), [sma("x", 5, "v"), ema("x", 5, "e")]).orderBy("timestamp").collect()
    for k, r in enumerate(out):
        if k < 4:
            assert r.v is None and r.e is None
        else:
            assert abs(r.v - (99.9 + 0.5 * k)) < 1e-9
            assert abs(r.e - r.v) < 1e-9


def test_blocked_ema_equals_whole_series_recursion():
    rng = np.random.default_rng(3)
    x = 50 + np.cumsum(rng.normal(size=3000))
    whole = ema_values(x, 20, started=True)
    tail = ema_values(x[1000:], 20, started=False)
    assert np.allclose(whole[1500:], tail[500:], rtol=1e-15, atol=0)


def test_later_rows_never_change_earlier_features(spark):
    vals = [float(i % 7) + 0.3 * i for i in range(120)]
    specs = [sma("x", 20, "s"), ema("x", 20, "e"), skewness("x", 50, "k")]
    short = add_features(_series(spark, {"A": vals[:80]}), specs).orderBy("timestamp").collect()
    full = add_features(_series(spark, {"A": vals}), specs).orderBy("timestamp").collect()[:80]
    for a, b in zip(short, full):
        for c in ("s", "e", "k"):
            assert _close(a[c], b[c])


def _ema_row_by_row(x, n, started):
    out, run, total, prev = [], 0, 0.0, 0.0
    for i, v in enumerate(x):
        value = float("nan")
        if not math.isfinite(v):
            run = 0
        elif i == 0 and not started:
            run, prev = n, v
        else:
            run, total = run + 1, v if run == 0 else total + v
            if run >= n:
                value = prev = total / n if run == n else 2 / (n + 1) * v + (1 - 2 / (n + 1)) * prev
        out.append(value)
    return out


@pytest.mark.parametrize("n", [1, 2, 20, 500])
@pytest.mark.parametrize("started", [True, False])
def test_ema_in_steps_equals_row_by_row(n, started):
    x = np.random.default_rng(n).normal(100, 30, 5000)
    x[[700, 701, 1500, 4990]] = np.nan, np.inf, np.nan, -np.inf
    for part in (x, x[701:], x[:3], x[:0]):
        np.testing.assert_allclose(ema_values(part, n, started), _ema_row_by_row(part, n, started), rtol=1e-12)
