import datetime as dt
import math

from tidewater.functions.cleaning import clean_bars
from tidewater.operators.resample import resample_bars, ticks_to_bars

T0 = dt.datetime(2025, 4, 1)
NAN = float("nan")
INF = float("inf")


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) < 1e-9


def test_dirty_bars_follow_the_rules_in_order(spark):
    rows = [
        (T0, 100.0, 101.0, 99.0, 100.5, 1.0),
        (T0 + dt.timedelta(hours=1), None, 102.0, 101.0, 101.5, 1.0),
        (T0 + dt.timedelta(hours=2), 105.0, 99.0, 104.0, 103.0, -5.0),
        (T0 + dt.timedelta(hours=3), 102.0, INF, 101.0, 101.5, 1.0),
        (T0 + dt.timedelta(hours=4), 10.0, 12.0, -1.0, 11.0, 3.0),
        (T0 + dt.timedelta(hours=5), 10.0, 12.0, NAN, 11.0, None),
    ]
    df = spark.createDataFrame(rows, "timestamp timestamp, open double, high double, low double, close double, volume double")
    out = clean_bars(df, ["open", "high", "low", "close", "volume"]).orderBy("timestamp").collect()
    assert len(out) == len(rows)
    expected = [
        (100.0, 101.0, 99.0, 100.5, 1.0),
        (NAN, 102.0, 101.0, 101.5, 1.0),
        (NAN, NAN, NAN, NAN, NAN),
        (102.0, NAN, 101.0, 101.5, 1.0),
        (NAN, NAN, NAN, NAN, 3.0),
        (10.0, 12.0, NAN, 11.0, NAN),
    ]
    for got, want in zip(out, expected):
        assert all(_same(g, w) for g, w in zip(tuple(got)[1:], want)), (got, want)


def test_ramp_resamples_to_five_minute_bars(spark):
    rows = [("X", T0 + dt.timedelta(minutes=i), 100 + 0.1 * i, 101 + 0.1 * i, 99 + 0.1 * i, 100.5 + 0.1 * i, 1.0)
            for i in range(60)]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, open double, high double, low double, "
                                     "close double, volume double")
    out = resample_bars(df, "5m", with_count=True).orderBy("timestamp").collect()
    assert len(out) == 12
    for k, r in enumerate(out):
        assert r.timestamp == T0 + dt.timedelta(minutes=5 * k)
        assert abs(r.open - (100 + 0.5 * k)) < 1e-9
        assert abs(r.high - (101.4 + 0.5 * k)) < 1e-9
        assert abs(r.low - (99 + 0.5 * k)) < 1e-9
        assert abs(r.close - (100.9 + 0.5 * k)) < 1e-9
        assert r.volume == 5.0 and r.n_bars == 5


def test_resample_skips_nan_extremes_and_keeps_nan_sums(spark):
    rows = [("X", T0, 1.0, NAN, NAN, 1.5, 1.0), ("X", T0 + dt.timedelta(minutes=1), 2.0, 3.0, NAN, 2.5, NAN),
            ("Y", T0, NAN, NAN, NAN, NAN, 2.0)]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, open double, high double, low double, "
                                     "close double, volume double")
    out = {r.symbol: r for r in resample_bars(df, "1h").collect()}
    assert out["X"].high == 3.0 and math.isnan(out["X"].low) and math.isnan(out["X"].volume)
    assert out["X"].open == 1.0 and out["X"].close == 2.5
    assert math.isnan(out["Y"].high) and out["Y"].volume == 2.0


def test_epoch_aligned_daily_buckets_and_ticks(spark):
    rows = [("G", dt.datetime(2025, 1, 1, 23, 59), 5.0), ("G", dt.datetime(2025, 1, 2, 0, 0), 7.0),
            ("G", dt.datetime(2025, 1, 2, 0, 30), INF), ("G", dt.datetime(2025, 1, 2, 0, 45), 6.0)]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double")
    out = ticks_to_bars(df, "1d").orderBy("timestamp").collect()
    assert [r.timestamp for r in out] == [dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)]
    assert (out[1].open, out[1].high, out[1].low, out[1].close) == (7.0, 7.0, 6.0, 6.0)
