import datetime as dt

from pyspark.sql import functions as F
from tidewater.operators.gaps import detect_gaps, gap_minutes


def _bars(spark, n=30):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("A" if i % 3 else "B", t0 + dt.timedelta(minutes=i), float(i)) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double")


def test_gaps_and_their_minutes(spark):
    t0 = dt.datetime(2024, 1, 1)
    mins = [0, 1, 2, 5, 5, 6, 9]
    df = spark.createDataFrame([("A", t0 + dt.timedelta(minutes=m)) for m in mins], "symbol string, timestamp timestamp")
    gaps = sorted((r.gap_start.minute, r.gap_end.minute, r.n_missing) for r in detect_gaps(df).collect())
    assert gaps == [(3, 4, 2), (7, 8, 2)]
    assert sorted(r.timestamp.minute for r in gap_minutes(detect_gaps(df)).collect()) == [3, 4, 7, 8]
