import datetime as dt
import json
import lzma
import math
import struct

import pyarrow as pa

from tidewater.operators.stitch import source_offset, stitch
from tidewater.sources.feeds import _decode_candle_batches, acreage_releases, candle_mid_bars, gas_candles, gas_samples, macro_releases
from tidewater.sources.klines import archive_to_bars, closed_candles, encode_rest_payloads, rest_payload_to_bars


def test_macro_release_time_follows_new_york_daylight_saving(spark):
    obs = spark.createDataFrame([("S", "2024-01-01", "2024-01-01", "2024-01-15", "4.1"),
                                 ("S", "2024-01-01", "2024-01-01", "2024-07-15", "."),
                                 ("S", "2024-01-01", "2024-01-01", "2024-07-16", "")],
                                "series_id string, realtime_start string, realtime_end string, date string, value string")
    got = {r.timestamp: r.value for r in macro_releases(obs).collect()}
    assert got[dt.datetime(2024, 1, 15, 21, 30)] == 4.1
    assert math.isnan(got[dt.datetime(2024, 7, 15, 20, 30)]) and math.isnan(got[dt.datetime(2024, 7, 16, 20, 30)])


def test_acreage_values_and_publication_dates(spark):
    cols = ("source_desc commodity_desc class_desc statisticcat_desc agg_level_desc state_alpha county_name year "
            "reference_period_desc week_ending short_desc unit_desc value").split()
    base = dict(source_desc="SURVEY", statisticcat_desc="AREA PLANTED", agg_level_desc="STATE", state_alpha="R01",
                county_name=None, year=2020, reference_period_desc="YEAR", week_ending=None, short_desc="x",
                unit_desc="ACRES")
    rows = [dict(base, commodity_desc="WHEAT", class_desc="WINTER", value=" 7,300,000"),
            dict(base, commodity_desc="CORN", class_desc=None, value="(D)"),
            dict(base, commodity_desc="OATS", class_desc="ALL", value="12")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in cols))
    got = {r.commodity: r for r in acreage_releases(df).collect()}
    assert got["WHEAT"].planted_acres == 7300000.0 and got["WHEAT"].timestamp == dt.datetime(2020, 1, 12, 16)
    assert math.isnan(got["CORN"].planted_acres) and got["CORN"].class_desc == "ALL"
    assert got["CORN"].timestamp == dt.datetime(2020, 6, 30, 16) and got["OATS"].timestamp == dt.datetime(2020, 7, 1, 16)


def test_offset_is_the_exact_median_and_zero_without_overlap(spark):
    t = [dt.datetime(2025, 1, 1, 0, i) for i in range(4)]
    schema = "symbol string, timestamp timestamp, open double, high double, low double, close double"
    broker = spark.createDataFrame([("A", t[0], 0.0, 0.0, 0.0, 2.0), ("A", t[1], 0.0, 0.0, 0.0, 3.0), ("A", t[2], 0.0, 0.0, 0.0, 101.0),
                                    ("B", t[0], 0.0, 0.0, 0.0, 1.0)], schema)
    feed = spark.createDataFrame([("A", t[0], 0.0, 0.0, 0.0, 1.0), ("A", t[1], 0.0, 0.0, 0.0, 2.0), ("A", t[2], 0.0, 0.0, 0.0, 1.0),
                                  ("A", t[3], 1.0, 1.0, 1.0, 1.0)], schema)
    off = {r.symbol: (r.offset, r.n_overlap) for r in source_offset(broker, feed).collect()}
    assert off == {"A": (1.0, 3), "B": (0.0, 0)}
    rows = {(r.symbol, r.timestamp): r.close for r in stitch(broker, feed, source_offset(broker, feed)).collect()}
    assert rows[("A", t[3])] == 2.0 and rows[("A", t[2])] == 101.0


def _candle_blob(records):
    raw = b"".join(struct.pack(">IIIIIf", *r) for r in records)
    return lzma.compress(raw, format=lzma.FORMAT_ALONE)


def test_candle_files_decode_into_mid_bars(spark):
    day = dt.date(2025, 12, 1)
    bid = _candle_blob([(60, 1000, 1010, 990, 1020, 1.5), (120, 1010, 1000, 995, 1015, 2.0)])
    ask = _candle_blob([(60, 1002, 1012, 992, 1022, 0.5)])
    files = spark.createDataFrame(
        [("P/2025/11/01/BID_candles_min_1.bi5", "P", day, "BID", len(bid), bytearray(bid)),
         ("P/2025/11/01/ASK_candles_min_1.bi5", "P", day, "ASK", len(ask), bytearray(ask)),
         ("P/2025/11/02/BID_candles_min_1.bi5", "P", dt.date(2025, 12, 2), "BID", 0, bytearray())],
        "path string, datafeed_code string, day date, side string, size_bytes long, content binary")
    inst = spark.createDataFrame([("SYM", "E", "P", 100.0, "fx")],
                                 "symbol string, capital_epic string, datafeed_code string, price_scale double, asset_class string")
    out = candle_mid_bars(files, inst).collect()
    assert len(out) == 1
    r = out[0]
    assert r.timestamp == dt.datetime(2025, 12, 1, 0, 1)
    assert (r.open, r.close, r.low, r.high) == (10.01, 10.11, 9.91, 10.21)
    assert r.volume == 2.0 and abs(r.spread_open - 0.02) < 1e-12 and abs(r.spread_close - 0.02) < 1e-12


def test_candle_files_of_one_batch_are_decoded_one_by_one():
    day = dt.date(2025, 12, 1)
    blobs = [_candle_blob([(60 * i, 1, 2, 3, 4, 0.5) for i in range(n)]) for n in (3, 1440, 0)] + [b"", None]
    files = pa.RecordBatch.from_pydict({"datafeed_code": list("ABCDE"), "day": [day] * 5, "side": ["BID"] * 5, "content": blobs})
    decoded = list(_decode_candle_batches([files]))
    assert max(b.num_rows for b in decoded) == 1440
    table = pa.Table.from_batches(decoded)
    assert table.column("datafeed_code").to_pylist() == ["A"] * 3 + ["B"] * 1440
    assert table.slice(2, 1).to_pylist() == [{"datafeed_code": "A", "day": day, "side": "BID", "seconds": 120, "open": 1, "close": 2, "low": 3, "high": 4, "volume": 0.5}]


def test_archive_units_are_decided_per_file_and_rest_payloads_round_trip(spark):
    ms = 1735689600000
    lines = spark.createDataFrame(
        [("S", "2024-12", ms - 86400000 * 31, 1.0, 2.0, 0.5, 1.5, 3.0, ms - 86400000 * 31 + 59999, 0.0, 1, 0.0, 0.0, "0"),
         ("S", "2025-01", ms * 1000, 1.0, 2.0, 0.5, 1.5, 3.0, ms * 1000 + 59999999, 0.0, 1, 0.0, 0.0, "0")],
        "symbol string, file_month string, open_time long, open double, high double, low double, close double, "
        "volume double, close_time long, quote_volume double, trades long, taker_buy_volume double, "
        "taker_buy_quote_volume double, ignore string")
    bars = archive_to_bars(lines)
    assert sorted(r.timestamp for r in bars.collect()) == [dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1)]
    back = rest_payload_to_bars(encode_rest_payloads(bars)).collect()
    assert sorted((r.timestamp, r.close) for r in back) == [(dt.datetime(2024, 12, 1), 1.5), (dt.datetime(2025, 1, 1), 1.5)]


def test_closed_candles_skip_bad_frames(spark):
    k = {"t": 1700000000000, "T": 1700000059999, "s": "S", "o": "1.5", "c": "1.6", "h": "1.7", "l": "1.4",
         "v": "oops", "x": True}
    frames = [json.dumps({"stream": "s", "data": {"e": "kline", "k": k}}),
              json.dumps({"stream": "s", "data": {"e": "kline", "k": dict(k, x=False)}}),
              '{"result":null,"id":7}', '{"stream":"s","data":{"k":{"t":17', "not json"]
    # the frames above are made up for the test
    df = spark.createDataFrame([(dt.datetime(2023, 11, 14), f) for f in frames], "recv_time timestamp, payload string")
    out = closed_candles(df).collect()
    assert len(out) == 1 and out[0].close == 1.6 and out[0].volume is None
    assert out[0].timestamp == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_gas_payloads(spark):
    bodies = ['{"timestamp":"2025-12-01T10:00:00.000Z","avgGas":5,"speeds":[{"maxFeePerGas":1.5},{"maxFeePerGas":2}]}',
              '{"avgTime":1,"speeds":[]}', '{"timestamp":"2025-12-01T11:00:00Z"', "cached"]
    # the bodies above are made up for the test
    polls = spark.createDataFrame([(dt.datetime(2025, 12, 1, 12), b) for b in bodies], "polled_at timestamp, body string")
    got = sorted(gas_samples(polls).collect(), key=lambda r: r.timestamp)
    assert len(got) == 2
    assert got[0].timestamp == dt.datetime(2025, 12, 1, 10) and got[0].price == 1.5 and got[0].avg_tx == 0.0
    assert got[1].timestamp == dt.datetime(2025, 12, 1, 12) and math.isnan(got[1].price)
    doc = '{"candles":[{"timestamp":1735693200,"gasPrice":{"open":1,"high":2,"low":0.5,"close":null}},' \
          '{"timestamp":"2025-01-01T02:00:00Z","gasPrice":{"open":1,"high":2,"low":0.5,"close":1.5},"samples":4}]}'
    c = sorted(gas_candles(spark.createDataFrame([(doc,)], "payload string")).collect(), key=lambda r: r.timestamp)
    assert [r.timestamp for r in c] == [dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 1, 1, 2)]
    assert c[0].close is None and c[0].samples == 0 and c[1].samples == 4


def test_monthly_zip_archives_read_as_lines(spark, scratch_dir):
    import os
    import zipfile

    lines = ["1704067200000,1.0,2.0,0.5,1.5,3.0,1704067259999,4.5,2,1.0,1.5,0",
             "1704067260000,1.5,2.5,1.0,2.0,1.0,1704067319999,2.0,1,0.5,1.0,0"]
    path = os.path.join(scratch_dir, "zips")
    os.makedirs(path)
    with zipfile.ZipFile(os.path.join(path, "ABCUSDT-1m-2024-01.zip"), "w") as zf:
        zf.writestr("ABCUSDT-1m-2024-01.csv", "\n".join(lines) + "\n")
    from tidewater.sources.klines import read_archive_zips

    raw = read_archive_zips(spark, path)
    bars = sorted(archive_to_bars(raw).collect(), key=lambda r: r.timestamp)
    assert [(r.symbol, r.timestamp, r.close, r.volume) for r in bars] == [
        ("ABCUSDT", dt.datetime(2024, 1, 1, 0, 0), 1.5, 3.0), ("ABCUSDT", dt.datetime(2024, 1, 1, 0, 1), 2.0, 1.0)]
