"""Wire-line parsing: every line becomes one tick or one reject with the first failing reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickhouse.functions import parsing as P
from tickhouse.operators import ingest as I

T = "2024-01-01T00:00:01.500"


def _records(spark, values):
    rows = [(i, v, dt.datetime(2024, 1, 1, 0, 0, 5)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, value string, record_ts timestamp")


def _outcome(spark, values):
    parsed = I.parse_lines(_records(spark, values)).orderBy("seq").collect()
    return [(r.reason, r.currency if r.reason is None else None, r.price if r.reason is None else None) for r in parsed]


def test_valid_lines_and_extra_tokens(spark):
    got = _outcome(spark, [f"{T} btc 10", f"{T} btc 10 extra", f"{T}  10", f"{T} BTC 0"])
    assert got == [(None, "btc", 10.0), (None, "btc", 10.0), (None, "", 10.0), (None, "BTC", 0.0)]


def test_short_lines(spark):
    got = _outcome(spark, [f"{T} btc", f"{T} btc ", "", " ", None, f"{T}"])
    assert [g[0] for g in got] == ["short"] * 6


def test_bad_prices_win_over_bad_times(spark):
    values = [f"{T}  btc 10", f" {T} btc 10", f"{T} btc null", f"{T} btc NaN", f"{T} btc Infinity",
              f"{T} btc -Infinity", f"{T} btc 1,234.50", f"{T} btc 0x1F", f"{T} btc 1e400", "zzz btc abc",
              f"{T} btc --5", f"{T} btc 1..2", f"{T} btc -", "2024-01-01 00:00:01 btc 10"]
    assert [g[0] for g in _outcome(spark, values)] == ["bad_price"] * len(values)


def test_bad_times(spark):
    values = ["zzz btc 10", "2024 btc 10", "2024-13-01T00:00 btc 10", "2024-02-30T10:00 btc 10",
              "2024-01-01T24:00 btc 10", "T10:00 btc 10", "2024/01/01 btc 10", "null btc 10",
              "17:38:38.667 btc 10", "2024-01-01T00:00:01Z btc 10"]
    assert [g[0] for g in _outcome(spark, values)] == ["bad_ts"] * len(values)


def test_decimal_forms(spark):
    got = _outcome(spark, [f"{T} btc +1.5", f"{T} btc -2", f"{T} btc .5", f"{T} btc 1.5e3", f"{T} btc 7E-2"])
    assert [g[2] for g in got] == [1.5, -2.0, 0.5, 1500.0, 0.07]


def test_time_forms_render_shortest(spark):
    values = ["2024-01-01T00:01 btc 10", "2024-01-01T00:01:02 btc 10", "2024-01-01T00:01:00.000 btc 10",
              "2024-01-01T00:01:02.5 btc 10", "2024-01-01T00:01:02.123456789 btc 10", "2024-01-01T00:00:00.010 x 1"]
    ticks = I.project_ticks(_records(spark, values)).orderBy("seq").collect()
    assert [t.ts for t in ticks] == ["2024-01-01T00:01", "2024-01-01T00:01:02", "2024-01-01T00:01",
                                     "2024-01-01T00:01:02.500", "2024-01-01T00:01:02.123", "2024-01-01T00:00:00.010"]
    assert ticks[4].event_time == dt.datetime(2024, 1, 1, 0, 1, 2, 123000)


def test_split_keeps_inner_empties(spark):
    df = spark.createDataFrame([("a  b 1",), (" a b 1",), ("a b 1   ",), ("",), ("   ",), ("a\tb 1",), (None,)], "v string")
    got = [r[0] for r in df.select(P.split_line("v")).collect()]
    assert got == [["a", "", "b", "1"], ["", "a", "b", "1"], ["a", "b", "1"], [""], [""], ["a\tb", "1"], None]


def test_every_distinct_record_is_tick_or_reject(spark):
    values = [f"{T} btc 10", f"{T} btc", "zzz btc 1", None, f"{T} eth 2"]
    records = _records(spark, values)
    doubled = records.unionByName(records.where(F.col("seq") < 3))
    ticks = {r.seq for r in I.project_ticks(doubled).collect()}
    rejects = {r.seq for r in I.reject_lines(doubled).collect()}
    assert ticks.isdisjoint(rejects) and ticks | rejects == set(range(len(values)))
    assert I.project_ticks(doubled).count() == len(ticks)


def test_row_key_and_null_parts(spark):
    df = spark.createDataFrame([("btc", "T1"), ("", "T2"), (None, "T3")], "currency string, ts string")
    assert [r[0] for r in df.select(P.row_key("currency", "ts")).collect()] == ["btc_T1", "_T2", None]
