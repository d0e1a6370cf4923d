"""Producer side: channel selection, stamping, encoding; encoding then parsing gives the ticks back."""

from __future__ import annotations

import datetime as dt

from tickhouse.operators import feed as FD
from tickhouse.operators import ingest as I

PREFIX = "[product:tickhub/spot-prices]"
T0 = dt.datetime(2025, 3, 4, 10, 0, 0)


def _channels(spark):
    rows = [(f"{PREFIX}btc:usd", "btc", "usd", True, None), (f"{PREFIX}btc:eur", "btc", "eur", True, None),
            (f"{PREFIX}eth:usd", "eth", "usd", True, None), (f"{PREFIX}xrp:usd", "xrp", "usd", False, None)]
    return spark.createDataFrame(rows, "channel string, symbol string, quote_ccy string, subscribed boolean, added_at timestamp")


def _messages(spark, rows):
    return spark.createDataFrame(rows, "msg_id string, channel string, data string, received_at timestamp, seq bigint")


def test_select_keeps_exact_subscribed_usd_channels(spark):
    rows = [("m1", f"{PREFIX}btc:usd", "1", T0, 1), ("m2", f"{PREFIX}btc:eur", "1", T0, 2),
            ("m3", f"{PREFIX}BTC:usd", "1", T0, 3), ("m4", "btc:usd", "1", T0, 4), ("m5", f"{PREFIX}xrp:usd", "1", T0, 5),
            ("m1", f"{PREFIX}btc:usd", "1", T0 + dt.timedelta(seconds=3), 6), ("m6", f"{PREFIX}eth:usd", None, T0, 7),
            ("m6", f"{PREFIX}eth:usd", None, T0, 7)]
    kept = FD.select_feed(_messages(spark, rows), _channels(spark))
    assert sorted((r.seq, r.currency) for r in kept.collect()) == [(1, "btc"), (6, "btc"), (7, "eth")]


def test_stamps_are_per_message_and_cut_to_milliseconds(spark):
    times = [T0, T0 + dt.timedelta(microseconds=999), T0 + dt.timedelta(seconds=1, microseconds=500999),
             T0 + dt.timedelta(seconds=2)]
    rows = [(f"m{i}", f"{PREFIX}btc:usd", "5", t, i) for i, t in enumerate(times)]
    stamped = FD.stamp(_messages(spark, rows)).orderBy("seq").collect()
    assert [r.ts for r in stamped] == ["2025-03-04T10:00", "2025-03-04T10:00", "2025-03-04T10:00:01.500",
                                       "2025-03-04T10:00:02"]


def test_encode_keeps_payload_text(spark):
    # Payloads are made up for the test: plain, integer, null, junk with spaces and a long one.
    payloads = ["1288.50", "1288", None, "{\"p\": 1}", "abc def", "x" * 3000]
    rows = [(f"m{i}", f"{PREFIX}btc:usd", p, T0, i) for i, p in enumerate(payloads)]
    lines = FD.to_wire_lines(_messages(spark, rows), _channels(spark)).orderBy("seq").collect()
    assert [r.value for r in lines] == [f"2025-03-04T10:00 btc {p if p is not None else 'null'}" for p in payloads]
    assert all(r.key == "btc" for r in lines)


def test_encode_then_parse_gives_the_ticks_back(spark):
    payloads = ["0.00004521", "61867.59", "0", "-1.5", "1e3", "7"]
    rows = [(f"m{i}", f"{PREFIX}eth:usd", p, T0 + dt.timedelta(milliseconds=137 * i), i) for i, p in enumerate(payloads)]
    messages = _messages(spark, rows)
    lines = FD.to_wire_lines(messages, _channels(spark))
    ticks = {r.seq: (r.currency, r.price, r.event_time) for r in I.project_ticks(lines).collect()}
    assert ticks == {i: ("eth", float(p), T0 + dt.timedelta(milliseconds=137 * i)) for i, p in enumerate(payloads)}


def test_union_keeps_duplicates(spark):
    rows = [("m1", f"{PREFIX}btc:usd", "1", T0, 1), ("m1", f"{PREFIX}btc:usd", "1", T0, 1)]
    a, b = _messages(spark, rows), _messages(spark, rows[:1])
    assert FD.union_feeds(a, b).count() == 3


def test_stored_feeds_are_one_scan_that_keeps_duplicates(spark):
    from tickhouse.session import work_path
    from tickhouse.sources.tables import read_feeds
    rows = [("m1", f"{PREFIX}btc:usd", "1", T0, 1), ("m1", f"{PREFIX}btc:usd", "1", T0, 1), ("m2", None, None, None, 2)]
    folder = work_path(spark, "feeds")
    _messages(spark, rows).write.parquet(f"{folder}/btc")
    _messages(spark, rows[:1]).write.parquet(f"{folder}/kind=btc")
    merged = read_feeds(spark, folder)
    assert merged.columns == ["msg_id", "channel", "data", "received_at", "seq"]
    assert sorted(r.seq for r in merged.collect()) == [1, 1, 1, 2]


def test_producer_rerun_adds_nothing(spark):
    from tickhouse.session import work_path
    from tickhouse.sources import topic as TP
    rows = [(f"m{i}", f"{PREFIX}btc:usd", str(i), T0 + dt.timedelta(hours=i), i) for i in range(30)]
    lines = FD.to_wire_lines(_messages(spark, rows), _channels(spark))
    target = work_path(spark, "topic")
    TP.append_new(spark, lines.where("seq < 20"), target)
    TP.append_new(spark, lines, target)
    TP.append_new(spark, lines, target)
    got = TP.read_topic(spark, target)
    assert got.count() == 30 and got.select("seq").distinct().count() == 30
