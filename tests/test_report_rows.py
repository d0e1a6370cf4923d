"""Reports over a few made-up records, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tickhouse import schemas
from tickhouse.functions import parsing as P
from tickhouse.plans import feed_reports, store_reports, table_jobs, topic_reports
from tickhouse.session import work_path

T0 = dt.datetime(2025, 3, 4, 10, tzinfo=dt.timezone.utc)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


RECORDS = [
    (1, 0, "btc", "2025-03-04T10:00 btc 5", _at(0)),
    (2, 0, "btc", "2025-03-04T10:01 btc 9", _at(60)),
    (2, 0, "btc", "2025-03-04T10:01 btc 9", _at(60)),
    (3, 0, "btc", "2025-03-04T10:01 btc 7", _at(61)),
    (4, 0, "btc", "2025-03-04T10:00 btc 5", _at(90)),
    (5, 0, "eth", "2025-03-04T10:02 eth", _at(120)),
    (6, 0, "eth", "2025-03-04T10:02 eth", _at(121)),
    (7, 0, "eth", "2025-03-04T10:02 eth x", _at(86_400)),
    (8, 0, "eth", "noon eth 3", _at(86_401)),
    (9, 0, "eth", None, _at(130)),
    (10, 0, "eth", "2025-03-04T10:03 eth 2", _at(180)),
    (10, 0, "ETH", "2025-03-04T10:03 eth 2", _at(180)),
]
STORE = [
    ("btc_2025-03-04T10:00", "btc", 5.0, "2025-03-04T10:00"),
    ("btc_2025-03-04T10:01", "btc", 8.0, "2025-03-04T10:01"),
    ("up", "up", 1.0, "2025-03-04T09:30"),
    ("up2", "up", 3.0, "2025-03-04T09:31"),
    ("old", "old", 1.0, "2025-03-04T08:00"),
    ("old2", "old", 9.0, "2025-03-04T08:01"),
    ("down", "down", 4.0, "2025-03-04T09:30"),
    ("down2", "down", 1.0, "2025-03-04T09:31"),
    ("r1", None, 1.0, "2025-03-04T10:00"),
    ("r2", "btc", None, None),
    ("r3", "btc", float("nan"), "2025-03-04T10:00"),
    ("r4", "btc", 1.0, None),
    ("r5", "btc", 1.0, "2025-02-30T10:00"),
]
CHANNELS = [("btc:usd", "btc", "usd", True, None), ("xrp:usd", "xrp", "usd", False, None)]
MESSAGES = [
    ("a", "btc:usd", "1", _at(0), 1), ("a", "btc:usd", "1", _at(0), 1), ("a", "btc:usd", "1", _at(5), 2),
    ("b", "btc:usd", "one", _at(6), 3), ("c", "xrp:usd", None, _at(7), 4), ("d", "btc:USD", "2", _at(8), 5),
]


@pytest.fixture(scope="module")
def base(spark):
    folder = work_path(spark, "made-up")
    for name, rows in {"wire_records": RECORDS, "tick_store": STORE, "channels": CHANNELS, "feed_messages": MESSAGES}.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(frame, *columns):
    return sorted(tuple(r) for r in (frame.select(*columns) if columns else frame).collect())


def test_symbol_activity(spark, base):
    got = _rows(topic_reports.symbol_activity(spark, base), "currency", "ticks", "keys", "min_price", "max_price", "last_price")
    assert got == [("btc", 4, 2, 5.0, 9.0, 7.0), ("eth", 1, 1, 2.0, 2.0, 2.0)]


def test_producer_retries(spark, base):
    assert _rows(topic_reports.producer_retries(spark, base)) == [
        ("2025-03-04T10:00 btc 5", 2, 1, 4, 90_000), ("2025-03-04T10:02 eth", 2, 5, 6, 1000)]


def test_landing_duplicates(spark, base):
    assert _rows(topic_reports.landing_duplicates(spark, base)) == [(2, 2, True), (10, 2, False)]


def test_reject_summary(spark, base):
    day, next_day = T0.date(), T0.date() + dt.timedelta(days=1)
    got = {(r.day, r.reason): (r.n, r.example_seq, r.example) for r in topic_reports.reject_summary(spark, base).collect()}
    assert got == {(day, P.REASON_SHORT): (3, 5, "2025-03-04T10:02 eth"), (next_day, P.REASON_BAD_PRICE): (1, 7, "2025-03-04T10:02 eth x"),
                   (next_day, P.REASON_BAD_TS): (1, 8, "noon eth 3")}


def test_store_topic_diff(spark, base):
    got = {r.id: (r.status, r.store_price, r.topic_price) for r in topic_reports.store_topic_diff(spark, base).collect()}
    assert got.pop("btc_2025-03-04T10:01") == ("price_differs", 8.0, 7.0)
    assert got.pop("eth_2025-03-04T10:03") == ("topic_only", None, 2.0)
    assert set(got) == {r[0] for r in STORE[2:]} and {status for status, _, _ in got.values()} == {"store_only"}


def test_store_validation(spark, base):
    assert _rows(table_jobs.store_validation(spark, base)) == [
        ("r1", "no_currency"), ("r2", "no_price"), ("r3", "bad_price"), ("r4", "no_ts"), ("r5", "bad_ts")]


def test_top_movers(spark, base):
    got = _rows(store_reports.top_movers(spark, base, k=2), "rank", "currency")
    assert got == [(1, "up"), (2, "down")]


def test_feed_channel_audit(spark, base):
    assert _rows(feed_reports.feed_channel_audit(spark, base), "channel", "messages", "redelivered", "bad_payload", "kept") == [
        ("btc:USD", 1, 0, 0, False), ("btc:usd", 3, 1, 1, True), ("xrp:usd", 1, 0, 1, False)]
