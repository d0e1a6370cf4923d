"""Rules of single reports, with a few rows each and results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.functions import metrics as M
from tickhouse.functions import parsing as P
from tickhouse.operators import cells as C
from tickhouse.operators import quotes as Q
from tickhouse.plans import store_reports, topic_reports
from tickhouse.session import work_path
from tickhouse.sources import topic as TP


def _land(spark, name, rows):
    base = work_path(spark, "landed")
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


STORE = [
    ("btc_a", "btc", 1.0, "2025-03-04T10:00"), ("btc_b", "btc", 2.0, "2025-03-04T10:00:00.000"),
    ("btc_c", "btc", 3.0, "2025-03-04T11:00"), ("BTC_c", "BTC", 9.0, "2025-03-04T10:30"), (" btc_d", " btc", 8.0, "2025-03-04T10:30"),
    ("eth_a", "eth", 5.0, "2025-03-16T00:00"), ("junk", "eth", 5.0, "zzz"),
]


def test_first_and_last_price_per_symbol(spark):
    base = _land(spark, "tick_store", STORE)
    first = {r.id: r.first_price for r in store_reports.first_price(spark, base).collect()}
    assert first == {"btc_a": 2.0, "btc_b": 2.0, "btc_c": 2.0, "BTC_c": 9.0, " btc_d": 8.0, "eth_a": 5.0}
    last = {r.id: r.current_price for r in store_reports.last_price(spark, base).collect()}
    assert last == {"btc_a": 3.0, "btc_b": 3.0, "btc_c": 3.0, "BTC_c": 9.0, " btc_d": 8.0, "eth_a": 5.0}


def test_latest_tick_and_a_very_long_lookback(spark):
    base = _land(spark, "tick_store", STORE)
    assert {r.currency: r.id for r in store_reports.latest_tick(spark, base).collect()} == {
        "btc": "btc_c", "BTC": "BTC_c", " btc": " btc_d", "eth": "eth_a"}
    assert store_reports.lookback_filter(spark, base, 1).count() == 1
    assert store_reports.lookback_filter(spark, base, 2_000_000_000).count() == 6


def test_case_variants_and_gaps(spark):
    base = _land(spark, "tick_store", STORE)
    assert {tuple(r) for r in store_reports.symbol_case_variants(spark, base).collect()} == {
        ("btc", "btc", 3), ("btc", "BTC", 1), ("btc", " btc", 1)}
    gaps = [(r["rank"], r.gap_start.day, r.gap_end.day, r.gap_s) for r in store_reports.quote_gaps(spark, base).where("currency = 'eth'").orderBy("rank").collect()]
    assert gaps == [(1, 3, 16, 13 * 86400), (2, 16, 17, 86400)]
    every = store_reports.quote_gaps(spark, base, k=100).groupBy("currency").agg(F.sum("gap_s").alias("s")).collect()
    assert {r.s for r in every} == {1209600}


def test_candles(spark):
    lines = ["2025-03-04T10:00:01 btc 5", "2025-03-04T10:00:59 btc 2", "2025-03-04T10:00:30 btc 7", "2025-03-04T10:01 btc 1", "2025-03-04T10:01 btc 4"]
    base = _land(spark, "wire_records", [(i, 0, "btc", line, dt.datetime(2025, 3, 4)) for i, line in enumerate(lines)])
    got = {(r.minutes, r.start.minute): (r.open, r.high, r.low, r.close, r.ticks) for r in topic_reports.price_candles(spark, base, (1, 60)).collect()}
    assert got == {(1, 0): (5.0, 7.0, 2.0, 2.0, 3), (1, 1): (4.0, 4.0, 4.0, 4.0, 1), (60, 0): (5.0, 7.0, 2.0, 4.0, 4)}


def test_tokens_that_end_in_a_line_break_are_rejected(spark):
    row = spark.range(1).select(P.parse_price(F.lit("1\n")).alias("a"), P.parse_price(F.lit("1\r")).alias("b"), P.parse_price(F.lit("1")).alias("c"),
                                P.parse_time(F.lit("2025-03-04T10:00\n")).alias("d")).first()
    assert tuple(row) == (None, None, 1.0, None)


@pytest.mark.parametrize("first, current", [(5e-324, 1.0), (-1e308, 1e308), (1e-300, 1e300)])
def test_a_change_is_never_infinite(spark, first, current):
    frame = spark.createDataFrame([(first, current)], "f double, c double").select(M.change_raw("f", "c").alias("raw"))
    assert tuple(frame.select("raw", M.round_half_up("raw"), M.direction("raw")).first()) == (None, None, None)


def test_cells_of_other_qualifiers_and_bytes_that_are_no_text(spark):
    rows = [("a", "price", "volume", 1, b"x"), ("b", "price", "currency", 1, b"\xff\xfe"), ("b", "price", "datetime", 1, b"t"),
            ("b", "price", "price", 1, b"12345678"), ("c", "meta", "source", 1, b"x")]
    cells = spark.createDataFrame(rows, schemas.TABLES["price_cells"])
    assert {tuple(r) for r in C.validate_cells(cells).collect()} == {
        ("a", "missing_currency"), ("a", "missing_datetime"), ("a", "missing_price"), ("b", "key_mismatch")}
    assert {r.id: r.currency for r in C.import_cells(cells).collect()}["b"] is None


def test_kafka_records_of_two_partitions_never_share_a_seq(spark):
    rows = [(0, 7, b"btc", b"a", dt.datetime(2025, 3, 4)), (1, 7, b"eth", b"b", dt.datetime(2025, 3, 4)), (1, 8, b"eth", b"c", dt.datetime(2025, 3, 4))]
    frame = spark.createDataFrame(rows, "partition int, offset bigint, key binary, value binary, timestamp timestamp")
    seqs = {r.value: r.seq for r in TP._from_kafka(frame).collect()}
    assert len(set(seqs.values())) == 3 and seqs["c"] > max(seqs["a"], seqs["b"])


def test_a_quote_reads_only_the_hours_and_days_of_its_window(spark):
    path = work_path(spark, "hours")
    ticks = spark.range(72).select(F.lit("btc").alias("currency"), F.timestamp_seconds(F.lit(1741046400) + F.col("id") * 3600).alias("event_time"),
                                   F.col("id").cast("double").alias("price"), F.lit("t").alias("ts"), F.col("id").alias("seq"))
    ticks.withColumn("h", F.floor(F.unix_seconds("event_time") / 3600)).write.partitionBy("h").parquet(path)
    table = spark.read.parquet(path)
    quote = Q.stored_quote(table, 60, "btc", part="h")
    assert [(r.first_price, r.current_price) for r in quote.collect()] == [(70.0, 71.0)]
    assert Q.stored_quote(table, 60, "eth", part="h").count() == 0
    assert len(Q.stored_window(table, 60, "btc", part="h").select(F.input_file_name()).distinct().collect()) == 2
