"""Findings of streaming jobs are the same for any split into micro-batches, also after restarts and retries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import sql_check as oracle
from tickhouse import schemas
from tickhouse.plans import stream_jobs as P
from tickhouse.session import work_path
from tickhouse.sources.tables import read_table
from tickhouse.streaming import watches as W

DRAIN = {"availableNow": True}
T0 = dt.datetime(2025, 3, 4, 10, 0, 0, tzinfo=dt.timezone.utc)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def candles(root, stream):
    return W.candles(stream, f"{root}/candles", f"{root}/late", f"{root}/state", f"{root}/cp", trigger=DRAIN)


def silences(root, stream):
    return W.silences(stream, f"{root}/raised", f"{root}/ended", f"{root}/state", f"{root}/cp", trigger=DRAIN)


def redeliveries(root, stream):
    return W.redeliveries(stream, f"{root}/pairs", f"{root}/state", f"{root}/cp", trigger=DRAIN)


RESULTS = {
    candles: lambda spark, root: P.candles_with_late(spark, f"{root}/candles", f"{root}/late"),
    silences: lambda spark, root: P.alerts_with_end(spark, f"{root}/raised", f"{root}/ended"),
    redeliveries: lambda spark, root: spark.read.parquet(f"{root}/pairs").select("seq", "msg_id", "previous_seq", "delay_ms", "same"),
}


def _run_parts(spark, job, parts, schema):
    """Run ``job`` anew after each part has landed, on one checkpoint."""
    source, root = work_path(spark, "watched"), work_path(spark, job.__name__)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        job(root, spark.readStream.schema(schema).parquet(source)).awaitTermination()
    return RESULTS[job](spark, root)


@pytest.mark.parametrize("job, table, time, sql", [
    (candles, "wire_records", "record_ts", P.STREAM_CANDLES_SQL),
    (silences, "wire_records", "record_ts", P.SILENCE_ALERTS_SQL),
    (redeliveries, "feed_messages", "received_at", P.REDELIVERY_PAIRS_SQL)])
def test_parts_with_restarts_equal_the_whole(spark, job, table, time, sql):
    base = oracle.data_dir("sf0.001")
    rows = read_table(spark, base, table).withColumn("_part", F.ntile(4).over(Window.orderBy(time, "seq")))
    parts = [rows.where(F.col("_part") == i).drop("_part") for i in (1, 2, 3, 4)]
    parts[2] = parts[2].unionByName(parts[0].limit(200))  # landed again, long after
    got = oracle.spark_rows(_run_parts(spark, job, parts, schemas.TABLES[table]))
    want = oracle.sql_rows(oracle.duck(base), sql)
    assert got == want and len(got) > 0, oracle.diff(got, want)


def _records(spark, *rows):
    """Made-up topic records: (seq, line, seconds after the start at which it arrived)."""
    return spark.createDataFrame([(seq, 0, None, line, _at(s)) for seq, line, s in rows], schemas.WIRE_RECORDS)


def test_a_candle_closes_once_and_late_ticks_stay_apart(spark):
    parts = [
        _records(spark, (1, "2025-03-04T10:00:05 btc 5", 6), (2, "2025-03-04T10:00:50 btc 9", 51), (3, "2025-03-04T10:00:05 btc 4", 119)),
        _records(spark, (4, "no tick, but time passes", 120)),
        _records(spark, (5, "2025-03-04T10:00:59 btc 100", 120), (6, "2025-03-04T10:01:00 btc 7", 121), (1, "2025-03-04T10:00:05 btc 5", 6)),
    ]
    got = [tuple(r) for r in _run_parts(spark, candles, parts, schemas.WIRE_RECORDS).drop("start").collect()]
    assert got == [("btc", 4.0, 9.0, 4.0, 9.0, 2, 1)]


def test_an_alert_is_raised_during_the_silence_and_ends_with_it(spark):
    source, root = work_path(spark, "silent-topic"), work_path(spark, "silent")
    steps = [((1, "2025-03-04T10:00 btc 5", 0), []),
             ((2, None, 3600), []),  # exactly the limit
             ((3, None, 3601), [(_at(0), None)]),
             ((4, "2025-03-04T10:00 btc 5", 9000), [(_at(0), _at(9000))]),
             ((5, None, 12601), [(_at(0), _at(9000)), (_at(9000), None)])]
    for row, want in steps:
        _records(spark, row).coalesce(1).write.mode("append").parquet(source)
        silences(root, spark.readStream.schema(schemas.WIRE_RECORDS).parquet(source)).awaitTermination()
        alerts = RESULTS[silences](spark, root).select(F.unix_seconds("silent_since"), F.unix_seconds("back_at")).collect()
        assert sorted(tuple(r) for r in alerts) == [(a.timestamp(), b and b.timestamp()) for a, b in want]


def test_redeliveries_pair_with_the_delivery_just_before(spark):
    def messages(*rows):
        """Made-up vendor messages."""
        return spark.createDataFrame([(m, "c", data, _at(s), seq) for seq, m, data, s in rows], schemas.FEED_MESSAGES)

    parts = [messages((1, "a", "x", 0), (2, "b", None, 0)),
             messages((3, "a", "x", 60), (4, "b", None, 60.001), (5, "a", "y", 60)),
             messages((6, "b", None, 61), (7, "A", "x", 61))]
    got = sorted(tuple(r) for r in _run_parts(spark, redeliveries, parts, schemas.FEED_MESSAGES).collect())
    assert got == [(3, "a", 1, 60_000, True), (5, "a", 3, 0, False), (6, "b", 4, 999, True)]
