"""Topic records: the Kafka record shape maps to the topic layout; folder topics read back whole."""

from __future__ import annotations

import datetime as dt

from tickhouse.session import work_path
from tickhouse.sources import topic as TP

T0 = dt.datetime(2025, 3, 4, 10, 0, 0)


def test_kafka_records_map_to_topic_records(spark):
    # Rows shaped like Spark's Kafka source output, made up for the test.
    rows = [(b"btc", b"2025-03-04T10:00:01 btc 5", "prices", 0, 7, T0, 0), (None, None, "prices", 1, 8, T0, 0)]
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                        "timestamp timestamp, timestampType int")
    got = [tuple(r) for r in TP._from_kafka(frame).collect()]
    assert got == [(7 << 16, "btc", "2025-03-04T10:00:01 btc 5", T0), ((8 << 16) + 1, None, None, T0)]


def test_folder_topic_keeps_every_record_once(spark):
    target = work_path(spark, "topic")
    rows = [(i, "btc" if i % 3 else None, f"line {i}" if i % 5 else None, T0 + dt.timedelta(hours=i)) for i in range(40)]
    records = spark.createDataFrame(rows, "seq bigint, key string, value string, record_ts timestamp")
    TP.publish(records.where("seq < 10"), target)
    TP.append_new(spark, records, target)
    back = sorted(tuple(r) for r in TP.read_topic(spark, target).collect())
    assert back == sorted(rows)
