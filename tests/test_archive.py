"""The archive neither loses nor doubles ticks, also after a stop between its two writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickhouse.operators import tables as T
from tickhouse.plans import archive_jobs as AJ
from tickhouse.plans.table_jobs import create_keyed_table
from tickhouse.session import fresh_database


def test_archive_survives_a_stop_and_takes_late_ticks(spark, monkeypatch):
    database = fresh_database(spark)
    table, history = f"{database}.ticks", f"{database}.history"
    create_keyed_table(spark, table)
    AJ.create_history(spark, history)

    def store(*rows):
        """Upsert made-up ticks: (time, price, seq)."""
        ticks = spark.createDataFrame([("btc", *r) for r in rows], "currency string, time string, price double, seq bigint")
        T.upsert_by_seq(spark, table, ticks.withColumn("event_time", F.to_timestamp("time")).withColumn("dt", F.to_date("event_time")))

    def prices():
        rows = AJ.prices_with_history(spark, table, history).withColumn("start", F.date_format("start", "dd HH:mm:ss")).drop("currency")
        return sorted(tuple(r) for r in rows.collect())

    store(("2025-03-04T10:00:10", 5.0, 1), ("2025-03-04T10:00:20", 9.0, 2), ("2025-03-05T10:00:59", 4.0, 3), ("2025-03-05T10:01:00", 6.0, 4))
    with monkeypatch.context() as stopped:
        stopped.setattr(T, "keep_only", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            AJ.archive_ticks(spark, table, history, "2025-03-05T10:01:00")
    want = [(0, "05 10:01:00", 6.0, 6.0, 6.0, 6.0, 1), (1, "04 10:00:00", 5.0, 9.0, 5.0, 9.0, 2), (1, "05 10:00:00", 4.0, 4.0, 4.0, 4.0, 1)]
    for _ in range(2):
        AJ.archive_ticks(spark, table, history, "2025-03-05T10:01:00")
        assert prices() == want
    store(("2025-03-04T10:00:05", 7.0, 5))
    AJ.archive_ticks(spark, table, history, "2025-03-05T10:01:00")
    assert prices() == [want[0], (1, "04 10:00:00", 7.0, 9.0, 5.0, 9.0, 3), want[2]]
