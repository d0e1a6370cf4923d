"""Keyed tables: create, external registration, upserts and the consumer job."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickhouse.operators import tables as T
from tickhouse.plans import table_jobs as TJ
from tickhouse.session import fresh_database, work_path

DDL = "id string, currency string, price double, ts string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, DDL).withColumn("key_day", T.key_day())


def test_upsert_by_id_replaces_and_is_idempotent(spark):
    name = f"{fresh_database(spark)}.store"
    T.create_table(spark, name, _rows(spark, [
        ("btc_2025-03-04T10:00", "btc", 1.0, "2025-03-04T10:00"),
        ("btc_2025-03-05T10:00", "btc", 2.0, None),
        ("junk_zzz", None, float("nan"), "zzz")]), partition_by="key_day")
    batch = _rows(spark, [("btc_2025-03-05T10:00", "btc", 3.0, "2025-03-05T10:00"),
                          ("eth_2025-03-06T10:00", "eth", 4.0, "2025-03-06T10:00")])
    for _ in range(2):
        T.upsert_by_id(spark, name, batch)
    got = sorted((r.id, r.price) for r in spark.table(name).collect())
    assert got[0] == ("btc_2025-03-04T10:00", 1.0)
    assert got[1] == ("btc_2025-03-05T10:00", 3.0)
    assert got[2] == ("eth_2025-03-06T10:00", 4.0)
    assert got[3][0] == "junk_zzz" and got[3][1] != got[3][1]


def test_consumer_job_is_idempotent_and_highest_seq_wins(spark):
    database = fresh_database(spark)
    table, quarantine = f"{database}.ticks", f"{database}.rejects"
    TJ.create_keyed_table(spark, table)
    TJ.create_quarantine(spark, quarantine)
    t = dt.datetime(2025, 3, 4, 10, 0, 5)
    first = spark.createDataFrame([(1, "2025-03-04T10:00:01 btc 1", t), (2, "2025-03-04T10:00:01 btc 2", t),
                                   (3, "zzz btc 1", t)], "seq bigint, value string, record_ts timestamp")
    late = spark.createDataFrame([(4, "2025-03-03T09:00 btc 9", t), (0, "2025-03-04T10:00:01 btc 0", t)],
                                 "seq bigint, value string, record_ts timestamp")
    for records in (first, first, late, first):
        TJ.consume_topic(spark, records, table, quarantine)
    got = sorted((r.id, r.price, r.seq, str(r.dt)) for r in spark.table(table).collect())
    assert got == [("btc_2025-03-03T09:00", 9.0, 4, "2025-03-03"), ("btc_2025-03-04T10:00:01", 2.0, 2, "2025-03-04")]
    assert [(r.seq, r.reason) for r in spark.table(quarantine).collect()] == [(3, "bad_ts")]


def test_create_twice_and_external_drop_keeps_files(spark):
    name = f"{fresh_database(spark)}.ticks"
    rows = TJ.store_rows_with_day(spark.createDataFrame([("a_1", "a", 1.0, "2025-03-04T10:00"), ("b", None, None, "bad")], DDL))
    T.create_table(spark, name, rows)
    T.create_table(spark, name, rows)
    assert spark.table(name).count() == 2

    path = work_path(spark, "external")
    rows.write.partitionBy("dt").parquet(path)
    ext = f"{fresh_database(spark)}.ext"
    T.register_external(spark, ext, path, f"{DDL}, dt date", partition_by=("dt",))
    assert spark.table(ext).count() == 2
    T.drop_table(spark, ext)
    assert spark.read.parquet(path).count() == 2
    assert T.register_external(spark, ext, path, f"{DDL}, dt date", partition_by=("dt",)).count() == 2


def test_cells_to_table_replaces_earlier_table(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    name = f"{fresh_database(spark)}.ticks"
    first = TJ.cells_to_table(spark, base, name).count()
    assert TJ.cells_to_table(spark, base, name).count() == first
    assert spark.sql(f"SELECT count(*) FROM {name}").collect()[0][0] == first


def test_a_recovery_that_stops_halfway_is_finished_by_the_next(spark, monkeypatch):
    database, day = fresh_database(spark), dt.datetime(2025, 3, 4, 10)
    table, quarantine, recoveries = f"{database}.ticks", f"{database}.rejects", f"{database}.recoveries"
    TJ.create_keyed_table(spark, table)
    TJ.create_quarantine(spark, quarantine)
    TJ.create_recoveries(spark, recoveries)
    lines = [(1, "2025-03-04T10:00:01  btc 1", day), (2, "2025-03-04T10:00:01 btc 2", day), (3, " 2025-03-04T10:00:02\tbtc 3\n", day),
             (4, "zzz  btc 4", day + dt.timedelta(days=1)), (5, "2025-03-04T10:00:03  btc  5", day + dt.timedelta(days=1)),
             (6, None, None), (7, "  2025-03-04T10:00:04 btc 7", day + dt.timedelta(days=2))]
    TJ.consume_topic(spark, spark.createDataFrame(lines, "seq bigint, value string, record_ts timestamp"), table, quarantine)
    assert spark.table(quarantine).count() == 6

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("append_new_by", "remove_by"):
        with monkeypatch.context() as m:
            m.setattr(T, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                TJ.recover_rejects(spark, table, quarantine, recoveries)
    for _ in range(2):
        TJ.recover_rejects(spark, table, quarantine, recoveries)
        assert sorted((r.seq, r.price, r.applied) for r in spark.table(recoveries).collect()) == [
            (1, 1.0, False), (3, 3.0, True), (5, 5.0, True), (7, 7.0, True)]
        assert sorted(r.seq for r in spark.table(quarantine).collect()) == [4, 6]
        assert sorted(r.price for r in spark.table(table).collect()) == [2.0, 3.0, 5.0, 7.0]
