"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

import sql_check as oracle
from tickhouse.operators import ingest as I
from tickhouse.plans import topic_reports as T
from tickhouse.sources.tables import read_table

BASE = "sf0.01"


def _ticks(spark):
    return I.project_ticks(read_table(spark, oracle.data_dir(BASE), "wire_records"), keep=("record_ts",))


def test_distinct_keys_within_five_percent(spark):
    base = oracle.data_dir(BASE)
    exact = _ticks(spark).groupBy("currency", F.to_date("event_time").alias("day")).agg(
        F.count_distinct("event_time").alias("exact"))
    approx = T.distinct_keys_approx(spark, base)
    joined = exact.join(approx, ["currency", "day"], "full_outer").collect()
    assert all(r.exact is not None and r.approx_keys is not None for r in joined)
    assert all(abs(r.approx_keys - r.exact) <= max(0.05 * r.exact, 1) for r in joined)


def test_table_count_within_two_percent(spark):
    base = oracle.data_dir(BASE)
    exact = T.table_count(spark, base).collect()[0].n
    approx = T.table_count_approx(spark, base).collect()[0].n
    assert abs(approx - exact) <= 0.02 * exact


def test_delay_quantiles_within_rank_bound(spark):
    base = oracle.data_dir(BASE)
    delays = _ticks(spark).withColumn("d", F.unix_millis("record_ts") - F.unix_millis("event_time"))
    per = {}
    for r in delays.select("currency", "d").collect():
        per.setdefault(r.currency, []).append(r.d)
    for r in T.ingest_delay_quantiles(spark, base).collect():
        values = sorted(per[r.currency])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_thresholds(spark):
    base = oracle.data_dir(BASE)
    counts = {r.currency: r[1] for r in _ticks(spark).groupBy("currency").count().collect()}
    total = sum(counts.values())
    got = {r.currency: r.approx_ticks for r in T.symbol_heavy_hitters(spark, base).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.005 * total and abs(n - counts[c]) <= 0.001 * total for c, n in got.items())
