"""Lookup joins broadcast only below a checked row count, and give the same rows either way."""

from __future__ import annotations

from tickhouse.operators.joins import lookup_join


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts_small_and_shuffles_large(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).selectExpr("id % 7 AS k", "id")
        lookup = spark.createDataFrame([(k, f"v{k}") for k in range(5)], "k bigint, v string")
        small = lookup_join(big, lookup, "k")
        large = lookup_join(big, lookup, "k", limit=3)
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
