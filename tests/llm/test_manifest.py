"""Merkle proofs over trees of any shape, with partitions small enough to exchange several times."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tickhouse.llm.manifest import manifest, proven_root, row_digest


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("size", [1, 8, 9, 65, 130, 1100])
def test_every_leaf_leads_to_the_root(spark, size):
    rows = spark.range(size).select(F.when(F.col("id") % 3 > 0, F.lit("g")).alias("g"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    got = manifest(rows, "g", "id", levels=1).withColumn("found", proven_root(F.col("leaf"), F.col("siblings"), F.col("places"))).collect()
    leaves = {g: [_digest(str(i)) for i in range(size) if (i % 3 > 0) == g] for g in (False, True)}
    subroots = [_root(nodes) for nodes in leaves.values() if nodes]
    assert sorted(r.id for r in got) == list(range(size))
    assert {r.found for r in got} == {r.root for r in got} == {_root(subroots)} and {r.subroot for r in got} == set(subroots)


def test_copies_nulls_and_other_columns(spark):
    rows = spark.createDataFrame([(None, 1, "a", 7), (None, 1, "a", 7), ("é", None, None, 8), ("z", 2, "", 9)], "lang string, id long, text string, _part int")
    rows = rows.withColumnRenamed("_part", "node").withColumn("leaf", row_digest("id", "text"))
    got = manifest(rows, "lang", "id").collect()
    copies = [_digest("1:11:a")] * 2
    root = _root([_digest("".join(copies)), _digest("1:20:"), _digest("--")])  # z comes before é
    assert sorted(r.node for r in got) == [7, 7, 8, 9] and {r.root for r in got} == {root}


def test_no_rows(spark):
    assert manifest(spark.createDataFrame([], "g string, id long, leaf string"), "g", "id").count() == 0
