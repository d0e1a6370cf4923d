"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

Rows are leaves. The leaves of a group, in order, are hashed in runs of eight
until one node is left, the group's subroot; the subroots are hashed in the same
way to the root. A row is part of the dataset if its digest, hashed together
with the siblings in its proof, gives the root.

Partitions of 4,096 neighbouring leaves hash their own tree first. Then they
exchange subtree roots like a butterfly: in each round, eight aligned subtrees
swap roots, every partition with one partner in each of the others, and all of
them hash the common ancestor. After the last round each partition has the
siblings of all its ancestors, so no pass leads back down from the root, and no
partition ever holds more than its own leaves and eight digests a round.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse.llm.frames import stored

# Children of a node, and levels of the tree that a partition hashes by itself.
FANOUT = 8
PARTITION_LEVELS = 4
_DIGEST = 64
_PROOF = [T.StructField("siblings", T.ArrayType(T.StringType())), T.StructField("places", T.ArrayType(T.IntegerType()))]


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row's values, in hexadecimal.

    A value counts as its number of UTF-8 bytes, a colon and its text, so values
    cannot run into each other; null counts as a dash.
    """
    def field(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field((F.col(c) if isinstance(c, str) else c).cast("string")) for c in columns]), 256)


def proven_root(leaf: Column, siblings: Column, places: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    def parent(node: Column, step: Column) -> Column:
        before = step["places"] * _DIGEST
        beside = step["siblings"]
        return F.sha2(F.concat(F.substring(beside, F.lit(1), before), node, F.substring(beside, before + 1, F.length(beside))), 256)

    return F.aggregate(F.arrays_zip(siblings.alias("siblings"), places.alias("places")), leaf, parent)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _partition_tree(leaves: list[str], levels: int | None) -> tuple[str, list[list[str]]]:
    """The top node over ``leaves``, and the nodes of each level below it.

    Hashes ``levels`` levels, or until one node is left.
    """
    below, nodes = [], leaves
    while len(nodes) > 1 if levels is None else len(below) < levels:
        below.append(nodes)
        nodes = [_hash("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    return nodes[0], below


def _exchanged(partitions: DataFrame, largest: int) -> DataFrame:
    """Partitions (group, part, parts, node, siblings, places) with the proofs of their top nodes, up to their group's root."""
    span = 1
    while span < largest:
        subtree = F.floor(F.col("part") / span)
        place = (subtree % FANOUT).cast("int")
        # Partners are the partitions at the same place of the other subtrees. The last subtree may
        # hold fewer partitions than the others; each of them then has several partners in each.
        held = F.least(F.lit(span), F.col("parts") - subtree * span)
        run = (subtree - place) * span
        partners = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda k: F.transform(
            F.sequence(F.col("part") - subtree * span, F.lit(span - 1).cast("bigint"), held), lambda at: run + k * span + at)))
        sent = partitions.select(
            "group", "parts", "node", place.alias("place"), F.col("part").alias("sender"), "siblings", "places",
            F.explode(F.filter(partners, lambda p: p < F.col("parts"))).alias("part"))
        own = F.col("sender") == F.col("part")
        received = sent.groupBy("group", "part").agg(
            F.max("parts").alias("parts"), F.array_sort(F.collect_list(F.struct("place", "node"))).alias("run"),
            F.max(F.when(own, F.col("place"))).alias("place"), F.max(F.when(own, F.col("siblings"))).alias("siblings"),
            F.max(F.when(own, F.col("places"))).alias("places"))
        # A group whose tree is complete has one subtree, and hashes no further.
        grows = F.col("parts") > span
        beside = F.array_join(F.transform(F.filter("run", lambda s: s["place"] != F.col("place")), lambda s: s["node"]), "")
        partitions = stored(received.select(
            "group", "part", "parts",
            F.when(grows, F.sha2(F.array_join("run.node", ""), 256)).otherwise(F.col("run")[0]["node"]).alias("node"),
            F.when(grows, F.array_append("siblings", beside)).otherwise(F.col("siblings")).alias("siblings"),
            F.when(grows, F.array_append("places", F.col("place"))).otherwise(F.col("places")).alias("places")), "exchanged")
        span *= FANOUT
    return partitions


def _placed(leaves: DataFrame, group: str, order: str, leaf: str, width: int) -> DataFrame:
    """``leaves`` with ``_at``, the place in the group, ``_part``, the partition it falls in, and ``_leaves`` of the group.

    A third of all rows may belong to one group, so no window runs over a
    group's rows: they are sorted across tasks, and a row's place is the number
    of its group's rows in earlier tasks and before it in its own.
    """
    kept = stored(leaves.withColumn("_copy", F.monotonically_increasing_id()), "leaves")
    keys = [group, order, leaf, "_copy"]
    ordered = stored(kept.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_copy")
                     .withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "ordered-leaves")
    runs = ordered.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_run")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    before = F.sum("_rows").over(whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("_group", "_run", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("_leaves"))
    place = F.col("_at") + F.col("_shift")
    return (ordered.join(runs, (F.col("_task") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group")))
            .select(*leaves.columns, place.alias("_at"), F.floor(place / width).alias("_part"), "_leaves"))


def _levels(rows: pa.Table, levels: int) -> int | None:
    """Partitions of a group that fills several hash all their levels, the last, smaller one too."""
    return levels if rows["_leaves"][0].as_py() > FANOUT ** levels else None


def _partition_tops(placed: DataFrame, group: str, leaf: str, levels: int) -> DataFrame:
    """Each partition's top node after all exchanges: ``group``, ``part``, ``node`` (the group's root), and its proof."""
    schema = T.StructType([T.StructField("group", placed.schema[group].dataType), T.StructField("part", T.LongType()),
                           T.StructField("parts", T.LongType()), T.StructField("node", T.StringType()), *_PROOF])

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_at")
        node, _ = _partition_tree(rows[leaf].to_pylist(), _levels(rows, levels))
        parts = -(-rows["_leaves"][0].as_py() // FANOUT ** levels)
        return pa.table({"group": rows[group][:1], "part": rows["_part"][:1], "parts": [parts], "node": [node],
                         "siblings": pa.array([[]], pa.list_(pa.string())), "places": pa.array([[]], pa.list_(pa.int32()))})

    tops = stored(placed.select(F.col(group), F.col(leaf), "_at", "_part", "_leaves").groupBy(group, "_part").applyInArrow(top, schema), "partition-tops")
    return _exchanged(tops, tops.agg(F.max("parts")).first()[0] or 0)


def _proven(placed: DataFrame, tops: DataFrame, group: str, leaf: str, levels: int) -> DataFrame:
    """The placed leaves with ``subroot``, ``root`` and their whole proof, from the proofs of their partitions' top nodes."""
    kept = [f for f in placed.schema if f.name not in ("_at", "_part", "_leaves")]
    schema = T.StructType([*kept, T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()), *_PROOF])

    def prove(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.sort_by("_at")
        _, below = _partition_tree(rows[leaf].to_pylist(), _levels(rows, levels))
        above, above_places = top["siblings"][0].as_py(), top["places"][0].as_py()
        siblings, places = [], []
        for i in range(len(rows)):
            beside, place = [], []
            for nodes in below:
                first = i - i % FANOUT
                beside.append("".join(nodes[first:i] + nodes[i + 1:first + FANOUT]))
                place.append(i % FANOUT)
                i //= FANOUT
            siblings.append(beside + above)
            places.append(place + above_places)
        found = [pa.array([top[c][0].as_py()] * len(rows)) for c in ("subroot", "root")]
        return pa.table([*[rows[f.name] for f in kept], *found, pa.array(siblings, pa.list_(pa.string())), pa.array(places, pa.list_(pa.int32()))],
                        names=schema.names)

    return placed.groupBy(group, "_part").cogroup(tops.groupBy("group", "part")).applyInArrow(prove, schema)


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", levels: int = PARTITION_LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and the proof that leads from ``leaf`` to ``root``.

    ``leaf`` holds each row's digest, for example from ``row_digest``. Leaves of
    a group are ordered by ``order`` and then by digest, and groups by their
    value; nulls come first and texts compare by their UTF-8 bytes. ``siblings``
    holds, for each level from the leaf up, the digests beside the node as one
    text, and ``places`` how many of them come before it. A node without
    siblings is hashed alone while its level holds other nodes. Copies of a row
    have a leaf each. No rows give no rows. Columns of ``rows`` that are named like
    new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "siblings", "places", "_at", "_part", "_leaves", "_task", "_copy")
    placed = _placed(rows, group, order, leaf, FANOUT ** levels)
    tops = _partition_tops(placed, group, leaf, levels)
    subroots = tops.where("part = 0").select(F.col("group").alias("member"), F.col("node").alias("leaf"), F.lit(0).alias("whole"))
    subroots = _placed(subroots, "whole", "member", "leaf", FANOUT ** levels)
    top = _partition_tops(subroots, "whole", "leaf", levels).select(
        "group", "part", "siblings", "places", F.lit("").alias("subroot"), F.col("node").alias("root"))
    above = _proven(subroots, top, "whole", "leaf", levels).select(
        "member", "root", F.col("siblings").alias("above"), F.col("places").alias("above_places"))
    tops = tops.join(above, F.col("group").eqNullSafe(F.col("member"))).select(
        "group", "part", F.col("node").alias("subroot"), "root", F.concat("siblings", "above").alias("siblings"),
        F.concat("places", "above_places").alias("places"))
    return _proven(placed, tops, group, leaf, levels)
