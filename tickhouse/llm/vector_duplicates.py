"""Near-duplicate vectors through an inverted multi-index.

The two halves of a unit vector are quantised by codebooks of their own, and
the product of the codebooks is a grid of cells. A vector looks for partners in
the cells nearest to it, in the order of the summed distances of the halves.
How many cells it visits is measured on the index itself: enough to meet a
partner at exactly the threshold with the target recall. Whatever shares a cell
is verified by its cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse.llm.components import connected_components
from tickhouse.llm.frames import stored
from tickhouse.llm.vectors import usable_vectors

RECALL = 0.995
# Vectors that fit the codebooks and measure the recall. All vectors are indexed.
SAMPLE = 10_000
ROWS_PER_CELL = 256
CODEBOOK_LIMIT = 512
# Rows of a block; two blocks meet in one task.
BLOCK = 2048


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means centres of ``points``."""
    centres = points[rng.choice(len(points), size, replace=False)]
    for _ in range(rounds):
        nearest = (np.square(centres).sum(1) - 2 * points @ centres.T).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest_cells(vectors: np.ndarray, codebooks: list[np.ndarray], visits: int) -> np.ndarray:
    """The ``visits`` nearest cells of each vector, nearest first.

    The halves' centres are ranked on their own. A cell of ranks (i, j) comes
    after (i + 1) * (j + 1) - 1 others at least, so only ranks whose product
    stays within ``visits`` are merged.
    """
    cut = vectors.shape[1] // 2
    ranks, far = [], []
    for half, centres in zip((vectors[:, :cut], vectors[:, cut:]), codebooks):
        distance = np.square(centres).sum(1) - 2 * half @ centres.T
        order = np.argsort(distance, axis=1)[:, :visits]
        ranks.append(order)
        far.append(np.take_along_axis(distance, order, axis=1))
    i, j = np.nonzero(np.outer(np.arange(ranks[0].shape[1]) + 1, np.arange(ranks[1].shape[1]) + 1) <= visits)
    order = np.argsort(far[0][:, i] + far[1][:, j], axis=1, kind="stable")[:, :visits]
    cells = ranks[0][:, i].astype(np.int64) * len(codebooks[1]) + ranks[1][:, j]
    return np.take_along_axis(cells, order, axis=1)


def _visits(sample: np.ndarray, codebooks: list[np.ndarray], threshold: float, recall: float, rng: np.random.Generator) -> int:
    """Cells to visit so that a partner at the threshold is met with ``recall``."""
    aside = rng.standard_normal(sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    partners = threshold * sample + math.sqrt(max(0.0, 1 - threshold**2)) * aside
    cells = len(codebooks[0]) * len(codebooks[1])
    own = _nearest_cells(partners, codebooks, 1)
    visits = 1
    while visits < cells and (_nearest_cells(sample, codebooks, visits) == own).any(1).mean() < recall:
        visits = min(cells, max(visits + 1, visits * 5 // 4))
    return visits


_LINKS = T.StructType([T.StructField("id", T.LongType()), T.StructField("links", T.LongType()), T.StructField("peer", T.LongType())])


def _block_links(threshold: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Link counts, and a peer that connects each row to its part of the block."""
        first, second = key[1], key[2]
        a, b = rows[rows.block == first], rows[rows.block == second]
        ids = [x["id"].to_numpy() for x in (a, b)]
        if not len(a) or not len(b):
            return pd.DataFrame({"id": [], "links": [], "peer": []}, dtype="int64")
        alike = np.stack(a.v) @ np.stack(b.v).T >= threshold
        alike &= a.member.to_numpy()[:, None] | b.member.to_numpy()[None, :]
        if first == second:
            np.fill_diagonal(alike, False)
        copies = [x.copies.to_numpy() for x in (a, b)]
        links = [alike @ copies[1], copies[0] @ alike]
        labels = [x.copy() for x in ids]
        top = np.iinfo(np.int64).max
        while True:
            left = np.minimum(labels[0], np.where(alike, labels[1][None, :], top).min(1))
            right = np.minimum(labels[1], np.where(alike, left[:, None], top).min(0))
            if (left == labels[0]).all() and (right == labels[1]).all():
                break
            labels = [left, right]
        sides = (0,) if first == second else (0, 1)
        out = pd.DataFrame({"id": np.concatenate([ids[s] for s in sides]), "links": np.concatenate([links[s] for s in sides]),
                            "peer": np.concatenate([labels[s] for s in sides])})
        return out[out.links > 0]

    return compare


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.95, recall: float = RECALL, vec_id: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: one row per vector.

    Two vectors link if their cosine is at least ``threshold``. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id that links reach, and ``kept`` marks that vector. Equal vectors link
    with each other and are compared with the rest once. Vectors that cannot be
    compared (see ``usable_vectors``) link with nothing. Ids must be unique;
    other columns are ignored.
    """
    usable = stored(usable_vectors(rows, vec_id, vector), "usable-vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    distinct = stored(usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                      .select("id", "copies", F.col("v").alias("original"), F.transform("v", lambda x: x / norm).alias("v")),
                      "distinct-vectors")
    total = distinct.count()
    alone = rows.select(F.col(vec_id).alias("id")).distinct()
    if total:
        found = stored(_linked_blocks(distinct, total, threshold, recall), "vector-links")
        copies = usable.join(distinct.select("copies", F.col("id").alias("peer"), F.col("original").alias("v"))
                             .where("copies > 1"), "v").select("id", (F.col("copies") - 1).alias("links"), "peer")
        copies = stored(copies, "vector-copies")
        # A copy has the links of the vector that stands for it.
        shared = copies.where("id != peer").select(F.col("id").alias("copy"), F.col("peer").alias("id")).join(
            found.groupBy("id").agg(F.sum("links").alias("links")), "id").select("copy", "links")
        counts = (found.select("id", "links").union(copies.select("id", "links")).union(shared)
                  .groupBy("id").agg(F.sum("links").alias("n_links")))
        groups = connected_components(found.select("id", "peer").union(copies.select("id", "peer")), "id", "peer")
        alone = alone.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    else:
        alone = alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return alone.select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")).withColumn(
                            "kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(True)))


def _linked_blocks(distinct: DataFrame, total: int, threshold: float, recall: float) -> DataFrame:
    """``(id, links, peer)`` of every block pair in which a vector has links."""
    rng = np.random.default_rng(7)
    sample = distinct.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    sample = np.stack(sample.v)
    cut = sample.shape[1] // 2
    size = max(1, min(CODEBOOK_LIMIT, len(sample), round(math.sqrt(total / ROWS_PER_CELL))))
    codebooks = [_codebook(sample[:, :cut], size, rng), _codebook(sample[:, cut:], size, rng)]
    visits = _visits(sample, codebooks, threshold, recall, rng)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(_nearest_cells(np.stack(batch), codebooks, visits))) if len(batch) else pd.Series([], dtype=object)

    # A vector is a member of its own cell and a visitor of nearer ones. Two
    # vectors meet only in the larger of their own cells, so none is counted twice.
    placed = stored(distinct.select("id", "copies", "v", cells("v").alias("cells")), "vector-cells").select(
        "id", "copies", "v", F.element_at("cells", 1).alias("own"), F.explode("cells").alias("cell")).where("cell >= own")
    placed = placed.withColumn("member", F.col("cell") == F.col("own"))
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # At most CODEBOOK_LIMIT squared cells.
    placed = placed.join(F.broadcast(blocks), "cell").withColumn("block", F.expr("CAST(pmod(xxhash64(id), blocks) AS INT)"))
    pairs = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cell", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     "id", "copies", "v", "member", "block"))
    return pairs.groupBy("cell", "first", "second").applyInPandas(_block_links(threshold), _LINKS)
