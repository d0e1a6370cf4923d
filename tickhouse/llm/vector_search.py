"""Nearest neighbours by query-aware collision counting.

Every vector is projected on random lines, one sorted array of projections per
line. A query opens a window around its own projection in each array. Widening
all windows by one factor is a virtual rehashing: the arrays stay as they are.
A vector that falls into enough windows is verified by its distance. A query is
done when its nearest vectors lie within the radius that its windows cover.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse.llm.frames import stored
from tickhouse.llm.vectors import usable_vectors

LINES = 64
# A window reaches this many radii to either side. A vector within the radius
# then falls into 87 of 100 windows, and into fewer than the threshold once in 50 times.
REACH = 1.5
COLLISIONS = 50
WIDEN = 1.25
# Vectors, and queries, that meet in one task.
BLOCK = 16_384

_FOUND = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()), T.StructField("score", T.DoubleType())])


def _search(query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, lines: np.ndarray, order: np.ndarray,
            ranked: np.ndarray, start: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest vectors of one block."""
    centre = lines @ query
    seen = np.zeros(len(ids), np.int32)
    distance = np.full(len(ids), np.inf)
    low = np.array([np.searchsorted(r, c) for r, c in zip(ranked, centre)])
    high = low.copy()
    own = ids == query_id
    wanted = min(k, int((~own).sum()))
    half = start
    while wanted:
        for line, (r, c) in enumerate(zip(ranked, centre)):
            a, b = np.searchsorted(r, (c - half, c + half))
            a, b = min(a, low[line]), max(b, high[line])
            seen[order[line, a:low[line]]] += 1
            seen[order[line, high[line]:b]] += 1
            low[line], high[line] = a, b
        fresh = np.flatnonzero((seen >= COLLISIONS) & np.isinf(distance) & ~own)
        distance[fresh] = np.sqrt(np.square(vectors[fresh] - query).sum(1))
        if np.partition(distance, wanted - 1)[wanted - 1] <= half / REACH or (low == 0).all() and (high == len(ids)).all():
            break
        half *= WIDEN
    best = np.lexsort((ids, distance))[:wanted]
    return ids[best], distance[best]


def _search_block(k: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        stored_rows, queries = rows[~rows.is_query], rows[rows.is_query]
        if stored_rows.empty or queries.empty:
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        ids, vectors = stored_rows["id"].to_numpy(), np.stack(stored_rows.v)
        lines = np.random.default_rng(11).standard_normal((LINES, vectors.shape[1]))
        projected = lines @ vectors.T
        order = np.argsort(projected, axis=1)
        ranked = np.take_along_axis(projected, order, axis=1)
        # The first windows cover a small share of the spread of the projections.
        start = max(float(np.std(projected)) / 8, 1e-12)
        found = [(q, *_search(q, v, ids, vectors, lines, order, ranked, start, k)) for q, v in zip(queries["id"], queries.v)]
        return pd.DataFrame({"query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype("int64"),
                             "vec_id": np.concatenate([i for _, i, _ in found]), "score": np.concatenate([d for _, _, d in found])})

    return search


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of each query.

    ``queries`` has the same two columns as ``rows``; a query is no neighbour
    of itself. ``score`` is the Euclidean distance, ties go to the smaller id,
    and a query gets all rows if there are fewer than ``k``. Vectors that cannot
    be compared (see ``usable_vectors``) are neither queries nor neighbours. Ids
    must be unique; other columns are ignored.

    Rows and queries are dealt into blocks, and each block of queries meets each
    block of rows in a task of bounded size.
    """
    usable = stored(usable_vectors(rows, vec_id, vector), "searched-vectors")
    asked = stored(usable_vectors(queries, vec_id, vector), "query-vectors")
    row_blocks, query_blocks = (max(1, math.ceil(x.count() / BLOCK)) for x in (usable, asked))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int, is_query: bool) -> DataFrame:
        return frame.select("id", "v", F.lit(is_query).alias("is_query"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    met = dealt(usable, "row_block", row_blocks, "query_block", query_blocks, False).unionByName(
        dealt(asked, "query_block", query_blocks, "row_block", row_blocks, True))
    found = met.groupBy("row_block", "query_block").applyInPandas(_search_block(k), _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
