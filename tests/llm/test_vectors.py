"""Vector operators against brute force, odd vectors included."""

from __future__ import annotations

import numpy as np

from tickhouse.llm.vector_duplicates import near_duplicate_vectors
from tickhouse.llm.vector_search import nearest_vectors

ROWS = "vec_id long, embedding array<float>, label int, v string, id string"


def _table(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    near = np.repeat(centres, 12, axis=0) + 0.05 * rng.standard_normal((480, 16))
    rows = np.vstack([near, near[:5], rng.standard_normal((300, 16))]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table = [(i, r.tolist(), 0, "x", "y") for i, r in enumerate(rows)] + [(5000 + i, r, None, None, None) for i, r in enumerate(odd)]
    return rows.astype(np.float64), spark.createDataFrame(table, ROWS)


def test_near_duplicate_vectors_match_all_pairs(spark):
    vectors, table = _table(spark)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.95
    np.fill_diagonal(alike, False)
    labels = np.arange(len(unit))
    for _ in range(20):
        labels = np.minimum(labels, np.where(alike, labels[None, :], len(unit)).min(1))
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(unit) + 7
    found = np.array([got[i].n_links for i in range(len(unit))])
    assert (found <= alike.sum(1)).all() and found.sum() >= 0.99 * alike.sum()
    assert np.mean([got[i].component_id == c for i, c in enumerate(labels)]) >= 0.99
    assert all((got[5000 + i].n_links, got[5000 + i].component_id, got[5000 + i].kept) == (0, 5000 + i, True) for i in range(7))


def test_nearest_vectors_match_brute_force(spark):
    vectors, table = _table(spark)
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, len(vectors), 20))
    hits = 0
    for q, found in got.items():
        distance = np.sqrt(np.square(vectors - vectors[q]).sum(1))
        assert all(score == distance[i] for i, score in found) and found == sorted(found, key=lambda x: (x[1], x[0])) and len(found) == 10
        distance[q] = np.inf
        hits += len({i for i, _ in found} & set(np.lexsort((np.arange(len(vectors)), distance))[:10].tolist()))
    assert hits >= 0.95 * 10 * len(got)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = [(r.query_id, r["rank"], r.vec_id) for r in nearest_vectors(table, table.where("vec_id = 1")).collect()]
    assert sorted(got) == [(1, 1, 2), (1, 2, 3)]
