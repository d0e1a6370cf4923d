"""The hidden Markov language model: exact probabilities, and a gain on texts it has not seen."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickhouse.llm import hidden_markov as M
from tickhouse.llm.frames import read


def test_forward_equals_the_sum_over_all_state_sequences():
    rng = np.random.default_rng(3)
    ratios, start, moves = rng.random((5, 3)), np.array([0.5, 0.3, 0.2]), rng.dirichlet(np.ones(3), 3)
    texts = [np.array(t, np.int32) for t in ([0], [1, 4, 2, 2], [3, 3], [4, 0, 1, 2, 3])]
    columns = M.by_position(texts)
    scale = M.forward(columns, ratios, start, moves)[columns.places]
    words, moved, first = M.expected(columns, ratios, start, moves)
    want_words, want_moves, want_first, at = np.zeros((5, 3)), np.zeros((3, 3)), np.zeros(3), 0
    for text in texts:
        chances = {}
        for path in itertools.product(range(3), repeat=len(text)):
            chance = start[path[0]] * np.prod([moves[a, b] for a, b in itertools.pairwise(path)]) * np.prod([ratios[w, k] for w, k in zip(text, path)])
            chances[path] = chance
        total = sum(chances.values())
        assert np.isclose(np.prod(scale[at:at + len(text)]), total)
        at += len(text)
        for path, chance in chances.items():
            want_first[path[0]] += chance / total
            for word, state in zip(text, path):
                want_words[word, state] += chance / total
            for a, b in itertools.pairwise(path):
                want_moves[a, b] += chance / total
    assert np.allclose(words, want_words) and np.allclose(moved, want_moves) and np.allclose(first, want_first)


def test_words_of_a_state_add_up_to_one():
    learned, weights = np.array([5, 1, 0]), np.array([[4.0, 1.0], [0.2, 0.8], [0.0, 0.0]])
    overall = (learned + 1) / (6 + 2 + 1)
    assert np.allclose((M.state_ratios(learned, weights, 6, weights.sum(0)) * overall[:, None]).sum(0), 1)


def test_counts_and_base_scores_of_odd_rows(spark):
    rows = [(1, "One two, ONE\x0bone"), (1, "one"), (2, None), (None, ""), (3, "unseen É é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = M.language_scores(docs, F.col("doc_id") < 3).collect()
    assert len(got) == 5
    by_size = {(r.doc_id, r.n_tokens): r for r in got}
    # Learned: one three times and once more, two, once, and three closing tokens.
    count = {"one": 4, "two,": 1, "": 3}
    total, distinct = 8, 3

    def base(*words):
        return sum(np.log10((count.get(w, 0) + 1) / (total + distinct + 1)) for w in words)

    want = {(1, 5): base("one", "two,", "one", "one", ""), (1, 2): base("one", ""), (2, 1): base(""), (None, 1): base(""),
            (3, 4): base("unseen", "É", "é", "")}
    assert by_size.keys() == want.keys() and {r.train_tokens for r in got} == {total}
    assert all(np.isclose(by_size[k].base_score, v) for k, v in want.items())
    assert by_size[3, 4].n_known == 1 and by_size[1, 5].n_known == 5 and not by_size[None, 1].learned


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = M.language_scores(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and abs(row.score) < 1e-9


def test_unseen_texts_are_likelier_than_by_word_counts_alone(spark, monkeypatch):
    monkeypatch.setattr(M, "BLOCK_TOKENS", 5000)  # many blocks, so that counts of a word come from several
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").limit(300).repartition(3)
    scores = M.language_scores(docs, F.col("doc_id") % 5 != 0)
    sums = scores.where("not learned").agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert sums[1] - sums[0] > 0.1 * sums[2]


def test_every_round_learns_from_all_texts(spark, monkeypatch):
    # Many short texts: each round must expect as many tokens as the texts hold together.
    seen, chances = [], M._chances

    def noted(counts, states):
        found = chances(counts, states)
        seen.append(found[0].sum())
        return found

    monkeypatch.setattr(M, "_chances", noted)
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.col("id") % 50).alias("text"))
    tokens = M.language_scores(docs, F.col("doc_id") % 4 != 0).first().train_tokens
    assert tokens == 9000 and len(seen) == M.ROUNDS and np.allclose(seen, tokens, rtol=0.01)


@pytest.mark.parametrize("states", [1, 2])
def test_few_states(spark, states):
    docs = spark.createDataFrame([(i, "a b c" if i % 2 else "x y z") for i in range(20)], "doc_id long, text string")
    rows = M.language_scores(docs, F.lit(True), states=states).collect()
    better = [r.score - r.base_score for r in rows]
    assert all(abs(b) < 1e-9 for b in better) if states == 1 else all(b > 0 for b in better)
