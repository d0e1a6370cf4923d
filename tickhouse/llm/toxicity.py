"""Toxic texts by a factorization machine over hashed terms.

A text is the set of its terms: words, and the openings of longer words, which
also stand for inflected and compound forms. The machine gives every term a
weight and a short vector. The product of two vectors is the weight of the pair,
so an insult can count for more beside the mention of a group than both do
apart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse.llm.frames import stored
from tickhouse.llm.labelled import labelled_sample

# Labelled documents that the machine is fitted on, at most.
SAMPLE = 16_000
# Terms that tell the labels apart best; the machine reads these.
TERMS = 384
FACTORS = 6
THRESHOLD = 0.7
_BUCKETS = 1 << 24
_OPENINGS = (5, 6, 7, 8)
_WORDS_KNOWN = 300_000

_WORD = re.compile(r"\w+")


def word_terms(word: str) -> list[int]:
    """The hashed terms of one lower-case word."""
    terms = [word, *(f"{word[:n]}*" for n in _OPENINGS if len(word) > n)]
    return [zlib.crc32(t.encode("utf-8", "replace")) % _BUCKETS for t in terms]


@dataclass
class FactorizationMachine:
    """A fitted machine: ``terms`` maps a hashed term to its row in ``weights`` and ``factors``."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        """The chance that each text is toxic; a text without terms gets the chance of any text."""
        known: dict[str, list[int]] = {}
        scores = np.empty(len(texts))
        for i, text in enumerate(texts):
            found: set[int] = set()
            for word in set(_WORD.findall(text.lower())) if text else ():
                rows = known.get(word)
                if rows is None:
                    if len(known) >= _WORDS_KNOWN:
                        known.clear()
                    rows = known[word] = [self.terms[t] for t in word_terms(word) if t in self.terms]
                found.update(rows)
            rows = sorted(found)
            v = self.factors[rows]
            scores[i] = self.bias + self.weights[rows].sum() + 0.5 * (np.square(v.sum(0)) - np.square(v).sum(0)).sum()
        return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 400, rate: float = 0.03, decay: float = 3e-5) -> tuple[float, np.ndarray, np.ndarray]:
    """Weights by full-batch Adam on the logistic loss."""
    rng = np.random.default_rng(3)
    rate_of_ones = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    state = [np.array([np.log(rate_of_ones / (1 - rate_of_ones))]), np.zeros(x.shape[1]), rng.normal(0, 0.02, (x.shape[1], FACTORS))]
    first, second = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    for t in range(1, rounds + 1):
        bias, w, v = state
        rows = rng.choice(len(x), min(len(x), 2048), replace=False)
        part = x[rows]
        sums = part @ v.astype(np.float32)
        raw = bias[0] + part @ w.astype(np.float32) + 0.5 * (np.square(sums).sum(1) - part @ np.square(v).sum(1).astype(np.float32))
        off = ((1 / (1 + np.exp(-np.clip(raw, -30, 30)))) - y[rows]) / len(rows)
        slopes = [np.array([off.sum()]), off @ part + decay * w, part.T @ (off[:, None] * sums) - v * (off @ part)[:, None] + decay * v]
        for s, slope, m, q in zip(state, slopes, first, second):
            m += 0.1 * (slope - m)
            q += 0.01 * (np.square(slope) - q)
            s -= rate * (m / (1 - 0.9**t)) / (np.sqrt(q / (1 - 0.99**t)) + 1e-8)
    return float(state[0][0]), state[1], state[2]


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([sorted({h for w in set(_WORD.findall(t.lower())) for h in word_terms(w)}) if t else [] for t in texts])


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", most: int = SAMPLE) -> FactorizationMachine:
    """Fit on up to ``most`` of the documents whose label rows meet ``usable``.

    Without a document of either label, every text gets the share of toxic ones
    (0 if there is no document at all).
    """
    rows = stored(labelled_sample(docs, labels, label, most, usable).select(
        F.monotonically_increasing_id().alias("row"), "label", _terms("text").alias("terms")), "labelled-terms")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    ones, total = counts.get(1, 0), sum(counts.values())
    if ones in (0, total):
        return FactorizationMachine({}, 500.0 if ones else -500.0, np.zeros(0), np.zeros((0, FACTORS)))
    exploded = rows.select("row", "label", F.explode("terms").alias("term"))
    among = exploded.groupBy("term").agg(F.sum("label").alias("a"), F.count("*").alias("n")).where("n >= 3")
    expected = F.col("n") * ones / total
    gap = (F.col("a") - expected) * (F.col("a") - expected) / (expected * (1 - F.col("n") / (total + 1)))
    chosen = among.orderBy(F.desc(gap), "term").limit(TERMS).select("term")
    places = {r["term"]: i for i, r in enumerate(chosen.orderBy("term").collect())}
    # A bounded sample of rows, each with its chosen terms only.
    table = rows.select("label", F.array_intersect("terms", F.array(*[F.lit(t) for t in places])).alias("terms")).orderBy("row").toPandas()
    x = np.zeros((len(table), len(places)), np.float32)
    for i, terms in enumerate(table.terms):
        x[i, [places[t] for t in terms]] = 1
    return FactorizationMachine(places, *_fit(x, table.label.to_numpy(np.float64)))


def toxicity_scores(docs: DataFrame, machine: FactorizationMachine, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the chance that each whole text is toxic; a null text counts as empty."""

    @F.pandas_udf(T.DoubleType())
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(machine.score(texts))

    return docs.withColumn(score, scores(F.col(text)))
