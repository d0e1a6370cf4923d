"""Text quality by hierarchical empirical Bayes.

A logistic model judges each document by the style of its text. The judgements
are gathered by site and by section of a site. A site's share of good documents
is shrunk toward the share of all documents, and a section's toward its site's,
the more the fewer documents it has and the less sites differ. The result moves
the odds of each document by what the other documents of its section say.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse.llm.frames import stored
from tickhouse.llm.labelled import labelled_sample

SAMPLE = 16_000
THRESHOLD = 0.5
# A site's prior counts as at least, and at most, so many documents.
PRIOR = (20.0, 10_000.0)
_FLOOR = 1e-4

_WORD = re.compile(r"\S+")
_SIGN = re.compile(r"[^\w\s.,;:'\"()?-]")
_STYLE = 8


def style(text: str | None) -> list[float]:
    """Shares that tell running text from lists, symbols, capitals and repetition; zeros for no words."""
    words = _WORD.findall(text or "")
    if not words:
        return [0.0] * _STYLE
    n = len(words)
    again = sum(a == b for a, b in zip(words, words[1:]))
    signs = sum(1 for w in words if _SIGN.search(w))
    capitals = sum(1 for w in words if len(w) > 1 and w.isupper())
    digits = sum(1 for w in words if w.isdigit())
    bare = sum(1 for w in words if not any(c.isalnum() for c in w))
    most = max(Counter(words).values())
    return [again / n, signs / n, capitals / n, digits / n, bare / n, (most / n) if n >= 20 else 0.0,
            min(sum(map(len, words)) / n, 30) / 30, min(np.log1p(n), 12) / 12]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _styles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([style(t) for t in texts])


def _wide(x: np.ndarray) -> np.ndarray:
    """Shares, their roots (small shares count) and a constant."""
    return np.hstack([x, np.sqrt(x), np.ones((len(x), 1))])


def fit_style(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE) -> list[float]:
    """Weights of a logistic model of ``label``, fitted on up to ``most`` labelled documents by Newton steps.

    Without labelled documents all weights are 0, so every text is as likely good as bad.
    """
    rows = labelled_sample(docs, labels, label, most, F.lit(True)).select(_styles("text").alias("x"), "label").toPandas()
    weights = np.zeros(2 * _STYLE + 1)
    if len(rows):
        x, y = _wide(np.stack(rows.x)), rows.label.to_numpy(np.float64)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (y - p) - 0.1 * weights
            weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights.tolist()


def _evidence(weights: list[float]):
    @F.pandas_udf(T.DoubleType())
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = _wide(np.array([style(t) for t in texts]).reshape(-1, _STYLE))
            yield pd.Series(np.clip(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))), _FLOOR, 1 - _FLOOR))

    return evidence


def _strength(groups: DataFrame, mean: Column, parents: int) -> float:
    """Documents that the prior counts as, from how much more the groups' means differ than chance explains.

    ``mean`` is the mean of the group that each one belongs to, of which there are ``parents``.
    """
    row = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2)).alias("between"), F.count("*").alias("groups"),
        F.sum("within").alias("within"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n") / F.col("parent_n")).alias("spread")).first()
    if row["groups"] <= parents or row["n"] <= row["groups"]:
        return PRIOR[1]
    within = max(row["within"], 0.0) / (row["n"] - row["groups"])
    variance = (row["between"] - (row["groups"] - parents) * within) / max(row["n"] - row["spread"], 1.0)
    return float(np.clip(within / variance, *PRIOR)) if variance > 0 else PRIOR[1]


def _logit(p: Column) -> Column:
    return F.ln(p / (1 - p))


def quality_posteriors(docs: DataFrame, weights: list[float], doc_id: str = "doc_id", text: str = "text", site: str = "source",
                       section: str = "lang") -> DataFrame:
    """``(doc_id, evidence, site_quality, section_quality, quality)``, one row per document.

    ``evidence`` is the judgement of the text alone and ``quality`` the chance
    that the document is good, given its section as well. The document itself
    does not count in its section. Null sites and sections are groups of their
    own, and a text without words is judged by its lack of style. Repeated rows
    repeat. Other columns are ignored.
    """
    rows = stored(docs.select(F.col(doc_id).alias("id"), F.col(site).alias("site"), F.col(section).alias("section"),
                              _evidence(weights)(F.col(text)).alias("evidence")), "quality-evidence")
    square = F.sum(F.col("evidence") * F.col("evidence"))
    sections = stored(rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("total"), square.alias("squares"))
                      .withColumn("within", F.col("squares") - F.col("total") * F.col("total") / F.col("n")), "section-evidence")
    sites = (sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
             .withColumn("within", F.col("squares") - F.col("total") * F.col("total") / F.col("n")))
    whole = sites.agg((F.sum("total") / F.sum("n")).alias("mean"), F.sum("n").alias("n"), F.count("*").alias("sites")).first()
    overall = 0.5 if whole["mean"] is None else float(whole["mean"])
    site_prior = _strength(sites.withColumn("parent_n", F.lit(whole["n"])), F.lit(overall), 1)
    of_site = sites.select(F.col("site").alias("parent"), F.col("n").alias("parent_n"), (F.col("total") / F.col("n")).alias("parent_mean"))
    section_prior = _strength(sections.join(of_site, F.col("site").eqNullSafe(F.col("parent"))), F.col("parent_mean"), whole["sites"])
    priors = sections.select(F.col("site").alias("s"), F.col("section").alias("t"), "n", "total").join(
        sites.select("site", F.col("n").alias("site_n"), F.col("total").alias("site_total")), F.col("s").eqNullSafe(F.col("site"))).drop("site")
    joined = rows.join(priors, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("t")))
    site_quality = (F.col("site_total") - F.col("evidence") + site_prior * overall) / (F.col("site_n") - 1 + site_prior)
    joined = joined.withColumn("site_quality", site_quality)
    section_quality = (F.col("total") - F.col("evidence") + section_prior * F.col("site_quality")) / (F.col("n") - 1 + section_prior)
    odds = _logit(F.col("evidence")) + _logit(F.col("section_quality")) - _logit(F.lit(overall))
    return joined.withColumn("section_quality", section_quality).select(
        F.col("id").alias(doc_id), "evidence", "site_quality", "section_quality", (1 / (1 + F.exp(-odds))).alias("quality"))
