"""Mixing sources to target weights by balanced sampling.

Each source has a target in words. A document is taken ``target / size of its
source`` times on average: the whole part of that is certain, and the fraction
is an inclusion probability. The cube method settles the fractions. Three
documents at a time move along the one direction that leaves both the expected
number of documents and the expected number of words unchanged, until one of
them is in or out. Blocks of documents do this side by side and hand on the two
that each leaves open, so only a few documents of a source remain for the
landing, which picks the subset nearest to the target.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.llm.frames import numbered, stored

WEIGHTS = (5, 2, 1)
# No source is taken more often than this.
MOST_REPEATS = 3
BLOCK = 8192
# Documents left for the landing: all subsets of them are compared.
LANDING = 10


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)`` rows, one per source.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes. A target stops at ``most`` times its source's size,
    and the excess is shared again by weight until none is above.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source")))
    rows = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (place - 1) % len(weights) + 1))
    # In this order, the sources that stop at their limit come first.
    before = everything.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = (rows.withColumn("limit", F.col("source_size") * float(most))
            .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("weights_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("full", F.col("limit") * F.col("weights_left") <= F.col("weight") * F.col("left")))
    free = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    shares = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return rows.select("source", "source_size", "documents", F.when(F.col("full"), F.col("limit"))
                       .otherwise(F.col("weight") * free / shares).alias("target"))


def _fly(chance: np.ndarray, size: np.ndarray, draw: np.ndarray, leave: int) -> list[int]:
    """Settle chances to 0 or 1 in place until ``leave`` are open; return those."""
    p, open_ = chance.tolist(), []
    sizes, draws = size.tolist(), draw.tolist()
    for i in range(len(p)):
        open_.append(i)
        if len(open_) <= leave:
            continue
        three = open_[-3:]
        a, b, c = (sizes[j] for j in three)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min(((1 - p[j]) / u if u > 0 else -p[j] / u) for j, u in zip(three, way) if u)
        down = min((p[j] / u if u > 0 else (p[j] - 1) / u) for j, u in zip(three, way) if u)
        step = up if draws[i] * (up + down) < down else -down
        for j, u in zip(three, way):
            p[j] += step * u
            if min(p[j], 1 - p[j]) < 1e-9:
                p[j] = float(round(p[j]))
                open_.remove(j)
    chance[:] = p
    return open_


def _land(chance: np.ndarray, size: np.ndarray, open_: list[int]) -> None:
    """Take the subset of the open documents whose words, then number, come nearest to what is expected."""
    p, s = chance[open_], size[open_]
    subsets = np.array(list(itertools.product((0.0, 1.0), repeat=len(open_)))).reshape(-1, len(open_))
    off = np.abs((subsets - p) @ s)
    chance[open_] = subsets[np.lexsort((np.abs((subsets - p).sum(1)), off))[0]]


def _settle(last: bool):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "key"])
        chance, size = rows.chance.to_numpy(copy=True), rows["size"].to_numpy()
        open_ = _fly(chance, size, rows.draw.to_numpy(), LANDING if last else 2)
        if last and open_:
            _land(chance, size, open_)
        return rows.assign(chance=chance)

    return settle


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", seed: int = 17) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)``: how often the mix takes each row.

    Targets are those of ``source_targets``. Each source's words come within a
    part of a document of its target. The same rows and seed give the same plan.
    A null text has no words; a source without words is taken zero times. A null
    source is a source of its own. Other columns are ignored.
    """
    plan = _plan(docs, weights, doc_id, text, source, seed, F.lit(0))
    return plan.select(F.col("id").cast(docs.schema[doc_id].dataType).alias(doc_id), "size", "source_size", "target", "copies")


def _plan(docs: DataFrame, weights: tuple[float, ...], doc_id: str, text: str, source: str, seed: int, row: Column) -> DataFrame:
    """The plan of ``mixing_plan`` with ``row`` carried along; ids are strings."""
    name = F.col(doc_id).cast("string")
    # Rows without an id are drawn by their text.
    key = F.coalesce(name, F.xxhash64(text).cast("string"))
    sized = stored(docs.select(name.alias("id"), key.alias("key"), row.cast("long").alias("row"), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size")), "document-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), weights)
    targets = stored(targets.withColumnRenamed("source", "of"), "source-targets")
    often = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").select(
        "id", "key", "row", "source", "size", "source_size", "target", "documents", F.floor(often).alias("certain"),
        (often - F.floor(often)).alias("chance"),
        (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / float(2**53)).alias("draw"))
    most = targets.agg(F.max("documents")).first()[0] or 0
    settled, blocks, width = [], math.ceil(most / BLOCK), 1
    while True:
        # Each block of the round before left two documents at most.
        width *= BLOCK if width == 1 else BLOCK // 2
        block = F.pmod(F.xxhash64("key", F.lit(seed + width)), F.ceil(F.col("documents") / width))
        flown = stored(rows.withColumn("block", block).groupBy("source", "block").applyInPandas(
            _settle(blocks <= 1), rows.withColumn("block", block).schema).drop("block"), "settled-documents")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        if blocks <= 1:
            settled.append(flown)
            break
        settled.append(flown.where(~is_open))
        rows, blocks = flown.where(is_open), math.ceil(blocks * 2 / BLOCK)
    plan = settled[0]
    for more in settled[1:]:
        plan = plan.unionByName(more)
    return plan.select("id", "row", "size", "source_size", "target",
                       (F.col("certain") + F.col("chance")).cast("long").alias("copies"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, doc_id: str = "doc_id", text: str = "text",
          source: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as planned, all columns kept."""
    rows = numbered(docs)
    plan = _plan(rows, weights, doc_id, text, source, seed, F.col("_row")).where("copies > 0").select(
        F.col("row").alias("_row"), F.col("copies").alias("_copies"))
    return (rows.join(plan, "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).drop("_row", "_copies", "_copy"))
