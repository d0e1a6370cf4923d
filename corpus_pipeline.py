"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, base)``: the documents that the stage before it
kept, and the folder of landed tables. All but the last return documents with
their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.llm import jobs, mixing, near_duplicates, quality, toxicity
from tickhouse.llm.frames import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that are likely toxic. Learns from all labels."""
    machine = toxicity.fit_toxicity(read(spark, base, "documents"), read(spark, base, "labels"), F.lit(True))
    return toxicity.toxicity_scores(docs, machine, score="_score").where(F.col("_score") < toxicity.THRESHOLD).drop("_score")


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that are more likely bad than good."""
    weights = quality.fit_style(read(spark, base, "documents"), read(spark, base, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("_document"), "text", "source", "lang")
    judged = quality.quality_posteriors(rows, weights, doc_id="_document")
    return judged.where(F.col("quality") >= quality.THRESHOLD).select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take documents so that the sources' words meet their target weights, some more than once."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The piece ids of each document."""
    return jobs.encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``, each stored before the next reads it."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
