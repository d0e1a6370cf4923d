"""Jobs over the landed tables: each takes a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.llm import hidden_markov, licences, mixing, near_duplicates, pieces, quality, token_files, toxicity, vector_duplicates, vector_search
from tickhouse.llm.frames import read
from tickhouse.session import work_path


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """A third of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document with its near-duplicate group, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mixing.mixing_plan(read(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Each document's chance to be toxic, learned from two thirds of the labels."""
    docs = read(spark, base, "documents")
    machine = toxicity.fit_toxicity(docs, read(spark, base, "labels"), ~_held_out())
    return toxicity.toxicity_scores(docs, machine).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    rows = read(spark, base, "embeddings")
    return vector_search.nearest_vectors(rows, rows.where("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Each document's chance to be good, from its text and from its source and language."""
    docs = read(spark, base, "documents")
    weights = quality.fit_style(docs, read(spark, base, "labels"))
    return quality.quality_posteriors(docs, weights).withColumn("kept", F.col("quality") >= quality.THRESHOLD)


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Each document's licence; documents lie in a directory for their source and language."""
    docs = read(spark, base, "documents").withColumn("directory", F.concat_ws("/", "source", "lang"))
    return licences.scan_licences(docs, "doc_id")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """The piece ids of each document, and whether decoding them gives its text back."""
    return encoded_documents(read(spark, base, "documents"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, piece_ids, n_pieces, restored)`` of each document."""
    encoded = pieces.encode_and_restore(docs.select("doc_id", "text"), _tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents to token files and read each document's place and checksum back."""
    folder = work_path(spark, "token-files")
    token_files.write_token_files(read(spark, base, "documents"), folder, _tokenizer("byte_bpe_50k.json"), width=2)
    return token_files.token_checksums(spark, folder, width=2)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding with its number of near duplicates and its group."""
    return vector_duplicates.near_duplicate_vectors(read(spark, base, "embeddings"))


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document's text is, for a model that learns from six sevenths of all documents."""
    learns = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return hidden_markov.language_scores(read(spark, base, "documents"), learns).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
