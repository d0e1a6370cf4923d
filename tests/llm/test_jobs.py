"""Every job and the whole pipeline over landed tables, over tables with odd rows and over empty ones."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tickhouse.llm import jobs
from tickhouse.llm.frames import read
from tickhouse.session import work_path

JOBS = [jobs.near_duplicate_documents, jobs.source_mix, jobs.document_toxicity, jobs.nearest_embeddings, jobs.document_quality,
        jobs.document_licences, jobs.document_pieces, jobs.document_token_files, jobs.near_duplicate_embeddings, corpus_pipeline.run]


def _base(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="module")
def empty(spark):
    base = work_path(spark, "empty")
    for table in ("documents", "labels", "embeddings"):
        read(spark, _base("sf0.001"), table).limit(0).write.parquet(f"{base}/{table}.parquet")
    return base


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_rows_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


@pytest.mark.parametrize("job", [j for j in JOBS if j not in (corpus_pipeline.run, jobs.nearest_embeddings)], ids=lambda j: j.__name__)
def test_every_row_has_a_result(spark, job):
    base = _base("odd")
    table, key = ("embeddings", "vec_id") if "embeddings" in job.__name__ else ("documents", "doc_id")
    assert sorted(r[0] for r in job(spark, base).select(key).collect()) == sorted(r[0] for r in read(spark, base, table).select(key).collect())


def test_documents_are_judged_by_their_own_text_whatever_their_ids(spark):
    base = _base("sf0.01")
    docs = read(spark, base, "documents")
    kept = corpus_pipeline.drop_low_quality(spark, docs, base)
    for same in (F.lit(7), F.lit(None)):
        renamed = docs.withColumn("doc_id", same.cast("long"))
        assert corpus_pipeline.drop_low_quality(spark, renamed, base).select("text").exceptAll(kept.select("text")).isEmpty()
        assert kept.select("text").exceptAll(corpus_pipeline.drop_low_quality(spark, renamed, base).select("text")).isEmpty()


def test_stages_keep_the_columns_and_their_decisions(spark):
    base = _base("sf0.01")
    docs = read(spark, base, "documents")
    toxic = {r.doc_id for r in read(spark, base, "labels").where("toxic = 1").collect()}
    kept = corpus_pipeline.drop_toxic(spark, docs, base)
    assert kept.schema == docs.schema and len({r.doc_id for r in kept.select("doc_id").collect()} & toxic) <= 0.1 * len(toxic)
    good = corpus_pipeline.drop_low_quality(spark, docs, base)
    assert good.schema == docs.schema and 0.75 * docs.count() < good.count() < docs.count()
    single = corpus_pipeline.drop_near_duplicates(spark, docs, base)
    assert single.schema == docs.schema and single.count() == jobs.near_duplicate_documents(spark, base).where(F.col("kept")).count()
    assert corpus_pipeline.mix_sources(spark, docs, base).columns == docs.columns
