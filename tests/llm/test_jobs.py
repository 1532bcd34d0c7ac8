"""The corpus jobs and the whole pipeline over a folder of tables."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopframe.llm import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_pipeline_keeps_one_copy_of_each_clean_text(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[: len(docs.columns)] == docs.columns and {"token_ids", "n_tokens"} <= set(out.columns)
    rows = {tuple(r) for r in out.select(docs.columns).collect()}
    assert rows <= {tuple(r) for r in docs.collect()}
    texts = ["".join(r[docs.columns.index("text")].split()) for r in rows]
    assert len(texts) == len(set(texts)) > docs.count() / 2
    assert out.where(F.length("token_ids") != 4 * F.col("n_tokens")).count() == 0


def test_every_stage_takes_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "", None, "s", 0), (5, "x", "en", None, 1), (5, "x", "en", None, 1)], docs.schema)
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs.unionByName(odd), docs.limit(0)):
            assert stage(spark, rows, folder).count() >= 0, name


@pytest.mark.parametrize(
    "job, table, key, fold",
    [
        (jobs.quality_scores, "documents", "doc_id", (5, 0)), (jobs.language_scores, "documents", "doc_id", (7, 2)),
        (jobs.token_digests, "documents", "doc_id", None), (jobs.passage_removal, "documents", "doc_id", None),
        (jobs.similar_documents, "documents", "doc_id", None), (jobs.exact_copies, "documents", "doc_id", None),
        (jobs.document_proofs, "documents", "doc_id", None), (jobs.page_texts, "pages", "page_id", None),
        (jobs.vector_codes, "embeddings", "vec_id", None),
    ],
)
def test_jobs_return_every_row(spark, folder, job, table, key, fold):
    ids = sorted(r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key).collect())
    got = job(spark, folder).collect()
    assert sorted(r[key] for r in got) == ids
    if fold:
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % fold[0] == fold[1]) for r in got)
    if job is jobs.document_proofs:
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        changed = {i for i, text in texts.items() if "\n" in text and zlib.crc32(str(i).encode()) % 2 == 0}
        assert {r.doc_id for r in got if not r.verified} == changed
