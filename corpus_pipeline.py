"""From raw documents to token ids: filter, deduplicate, mix and encode a text corpus.

``run`` applies the stages in order to the table ``documents``. Each stage's result is
written as Parquet in the session's shared folder and read again by the next one, so a
lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.llm import bpe, exact, mixture, quality, similar
from shopframe.llm.jobs import MIN_QUALITY, tokenizer_file
from shopframe.session import fresh_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model fitted on the folder's ``labels`` scores below the limit."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where(f"score >= {MIN_QUALITY}").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class linked by shared runs of five words (similarity 0.8 or more)."""
    return similar.drop_similar(docs, size=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return mixture.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text and their number."""
    return bpe.encode_and_decode(docs, tokenizer_file()).drop("decoded")


STAGES = [
    ("quality", reject_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
