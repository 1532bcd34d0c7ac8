"""Ready-to-run corpus jobs over a folder of tables; each takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm import (
    bpe,
    codes,
    exact,
    language_model,
    lines,
    merkle,
    mixture,
    pages,
    passages,
    quality,
    similar,
    vectors,
)

#: Documents scoring lower are rejected.
MIN_QUALITY = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(folds: int) -> F.Column:
    """A document's fold, from the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model fitted on four folds out of five."""
    docs = _table(spark, root, "documents")
    model = quality.train(docs, _table(spark, root, "labels").where(fold(5) != 0))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= MIN_QUALITY, 1).otherwise(0).alias("predicted"),
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, tokenizer_file()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copy group of every document and the copy that stays."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return exact.mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that five or more sources share."""
    docs = _table(spark, root, "documents")
    return lines.drop_shared_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Documents mixed so that small sources weigh more and the dominant one less."""
    return mixture.mix_sources(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = vectors.quantized(_table(spark, root, "embeddings"))
    return vectors.nearest(rows, rows.where("vec_id % 20 = 0"))


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 50 or more words that an earlier document holds."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, by shared runs of four words."""
    return similar.similar_sets(_table(spark, root, "documents"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document by models that learn from six folds out of seven."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = language_model.fit(docs.where(fold(7) != 2))
    return language_model.score_texts(docs, model).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as a four-byte code, with its error and that of its label."""
    return codes.compress(_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(_table(spark, root, "pages"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's Merkle proof, checked on texts of which every second one, by the CRC-32 of its doc_id, lost its line feeds."""
    tampered = F.when(fold(2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return merkle.prove_documents(_table(spark, root, "documents"), tampered)
