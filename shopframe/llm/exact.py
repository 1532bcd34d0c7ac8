"""Exact deduplication of texts in three combining steps, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.joins import written

WHITE_SPACE = r"[\x20\x09-\x0D]"


def squeezed(text) -> F.Column:
    """The text without spaces, tabs and line ends; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per distinct text: digest, keep_id and group_size.

    Texts are grouped by digest and by their whole content. Each input partition
    first combines its own copies, then every digest's copies meet in ``salts``
    parts, then the winners of the parts meet. A text that a third of all rows
    repeat reaches each later step as a few rows per task. The row with the most
    characters in the original text wins, ties go to the smallest doc_id.
    """
    content = squeezed(F.col("text"))
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
        content.alias("content"),
        F.struct((-F.char_length(F.coalesce("text", F.lit("")))).alias("shortness"), "doc_id").alias("row"),
    ).withColumn("digest", F.sha2("content", 256))
    parts = rows.groupBy("digest", "salt", "content").agg(F.min("row").alias("row"), F.count("*").alias("n"))
    return parts.groupBy("digest", "content").agg(
        F.min("row")["doc_id"].alias("keep_id"), F.sum("n").alias("group_size")
    ).drop("content")


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with text_sha256, keep_id, group_size and kept.

    Null, empty and blank texts are equal to each other. All input rows return;
    columns that the input already has under the new names are replaced. An empty
    table gives an empty result. ``doc_id`` must be unique and not null.
    """
    groups = exact_groups(docs).where("group_size > 1").withColumnRenamed("digest", "text_sha256")
    added = ("text_sha256", "keep_id", "group_size", "kept")
    marked = docs.drop(*added).withColumn("text_sha256", F.sha2(squeezed(F.col("text")), 256))
    return (
        marked.join(groups, "text_sha256", "left")
        .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
        .withColumn("kept", F.col("keep_id") == F.col("doc_id"))
    )


def drop_exact_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row of ``docs`` for each distinct text, with its columns as they were.

    The row with the most characters stays, ties go to the smallest doc_id. Rows whose short
    hash occurs once pass straight through; these hashes take eight bytes, so that Spark can
    send a moderate number of them to all tasks. The others are combined as in ``exact_groups``,
    by digest and whole content, so that a doc_id may be null or repeated: a row without one
    loses ties, and equal rows leave one.
    """
    content = squeezed(F.col("text"))
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
        content.alias("content"),
        F.struct((-F.char_length(F.coalesce("text", F.lit("")))).alias("shortness"), "doc_id").alias("row"),
    ).withColumn("digest", F.sha2("content", 256))
    parts = rows.groupBy("digest", "salt", "content").agg(F.min("row").alias("row"), F.count("*").alias("n"))
    return parts.groupBy("digest", "content").agg(
        F.min("row")["doc_id"].alias("keep_id"), F.sum("n").alias("group_size")
    ).drop("content")


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with text_sha256, keep_id, group_size and kept.

    Null, empty and blank texts are equal to each other. All input rows return;
    columns that the input already has under the new names are replaced. An empty
    table gives an empty result. ``doc_id`` must be unique and not null.
    """
    groups = exact_groups(docs).where("group_size > 1").withColumnRenamed("digest", "text_sha256")
    added = ("text_sha256", "keep_id", "group_size", "kept")
    marked = docs.drop(*added).withColumn("text_sha256", F.sha2(squeezed(F.col("text")), 256))
    return (
        marked.join(groups, "text_sha256", "left")
        .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
        .withColumn("kept", F.col("keep_id") == F.col("doc_id"))
    )


def drop_exact_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row of ``docs`` for each distinct text, with its columns as they were.

    The row with the most characters stays, ties go to the smallest doc_id. Rows whose short
    hash occurs once pass straight through; these hashes take eight bytes, so that Spark can send them to all tasks. The others are combined as in ``exact_groups``, by digest and
    whole content, so that a doc_id may be null or repeated: a row without one loses ties, and equal rows leave one.
    """
    content = squeezed(F.col("text"))
    rows = docs.select(F.xxhash64(content).alias("short"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    repeated = written(rows.groupBy("short").count().where("count > 1").select("short"), "repeated")
    text, doc_id = F.col("row.text"), F.col("row.doc_id")
    size = F.char_length(F.coalesce(text, F.lit("")))
    copies = rows.join(repeated, "short", "left_semi").select(
        "row", F.sha2(squeezed(text), 256).alias("digest"), squeezed(text).alias("content"), F.pmod(F.xxhash64(doc_id), F.lit(salts)).alias("salt"),
        F.struct((-size).alias("shortness"), doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id")).alias("place"),
    )
    best = [F.min_by("row", "place").alias("row"), F.min("place").alias("place")]
    kept = copies.groupBy("digest", "salt", "content").agg(*best).groupBy("digest", "content").agg(best[0])
    return rows.join(repeated, "short", "left_anti").select("row.*").unionByName(kept.select("row.*"))
