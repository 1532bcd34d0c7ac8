"""Removal of lines that many sites share, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Registers of a sketch, as a power of two: a relative error of 1.6 % from a few hundred sites on, none below.
SKETCH_BITS = 12


def _bare(line) -> F.Column:
    return F.trim(line, F.lit(" \t\x0b\x0c\r"))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """The lines of every text with its key: doc_id, or a hash of the text where there is none."""
    line = _bare(F.col("line"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key")
    return (
        docs.select(key, F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
        .select("key", "site", F.xxhash64(line).alias("line_hash"), F.char_length(line).alias("line_size"))
        .where("line_size > 0")
    )


def shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 5, margin: float = 0.1) -> DataFrame:
    """Lines found on at least ``min_sites`` distinct sites: line_hash, line_size, sites.

    Every line gets a HyperLogLog sketch of its sites; partial sketches merge in the
    aggregation, so a line on every page stays a few small rows per task. Only lines
    whose estimate lies within ``margin`` (one site at least) of the threshold are
    counted exactly.
    """
    lines = _lines(docs, site)
    near = max(1.0, margin * min_sites)
    spread = (
        lines.groupBy("line_hash", "line_size")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites - near)
    )
    clear = spread.where(F.col("sites") > min_sites + near)
    exact = (
        lines.join(spread.where(F.col("sites") <= min_sites + near), ["line_hash", "line_size"], "left_semi")
        .groupBy("line_hash", "line_size")
        .agg(F.count_distinct("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return clear.unionByName(exact)


def drop_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """``docs`` without its cross-site lines; adds n_lines and n_removed.

    Lines are compared without outer white space; blank lines stay. Null and empty texts
    stay as they are with no line removed; null sites count as no site. The text of a
    document that consists of shared lines alone becomes empty. Columns that the input
    already has under the new names are replaced.
    """
    shared = shared_lines(docs, site, min_sites).select("line_hash", "line_size")
    found = (
        _lines(docs, site)
        .join(shared, ["line_hash", "line_size"])
        .groupBy("key")
        .agg(F.collect_set("line_hash").alias("_shared"))
    )
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_shared", F.xxhash64(_bare(x))))
    return (
        docs.drop("n_lines", "n_removed")
        .join(found.withColumnRenamed("key", "_key"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")) == F.col("_key"), "left")
        .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
        .withColumn("_kept", F.when(F.col("_shared").isNotNull(), kept))
        .withColumn("n_removed", F.when(F.col("_kept").isNotNull(), F.col("n_lines") - F.size("_kept")).otherwise(0))
        .withColumn("text", F.coalesce(F.array_join("_kept", "\n"), "text"))
        .drop("_kept", "_shared", "_key")
    )
