"""A Merkle tree over documents, with a proof for every one of them.

Every document is a leaf. The leaves of a source, by doc_id, are hashed in runs of three,
and these hashes again, until one is left: the source's root. The sources' roots form the
dataset's tree in the same way. The tree is stored by content: a record leads from a node's
digest to the digests below it, six levels at a time. Requests for proofs start at the root and
follow the digits of their leaf's rank from record to record, gathering the children
that they pass by. Requests for neighbouring leaves travel together until their ways part.
The gathered children, read from the leaf upwards, are the proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.ranking import assign_ids
from shopframe.llm.joins import group_key, join_groups
from shopframe.session import fresh_dir

#: Children of a node, levels of a record, and the most nodes on a record's lowest level.
RUN, LEVELS = 3, 6
WIDTH = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(text: Column) -> Column:
    """SHA-256 (hex) of a document's fields with ``text`` in place of its own: each its size in bytes, ``:`` and its value, or ``-``."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*sized), 256)


def _height(leaves: Column) -> Column:
    """Levels above the leaves of a tree: the least h with 3**h >= leaves."""
    return sum(((leaves > RUN**h).cast("int") for h in range(39)), F.lit(0))


def _levels(digests: Column, steps: Column) -> Column:
    """The given nodes and ``steps`` levels above them, lowest first."""
    above = lambda nodes: F.transform(
        F.sequence(F.lit(1), F.size(nodes), F.lit(RUN)), lambda i: F.sha2(F.array_join(F.slice(nodes, i, RUN), ""), 256)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), steps), F.array(digests), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1))))
    )


def _passed_by(levels: Column, slot: Column) -> Column:
    """Per level, from the lowest, the digests left and right of the way to the node ``slot`` (from 0) of the lowest level."""

    def beside(nodes: Column, level: Column) -> Column:
        at = F.floor(slot / F.pow(F.lit(RUN), level)).cast("int")
        digit = at % RUN
        return F.struct(
            F.array_join(F.slice(nodes, at - digit + 1, digit), "").alias("left"),
            F.array_join(F.slice(nodes, at + 2, RUN - 1 - digit), "").alias("right"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def store_trees(nodes: DataFrame, folder: str) -> DataFrame:
    """Write the records of many trees into ``folder``; returns tree, height and digest of their roots.

    ``nodes`` has tree, height, rank (from 0) and digest of every leaf. A record holds a digest and
    ``levels``, the nodes below it and itself, lowest first. Trees of one leaf need no record.
    """
    spark, roots, height = nodes.sparkSession, [], nodes.agg(F.max("height")).first()[0] or 0
    for number in range(max(1, -(-height // LEVELS))):
        roots.append(nodes.where("height = 0").select("tree", "digest"))
        block = F.floor(F.col("rank") / WIDTH).alias("rank")
        path = f"{folder}/{number}"
        (
            nodes.where("height > 0").groupBy("tree", "height", block)
            .agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("lowest"))
            .withColumn("levels", _levels(F.col("lowest"), F.least("height", F.lit(LEVELS))))
            .select("tree", "height", "rank", F.element_at("levels", -1)[0].alias("digest"), "levels")
            .write.parquet(path)
        )
        nodes = spark.read.parquet(path).select("tree", F.greatest(F.col("height") - LEVELS, F.lit(0)).alias("height"), "rank", "digest")
    for part in roots:
        nodes = nodes.select("tree", "digest").unionByName(part)
    return nodes.select("tree", "digest")


def _records(nodes: DataFrame, folder: str, number: int) -> DataFrame:
    return nodes.sparkSession.read.parquet(f"{folder}/{number}").select("digest", "levels").dropDuplicates(["digest"])


def answer_requests(roots: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """``requests`` (tree, rank and other columns) with ``top``, their tree's root, and ``path``.

    A path holds what the way from the root passes by, from the leaf upwards. ``roots`` has tree, height,
    digest and path, the way from a higher tree's root to this one's.
    """
    most = roots.agg(F.max("height")).first()[0] or 0
    way = roots.select("tree", "height", "digest", "path", F.lit(0).cast("long").alias("rank"), F.col("digest").alias("top"))
    for number in range(-(-most // LEVELS) - 1, 0, -1):
        here = F.col("height") > number * LEVELS
        below = (
            way.where(here).join(_records(roots, folder, number), "digest")
            .select("tree", "rank", "path", "top", "levels", F.posexplode(F.col("levels")[0]).alias("slot", "digest"))
            .select(
                "tree", F.lit(number * LEVELS).alias("height"), "digest",
                F.concat(_passed_by(F.col("levels"), F.col("slot")), "path").alias("path"),
                (F.col("rank") * WIDTH + F.col("slot")).alias("rank"), "top",
            )
        )
        way = way.where(~here).unionByName(below)
    asked = requests.withColumn("block", F.floor(F.col("rank") / WIDTH)).groupBy("tree", "block").agg(
        F.collect_list(F.struct(*requests.columns)).alias("asked")
    )
    levels = F.coalesce("levels", F.array(F.array("digest")))
    slot = (F.col("request.rank") % WIDTH).cast("int")
    return (
        way.withColumnRenamed("rank", "block").join(_records(roots, folder, 0), "digest", "left").join(asked, ["tree", "block"])
        .select("path", "top", levels.alias("levels"), F.explode("asked").alias("request"))
        .select("request.*", "top", F.concat(_passed_by(F.col("levels"), slot), "path").alias("path"))
    )


def prove_documents(docs: DataFrame, presented: Column | None = None) -> DataFrame:
    """Every document's leaf, subroot (its source's root), root, proof_sha256, folded_root and verified.

    ``presented`` is the text that someone shows as the document's own, by default that text.
    folded_root comes from this text and the stored proof; ``verified`` tells whether it is
    the dataset's root. proof_sha256 digests the proof's nodes, from the leaf upwards, left to right. Null and
    repeated doc_ids are leaves like any others: null comes first, ties go by leaf. Null sources form
    one source, the first. A sole document is its own root. An empty table gives an empty result.
    """
    folder = fresh_dir(docs.sparkSession, "merkle")
    text = F.col("text")
    rows = docs.select(
        group_key("source").alias("tree"), "doc_id", leaf_digest(text).alias("leaf"),
        leaf_digest(text if presented is None else presented).alias("presented"),
    )
    placed = assign_ids(rows, [F.col("tree"), F.col("doc_id"), F.col("leaf")], 0, "place")
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), _height(F.count("*")).alias("height"))
    leaves = join_groups(placed, trees, "tree").withColumn("rank", F.col("place") - F.col("first"))
    roots = store_trees(leaves.select("tree", "height", "rank", F.col("leaf").alias("digest")), f"{folder}/sources")

    sources = assign_ids(roots.withColumnRenamed("tree", "source"), [F.col("source")], -1, "rank").withColumn("tree", F.lit("all"))
    height = _height(F.lit(sources.count()))
    top = store_trees(sources.select("tree", height.alias("height"), "rank", "digest"), f"{folder}/dataset")
    root = top.select("tree", height.alias("height"), "digest", F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    starts = answer_requests(root, sources, f"{folder}/dataset").select(F.col("source").alias("tree"), "digest", "path")

    found = answer_requests(
        starts.join(trees, "tree"), leaves.select("tree", "rank", "doc_id", "leaf", "presented"), f"{folder}/sources"
    )
    nodes = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("presented"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    dataset = top.first()
    return found.select(
        "doc_id", "leaf", F.col("top").alias("subroot"), F.lit(dataset and dataset["digest"]).cast("string").alias("root"),
        F.sha2(nodes, 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
