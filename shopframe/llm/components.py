"""Connected components of a graph given as links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.session import ensure_work_dir


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches) for every node of ``links`` (a, b).

    Each round points a node's larger neighbours, then its smaller ones, at the least
    node around it. The number of rounds grows with the logarithm of a component's
    width. Each round is checkpointed. Loops and repeated links do no harm.
    """
    ensure_work_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = (
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(small.select("a", F.col("m").alias("b")))
            .where("a != b").distinct().checkpoint()
        )
        if small.count() == edges.count() and small.join(edges, ["a", "b"], "left_anti").isEmpty():
            break
        edges = small
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
