"""Mix sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.session import ensure_work_dir

#: Up to so many sources the table of rates goes to every executor (about 1 kB a source); beyond it, rows are joined by source.
BROADCAST_SOURCES = 10_000
#: Digits of a hash that make its uniform number.
_STEPS = 1 << 52


def _uniform(*columns) -> F.Column:
    return (F.pmod(F.xxhash64(*columns), F.lit(_STEPS)) + F.lit(0.5)) / F.lit(float(_STEPS))


def repetition_rates(
    docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7, epochs: float = 1.0
) -> DataFrame:
    """Mean repetitions per source (null is a source): source, rate, cumulative.

    ``weights`` gives relative target shares by source; sources it does not name get
    none. Without it a source's share is its row count to the power ``temperature``,
    which raises small sources and lowers a dominant one. Where no source of ``docs`` has a
    weight, all rates are 0. The mixture has ``epochs``
    times the rows of ``docs`` on average. ``cumulative`` holds the Poisson
    distribution function at 0, 1, 2, ... up to where the tail is below 1e-15.
    """
    sizes = docs.groupBy("source").agg(F.count("*").cast("double").alias("n"))
    if weights is None:
        share = F.pow("n", F.lit(temperature))
    else:
        share = F.lit(0.0)
        for source, weight in weights.items():
            share = F.when(F.col("source") == source, float(weight)).otherwise(share)
    sizes = sizes.withColumn("share", share)
    total = sizes.agg(F.sum("n").alias("rows"), F.sum("share").alias("shares"))
    rate = F.when(F.col("shares") > 0, F.col("share") / F.nullif("shares", F.lit(0.0)) * F.col("rows") * F.lit(epochs) / F.col("n"))
    # Means above 64 are split off as whole repetitions, so that exp(-mean) stays a normal number.
    whole = F.greatest(F.floor(F.col("rate")) - 64, F.lit(0).cast("long"))
    steps = F.sequence(F.lit(1), F.ceil(F.col("mean") + 12 * F.sqrt("mean") + 20).cast("int"))
    first = F.exp(-F.col("mean"))
    terms = F.aggregate(
        steps,
        F.struct(first.alias("term"), F.array(first).alias("sums")),
        lambda acc, k: F.struct(
            (acc["term"] * F.col("mean") / k).alias("term"),
            F.concat(
                acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["term"] * F.col("mean") / k)
            ).alias("sums"),
        ),
    )
    return (
        sizes.join(F.broadcast(total))
        .withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        .withColumn("whole", whole)
        .withColumn("mean", F.col("rate") - F.col("whole"))
        .select("source", "rate", "whole", terms["sums"].alias("cumulative"))
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 0.7,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with every document repeated as its source's weight asks, in random order.

    A uniform number made from ``seed`` and doc_id is put through the inverse of the
    Poisson distribution whose mean is the source's repetition rate. A document can
    come out no, one or several times; ``copy`` numbers its repetitions from 1. The
    result is dealt over partitions and ordered within them by a hash, so equal
    documents and equal sources lie apart. The same seed gives the same mixture.
    Null sources form one source. Documents without a doc_id are drawn by all their columns.
    """
    rates = repetition_rates(docs, weights, temperature, epochs).select(
        F.col("source").alias("_source"), "whole", "cumulative"
    )
    ensure_work_dir(docs.sparkSession)
    rates = rates.checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    name = [F.col("row.doc_id"), F.when(F.col("row.doc_id").isNull(), F.xxhash64("row"))]
    drawn = F.col("whole") + F.size(F.filter("cumulative", lambda p: p < _uniform(F.lit(seed), *name)))
    place = F.xxhash64(F.lit(seed), F.lit("place"), *name, "copy")
    return (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "copy")).alias("row"))
        .join(rates, F.col("row.source").eqNullSafe(F.col("_source")))
        .select("row", drawn.cast("int").alias("n"))
        .where("n > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
        .repartition(place)
        .sortWithinPartitions(place)
        .select("row.*", "copy")
    )
