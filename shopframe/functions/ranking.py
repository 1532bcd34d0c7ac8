"""Ranking and paging without funnelling whole tables through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.session import ensure_work_dir


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position over a total order of the whole frame.

    ``order`` must be a total order (end it with a unique key). Rows are
    range-partitioned and sorted by it; each partition numbers its rows and
    adds the row count of all earlier partitions. Range bounds are drawn from a
    sample, so the numbered slices are written once: counts and rows then speak
    of the same slices, and whatever is derived from the result sees the same
    positions. Only the counts (one row per partition) are broadcast.
    """
    return _positions(df, order, name).withColumn(name, F.col(name).cast("int"))


def _positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    ensure_work_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33),
        )
        .checkpoint()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_local", "_offset")
    )


def take_page(
    df: DataFrame, order: list[Column], page: int, limit: int, name: str = "rank"
) -> DataFrame:
    """Rows on one page of a total order, with their rank over all rows.

    A top-(page x limit) keeps each partition's best rows and merges them, so
    memory grows with the page end, not with the data.
    """
    page = max(int(page), 1)
    limit = max(int(limit), 0)
    end = page * limit
    top = df.orderBy(*order).limit(end)
    ranked = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col(name) > (page - 1) * limit)


def assign_ids(df: DataFrame, order: list[Column], base: Column | int, name: str = "id") -> DataFrame:
    """Give rows new unique ids ``base + position`` in a total order.

    ``base`` is the current maximum id (a literal or a one-row scalar column
    expression); the numbering is distributed and written once, so that all tables
    derived from the result agree on the ids.
    """
    ranked = _positions(df, order, "_pos")
    base_col = F.lit(base) if isinstance(base, int) else base
    return ranked.withColumn(name, (base_col + F.col("_pos")).cast("long")).drop("_pos")


def max_id(df: DataFrame, column: str = "id") -> int:
    """Current maximum of an id column (0 for an empty table); a single scalar."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0
