"""Typed snapshots of the shop tables with repeated rows removed and bad rows quarantined."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.sources.tables import ENUMS, FILLED, SHOP_TABLES, check_columns, read_table


def invalid_row(name: str) -> Column:
    """True when a promised-filled column is null or an enumerated value is unknown."""
    cond = F.lit(False)
    for c in FILLED.get(name, []):
        cond = cond | F.col(c).isNull()
    for c, allowed in ENUMS.get(name, {}).items():
        cond = cond | ~F.coalesce(F.col(c).isin(allowed), F.lit(False))
    return cond


def snapshot_table(spark: SparkSession, root: str, name: str, out_dir: str) -> dict:
    """Write one table's distinct valid rows and quarantine its distinct invalid rows.

    The snapshot goes to ``{out_dir}/snapshot/{name}``; invalid rows go to
    ``{out_dir}/quarantine/table_name={name}`` as ``row_json``, so the whole
    quarantine reads back as one table with a ``table_name`` column.
    Returns the row counts of the table.
    """
    check_columns(spark, root, name)
    raw = read_table(spark, root, name)
    rows_read = raw.count()
    distinct = raw.distinct().withColumn("_invalid", invalid_row(name)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        distinct.where(~F.col("_invalid")).drop("_invalid").write.mode("errorifexists").parquet(
            f"{out_dir}/snapshot/{name}"
        )
        bad = distinct.where(F.col("_invalid")).drop("_invalid")
        bad.select(F.to_json(F.struct(*bad.columns)).alias("row_json")).write.mode("errorifexists").parquet(
            f"{out_dir}/quarantine/table_name={name}"
        )
        counts = distinct.groupBy().agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.col("_invalid").cast("long")).alias("invalid_rows"),
        ).first()
    finally:
        distinct.unpersist()
    n_distinct = int(counts["distinct_rows"] or 0)
    n_invalid = int(counts["invalid_rows"] or 0)
    return {
        "table_name": name,
        "rows_read": rows_read,
        "repeated_rows": rows_read - n_distinct,
        "rows_quarantined": n_invalid,
        "rows_written": n_distinct - n_invalid,
    }


def load_shop_tables(
    spark: SparkSession, root: str, out_dir: str, tables: list[str] | None = None, parallel: int = 4
) -> DataFrame:
    """Snapshot every shop table; one report row per table.

    Tables are independent, so their jobs are submitted from a few driver
    threads at once and share the executors.
    """
    names = tables or SHOP_TABLES
    for name in names:
        check_columns(spark, root, name)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(lambda n: snapshot_table(spark, root, n, out_dir), names))
    return spark.createDataFrame(
        report,
        "table_name string, rows_read bigint, repeated_rows bigint, rows_quarantined bigint, rows_written bigint",
    )
