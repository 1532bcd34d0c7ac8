"""Ready-to-run jobs that check the stored tables and erase deleted customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import erasure, integrity
from shopframe.session import fresh_dir
from shopframe.sources.tables import ShopTables


def _tables(t: ShopTables, names: list[str]) -> dict[str, DataFrame]:
    return {name: t.session_requests if name == "session_requests" else t.table(name) for name in names}


def check_references(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every row whose reference points nowhere; return the counts per reference.

    The unknown values are written first: while they are few, the rows are compared where they are read.
    """
    names = ["catalog_lookups", "shop_users", *dict.fromkeys(table for table, _ in integrity.REFERENCES)]
    tables = _tables(ShopTables(spark, root), names)
    out = f"{out_dir or fresh_dir(spark, 'references')}/broken"
    unknown = fresh_dir(spark, "unknown_references")
    integrity.unknown_values(tables).write.parquet(unknown)
    integrity.broken_references(tables, spark.read.parquet(unknown)).write.parquet(out)
    return integrity.reference_report(tables, spark.read.parquet(out))


def audit_trail_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows that can't follow the row before them, so that a step is missing or wrong."""
    return integrity.audit_trail_gaps(ShopTables(spark, root).order_logs)


def erase_deleted_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write nine tables without the data of deleted customers, and the list of their files; return row counts.

    The rows are counted while they are written, so every table is read and joined once.
    """
    out = out_dir or fresh_dir(spark, "erasure")
    names = ["shop_users", "user_addresses", "cart_lines", "support_tickets", "api_requests", "session_requests",
             "order_lines", "order_logs", "order_records"]
    marked = erasure.mark_rows(_tables(ShopTables(spark, root), names))
    report = []
    for name in names:
        seen = Observation()
        counted = marked[name].observe(
            seen, F.count(F.lit(1)).alias("read"),
            *[F.count_if(F.col("fate").eqNullSafe(fate)).alias(fate) for fate in (erasure.REMOVED, erasure.CLEARED)],
        )
        erasure.erase(name, counted).write.parquet(f"{out}/{name}.parquet")
        n = seen.get
        report.append((name, n["read"], n["removed"], n["cleared"], spark.read.parquet(f"{out}/{name}.parquet").count()))
    erasure.erased_files(marked["order_records"]).write.parquet(f"{out}/files_to_remove")
    return spark.createDataFrame(
        report, "table_name string, rows_read long, rows_removed long, rows_cleared long, rows_written long"
    )


# ---------------------------------------------------------------- SQL statements of the same results

AUDIT_TRAIL_GAPS_SQL = """
WITH steps AS (
  SELECT id AS log_id, order_id, action_type, actor_name, created_at,
         lag(action_type) OVER (PARTITION BY order_id ORDER BY created_at, id) AS previous_action
  FROM (SELECT DISTINCT * FROM order_logs)
)
SELECT * FROM steps WHERE NOT coalesce(CASE
  WHEN action_type = 'ORDER_CREATED' THEN previous_action IS NULL
  WHEN action_type = 'ORDER_CANCEL' AND actor_name = 'SYSTEM_BOT' THEN previous_action IN ('ORDER_CREATED', 'ORDER_REJECTED')
  WHEN action_type = 'ORDER_CANCEL' AND actor_name LIKE 'USER %' THEN previous_action = 'ORDER_SHIPPING'
  WHEN action_type = 'ORDER_CANCEL' THEN previous_action NOT IN ('ORDER_CANCEL', 'ORDER_COMPLETE')
  ELSE (previous_action, action_type) IN (
    ('ORDER_CREATED', 'ORDER_PAID'), ('ORDER_REJECTED', 'ORDER_PAID'), ('ORDER_PAID', 'ORDER_REJECTED'),
    ('ORDER_PAID', 'ORDER_APPROVE'), ('ORDER_APPROVE', 'ORDER_SHIPPING'), ('ORDER_SHIPPING', 'ORDER_COMPLETE'))
END, false)
"""
