"""Ready-to-run order lifecycle jobs: command replay and the unpaid-order sweep.

Jobs that change state never overwrite their input: they write a new
snapshot of every table they change into a fresh folder (by default under
the session's ``spark.checkpoint.dir``) and return their report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.ranking import assign_ids, max_id
from shopframe.operators import lifecycle as op
from shopframe.session import fresh_dir
from shopframe.sources.tables import ShopTables


def apply_order_commands(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replay the log's order commands; write new lines, records and audit rows."""
    t = ShopTables(spark, root)
    out = out_dir or fresh_dir(spark, "order_commands")
    outcomes = op.command_outcomes(op.order_commands(t.requests), t.order_lines)
    outcomes.select(
        "request_id", "order_id", "kind", "ts", "user_id", "actor_name", "start_status", "owner_id",
        "status_before", "status_after", "outcome", F.to_json("j").alias("body_json"),
    ).write.mode("errorifexists").parquet(f"{out}/outcomes")
    decided = spark.read.parquet(f"{out}/outcomes").withColumn(
        "j", F.from_json("body_json", "struct<reason:string,shippingCarrier:string,parcelNumber:string,"
                         "problemDescription:string,imageObj:struct<imageUrl:string,filePath:string>,"
                         "attachments:array<struct<file_url:string,file_path:string,media_type:string>>>")
    )
    op.moved_lines(t.order_lines, decided).write.partitionBy("status").parquet(f"{out}/order_lines")
    records = op.command_side_records(decided, t.order_records)
    op.number_records(records, max_id(t.order_records)).write.parquet(f"{out}/order_records")
    audit = op.command_audit_rows(decided, t.order_lines)
    assign_ids(audit, [F.col("source_request_id")], max_id(t.order_logs)).write.parquet(f"{out}/order_log_appends")
    return spark.read.parquet(f"{out}/outcomes").select(
        "request_id", "order_id", "kind", "status_before", "status_after", "outcome"
    )


def replay_orders(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.replay_orders(t.requests, t.order_lines)


def expire_unpaid_orders(
    spark: SparkSession,
    root: str,
    as_of: str = "2026-07-01 00:00:00",
    hours: int = 24,
    out_dir: str | None = None,
) -> DataFrame:
    """Cancel unpaid orders past their deadline; write new lines, problems and audit rows."""
    t = ShopTables(spark, root)
    out = out_dir or fresh_dir(spark, "expire_unpaid")
    expired, lines, problems, audit = op.auto_cancel(t.order_lines, as_of, hours)
    expired.write.mode("errorifexists").parquet(f"{out}/expired")
    lines.write.partitionBy("status").parquet(f"{out}/order_lines")
    order = [F.col("order_id")]
    assign_ids(problems, order, max_id(t.order_records)).write.parquet(f"{out}/problem_appends")
    assign_ids(audit, order, max_id(t.order_logs)).write.parquet(f"{out}/order_log_appends")
    return spark.read.parquet(f"{out}/expired").select("order_id", "user_id", "ordered_at")


# ---------------------------------------------------------------- SQL statements of the same results

# Orders whose last status is PENDING and whose ordered_at is more than 24 hours before the sweep time.
EXPIRE_UNPAID_ORDERS_SQL = """
WITH st AS (
  SELECT order_id,
         max(CASE status WHEN 'PENDING' THEN 1 WHEN 'INSPECTING' THEN 2 WHEN 'PACKING' THEN 3
             WHEN 'SHIPPING' THEN 4 WHEN 'COMPLETE' THEN 5 WHEN 'CANCEL' THEN 6 ELSE 0 END) AS r,
         arg_min({'u': user_id, 't': ordered_at}, id) AS h
  FROM order_lines GROUP BY order_id)
SELECT order_id, h.u AS user_id, h.t AS ordered_at FROM st
WHERE r = 1 AND h.t < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 24 HOUR
"""
