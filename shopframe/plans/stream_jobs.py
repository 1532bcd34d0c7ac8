"""Ready-to-run streaming jobs over the request log and the audit log.

Each job streams the table's files with ``availableNow`` (process what is
there, then stop), checkpoints under a fresh folder, and returns the final
result read back from its sink. Re-running with the same checkpoint resumes
without repeating or losing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.ranking import assign_ids, max_id
from shopframe.operators.lifecycle import auto_cancel_rows
from shopframe.operators.orders import order_status
from shopframe.session import fresh_dir
from shopframe.sources.tables import ShopTables, table_path
from shopframe.streaming import notifications, order_state


def _starts(spark: SparkSession, root: str, out: str, with_seeds: bool) -> tuple[str, DataFrame]:
    """Write the starting state of every order (and the seeds); return the seed folder and the table.

    A restart in the same folder goes on from the state written first.
    """
    status = order_status(ShopTables(spark, root).order_lines)
    order_state.start_info(status).write.mode("ignore").parquet(f"{out}/starts")
    seeds = order_state.seed_rows(status)
    if not with_seeds:
        seeds = seeds.where(F.lit(False))
    seeds.write.mode("ignore").parquet(f"{out}/seeds")
    return f"{out}/seeds", spark.read.parquet(f"{out}/starts")


def stream_order_state(
    spark: SparkSession, root: str, out_dir: str | None = None, delay: str = "48 hours", **options
) -> DataFrame:
    """Current status per commanded order after streaming the whole request log.

    ``order_state.late_commands`` counts what came too late, from the folder ``views``.
    """
    out = out_dir or fresh_dir(spark, "order_state")
    seeds, starts = _starts(spark, root, out, with_seeds=False)
    order_state.run_order_state(
        spark, table_path(root, "api_requests"), seeds, starts, out, f"{out}/checkpoint", delay=delay, **options
    )
    views = order_state.latest_views(spark, f"{out}/views")
    return views.where(F.col("status").isNotNull()).select(
        "order_id", "status", order_state.micros_to_ts("last_us").alias("last_ts")
    )


def stream_expire_unpaid(
    spark: SparkSession, root: str, out_dir: str | None = None, delay: str = "48 hours", hours: int = 24
) -> DataFrame:
    """Auto-cancellations emitted when orders are still PENDING at their deadline.

    Their problem records and audit rows are written beside them, with ids above those
    stored when the stream first started. An epoch's ids follow from the number of orders
    that expired in earlier ones, so a repeated epoch gives the same ids.
    """
    out = out_dir or fresh_dir(spark, "expire_stream")
    t = ShopTables(spark, root)
    last = spark.createDataFrame(
        [(max_id(t.order_records), max_id(t.order_logs))], "problem_appends long, order_log_appends long"
    )
    last.write.mode("ignore").parquet(f"{out}/last_ids")
    last_ids = spark.read.parquet(f"{out}/last_ids").first()

    def cancellations(views: DataFrame, epoch: int) -> dict[str, DataFrame]:
        earlier = spark.read.parquet(f"{out}/views").where((F.col("epoch") < epoch) & F.col("expired_us").isNotNull()).count()
        expired = views.where(F.col("expired_us").isNotNull())
        problems, audit = auto_cancel_rows(expired, order_state.micros_to_ts("expired_us"))
        return {
            name: assign_ids(rows, [F.col("order_id")], last_ids[name] + earlier)
            for name, rows in (("problem_appends", problems), ("order_log_appends", audit))
        }

    seeds, starts = _starts(spark, root, out, with_seeds=True)
    order_state.run_order_state(
        spark, table_path(root, "api_requests"), seeds, starts, out, f"{out}/checkpoint",
        derive=cancellations, delay=delay, expire=True, hours=hours,
    )
    return spark.read.parquet(f"{out}/views").where(F.col("expired_us").isNotNull()).select(
        "order_id", F.col("owner").alias("user_id"), order_state.micros_to_ts("expired_us").alias("expired_at")
    )


def admin_notifications(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Admin notifications for new orders and payments from the streamed audit log."""
    out = out_dir or fresh_dir(spark, "notifications")
    notifications.run_notifications(spark, table_path(root, "order_logs"), f"{out}/sink", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/sink").select("log_id", "order_id", "event", "message", "created_at")


def stream_mail_window_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per client and 60-second window, the number of mail requests, emitted as windows close."""
    out = out_dir or fresh_dir(spark, "mail_windows")
    notifications.run_mail_window_counts(spark, table_path(root, "api_requests"), f"{out}/sink", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/sink")


# ---------------------------------------------------------------- SQL statements of the same results

# Notifications the audit-log stream produces once it has read the whole table.
ADMIN_NOTIFICATIONS_SQL = """
SELECT DISTINCT id AS log_id, order_id,
       CASE action_type WHEN 'ORDER_CREATED' THEN 'NEW_ORDER' ELSE 'NEW_SLIP' END AS event,
       'New Order #' || CAST(order_id AS VARCHAR) || '.' AS message, created_at
FROM order_logs WHERE action_type IN ('ORDER_CREATED', 'ORDER_PAID')
"""
