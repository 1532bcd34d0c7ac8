"""Stateless and windowed streams: admin notifications and mail-rate windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.sources.tables import SCHEMAS
from shopframe.streaming.requests import file_stream

# Audit actions that notify the admins, and the event each one raises.
NOTIFY = {"ORDER_CREATED": "NEW_ORDER", "ORDER_PAID": "NEW_SLIP"}


def notifications(logs: DataFrame) -> DataFrame:
    """NEW_ORDER and NEW_SLIP events for creation and payment audit rows."""
    events = F.create_map(*[x for k, v in NOTIFY.items() for x in (F.lit(k), F.lit(v))])
    return logs.where(F.col("action_type").isin(list(NOTIFY))).select(
        F.col("id").alias("log_id"),
        "order_id",
        F.try_element_at(events, F.col("action_type")).alias("event"),
        F.concat(F.lit("New Order #"), F.col("order_id").cast("string"), F.lit(".")).alias("message"),
        "created_at",
    )


def run_notifications(
    spark: SparkSession, logs_path: str, sink_path: str, checkpoint_dir: str, delay: str = "48 hours"
) -> None:
    """Stream the audit log into an append-only notification sink (exactly once)."""
    logs = file_stream(spark, logs_path, SCHEMAS["order_logs"]).withColumn(
        "event_time", F.col("created_at").cast("timestamp")
    )
    # Repeated audit rows are exact copies, so they share the event time.
    deduped = logs.withWatermark("event_time", delay).dropDuplicates(["id", "event_time"])
    q = (
        notifications(deduped)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def mail_window_counts(requests: DataFrame, window: str = "60 seconds", delay: str = "48 hours") -> DataFrame:
    """Mail requests per client and epoch-aligned window, final once the watermark passes."""
    mail = requests.where(F.col("kind").isin("mail_resend", "mail_forgot")).withColumn(
        "event_time", F.col("ts").cast("timestamp")
    )
    deduped = mail.withWatermark("event_time", delay).dropDuplicates(["request_id", "event_time"])
    return deduped.groupBy(F.window("event_time", window).alias("w"), "client_key").agg(
        F.count(F.lit(1)).alias("requests")
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), "client_key", "requests",
    )


def run_mail_window_counts(spark: SparkSession, requests_path: str, sink_path: str, checkpoint_dir: str) -> None:
    reqs = file_stream(spark, requests_path, SCHEMAS["api_requests"])
    q = (
        mail_window_counts(reqs)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
