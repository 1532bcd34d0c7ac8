"""Streaming jobs against their batch twins and plain serial models."""

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from shopframe.operators import lifecycle
from shopframe.operators.orders import order_status
from shopframe.plans import stream_jobs as plan
from shopframe.sources.tables import SCHEMAS, ShopTables, table_path
from shopframe.streaming import notifications, order_state
from shopframe.streaming.order_state import _replay

DELAY_US = 48 * 3_600_000_000


def test_order_state_equals_batch_replay(spark, sf001, tmp_path):
    t = ShopTables(spark, sf001)
    streamed = plan.stream_order_state(spark, sf001, out_dir=str(tmp_path / "s"))
    batch = lifecycle.replay_orders(t.requests, t.order_lines)
    j = streamed.join(batch, "order_id", "full_outer")
    assert j.where(~F.col("status").eqNullSafe(F.col("final_status"))).count() == 0
    assert streamed.count() == batch.count()


def serial_expiry(spark, root):
    t = ShopTables(spark, root)
    status = order_status(t.order_lines).toPandas()
    cmds = lifecycle.order_commands(t.requests).select(
        "order_id", "request_id", "kind", "user_id",
        F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)").alias("ts_us"),
    ).toPandas()
    horizon = int(cmds.ts_us.max()) - DELAY_US
    out = {}
    by_order = {k: g.sort_values(["ts_us", "request_id"]) for k, g in cmds.groupby("order_id")}
    for r in status.itertuples():
        ordered_us = int(pd.Timestamp(r.ordered_at).value // 1000)
        st = dict(status=r.status, owner=int(r.user_id), deadline_us=ordered_us + 24 * 3_600_000_000,
                  expired_us=None, last_us=None)
        g = by_order.get(r.order_id)
        commands = [] if g is None else [
            dict(ts_us=int(c.ts_us), request_id=int(c.request_id), kind=c.kind,
                 user_id=None if pd.isna(c.user_id) else int(c.user_id))
            for c in g.itertuples()
        ]
        _replay(st, [c for c in commands if c["ts_us"] <= horizon], True, horizon)
        if st["expired_us"] is not None and st["expired_us"] <= horizon:
            out[r.order_id] = st["expired_us"]
    return out


def test_expiry_stream_matches_serial_model(spark, sf001, tmp_path):
    got = plan.stream_expire_unpaid(spark, sf001, out_dir=str(tmp_path / "e")).select(
        "order_id", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', expired_at)").alias("us")
    ).collect()
    want = serial_expiry(spark, sf001)
    assert {r["order_id"]: r["us"] for r in got} == want
    assert len(want) > 0


def test_expiry_stream_restarts_without_repeats(spark, sf001, tmp_path):
    shop, out = str(tmp_path / "shop"), str(tmp_path / "out")
    for name in ("order_lines", "order_records", "order_logs"):
        spark.read.parquet(table_path(sf001, name)).write.parquet(f"{shop}/{name}.parquet")
    log = spark.read.parquet(table_path(sf001, "api_requests"))
    cuts = log.selectExpr("percentile_approx(ts, array(0.3, 0.6)) AS c").first()["c"]
    parts = [F.col("ts") < cuts[0], (F.col("ts") >= cuts[0]) & (F.col("ts") < cuts[1]), F.col("ts") >= cuts[1]]
    for number, part in enumerate(parts):
        log.where(part).coalesce(1).write.mode("append").parquet(f"{shop}/api_requests.parquet")
        if number:  # the first run finds two files, the second one more
            got = plan.stream_expire_unpaid(spark, shop, out_dir=out)
    assert got.count() == got.select("order_id").distinct().count()
    assert {r["order_id"] for r in got.collect()} == set(serial_expiry(spark, sf001))
    t = ShopTables(spark, sf001)
    for table, stored in (("problem_appends", t.order_records), ("order_log_appends", t.order_logs)):
        first = stored.agg(F.max("id")).first()[0] + 1
        ids = [r["id"] for r in spark.read.parquet(f"{out}/{table}").select("id").collect()]
        assert sorted(ids) == list(range(first, first + got.count()))


def test_late_commands_are_counted_and_change_nothing(spark, tmp_path):
    """Made-up requests: the last files bring commands from before the watermark."""
    root = str(tmp_path / "shop")
    line = {f.name: None for f in SCHEMAS["order_lines"].fields}
    at = datetime(2026, 1, 1)
    lines = [{**line, "id": n, "order_id": n, "user_id": 7, "status": "PENDING", "ordered_at": at} for n in (1, 2, 3)]
    spark.createDataFrame(lines, SCHEMAS["order_lines"]).write.parquet(f"{root}/order_lines.parquet")
    slip = '"imageObj": {"imageUrl": "u", "filePath": "p"}, "shippingCarrier": "s", "parcelNumber": "n"'
    files = [  # (request_id, hours after the start, kind, order)
        [(1, 1, "pay", 1), (2, 2, "admin_cancel", 1), (3, 1, "pay", 2)],
        [(4, 2000, "pay", 3)],
        [(5, 2001, "approve", 3)],  # order 1 leaves the state here
        [(6, 3, "pay", 1), (7, 3, "approve", 2), (3, 1, "pay", 2), (4, 2000, "pay", 3)],
        [(8, 2002, "pay", 1), (9, 2100, "ship", 3)],
        [(4, 2000, "pay", 3)],  # a repeat that the state still knows isn't late, unlike that of request 3
    ]
    for rows in files:
        log = [
            (i, at + timedelta(hours=h), kind, "r", "c", 7, "USER a", f'{{"orderId": {order}, "reason": "x", {slip}}}')
            for i, h, kind, order in rows
        ]
        spark.createDataFrame(log, SCHEMAS["api_requests"]).coalesce(1).write.mode("append").parquet(f"{root}/api_requests.parquet")
        got = plan.stream_order_state(spark, root, out_dir=str(tmp_path / "out"), files_per_trigger=1)
    assert {r["order_id"]: r["status"] for r in got.collect()} == {1: "CANCEL", 2: "INSPECTING", 3: "SHIPPING"}
    late = order_state.late_commands(spark, str(tmp_path / "out" / "views"))
    assert {r["order_id"]: r["late"] for r in late.collect()} == {1: 1, 2: 2}


def test_notifications_resume_without_repeats(spark, sf001, tmp_path):
    out = str(tmp_path / "n")
    first = plan.admin_notifications(spark, sf001, out_dir=out).count()
    again = plan.admin_notifications(spark, sf001, out_dir=out)
    assert again.count() == first
    assert again.select("log_id").distinct().count() == first
    logs = ShopTables(spark, sf001).order_logs.dropDuplicates(["id"])
    assert notifications.notifications(logs).count() == first
    row = again.first()
    assert row["message"] == f"New Order #{row['order_id']}."
