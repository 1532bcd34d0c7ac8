"""Order command replay against a plain serial model of the state machine."""

import json

import pandas as pd
from pyspark.sql import functions as F

from shopframe.operators import lifecycle as op
from shopframe.plans import lifecycle_jobs as plan
from shopframe.sources.tables import ORDER_STATUSES, ShopTables

MOVES = {
    "pay": {"PENDING": "INSPECTING"},
    "approve": {"INSPECTING": "PACKING"},
    "reject": {"INSPECTING": "PENDING"},
    "ship": {"PACKING": "SHIPPING"},
    "receive": {"SHIPPING": "COMPLETE"},
    "admin_receive": {"SHIPPING": "COMPLETE"},
    "cancel": {"SHIPPING": "CANCEL"},
    "admin_cancel": {s: "CANCEL" for s in ["PENDING", "INSPECTING", "PACKING", "SHIPPING"]},
}


def serial_model(requests: pd.DataFrame, lines: pd.DataFrame, valid_ids: set) -> dict:
    rank = {s: i for i, s in enumerate(ORDER_STATUSES)}
    state, owner = {}, {}
    for r in lines.sort_values("id").itertuples():
        cur = state.get(r.order_id)
        if cur is None or rank.get(r.status, -1) > rank.get(cur, -1):
            state[r.order_id] = r.status
        owner.setdefault(r.order_id, r.user_id)
    out = {}
    reqs = requests.drop_duplicates("request_id").sort_values(["ts", "request_id"])
    for r in reqs.itertuples():
        if r.request_id not in valid_ids:
            continue
        oid = json.loads(r.body)["orderId"]
        if oid not in state:
            out[r.request_id] = ("not_found", None)
            continue
        if r.kind in ("pay", "receive", "cancel") and (pd.isna(r.user_id) or int(r.user_id) != owner[oid]):
            out[r.request_id] = ("not_owner", state[oid])
            continue
        before = state[oid]
        after = MOVES[r.kind].get(before)
        if after is None:
            out[r.request_id] = ("wrong_status", before)
        else:
            state[oid] = after
            out[r.request_id] = ("accepted", before)
    return out


def test_replay_matches_serial_model(spark, data_root):
    for folder in ("sf0.01", "odd"):
        t = ShopTables(spark, f"{data_root}/{folder}")
        got = op.apply_order_commands(t.requests, t.order_lines).toPandas()
        valid = set(got.request_id)
        lines = t.order_lines.select("id", "order_id", "user_id", "status").toPandas()
        reqs = t.requests.where(F.col("kind").isin(list(MOVES))).toPandas()
        want = serial_model(reqs, lines, valid)
        assert len(want) == len(got)
        for r in got.itertuples():
            assert (r.outcome, r.status_before) == want[r.request_id], r


def test_replay_counts_add_up(spark, sf001):
    t = ShopTables(spark, sf001)
    rep = op.replay_orders(t.requests, t.order_lines)
    outcomes = op.apply_order_commands(t.requests, t.order_lines).where("outcome != 'not_found'")
    per_order = outcomes.groupBy("order_id").count()
    j = rep.join(per_order, "order_id")
    assert j.where(F.col("accepted") + F.col("refused") != F.col("count")).count() == 0
    assert rep.count() == per_order.count()


def test_expiry_is_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "exp")
    expired = plan.expire_unpaid_orders(spark, sf001, out_dir=out)
    assert expired.count() > 0
    again, _, _, _ = op.auto_cancel(spark.read.parquet(f"{out}/order_lines"))
    assert again.count() == 0


def test_apply_commands_writes_consistent_snapshot(spark, sf001, tmp_path):
    out = str(tmp_path / "cmds")
    report = plan.apply_order_commands(spark, sf001, out_dir=out)
    lines = spark.read.parquet(f"{out}/order_lines")
    assert lines.groupBy("order_id").agg(F.countDistinct("status").alias("n")).where("n > 1").count() == 0
    accepted = report.where("outcome = 'accepted'").count()
    logs = spark.read.parquet(f"{out}/order_log_appends")
    assert logs.count() == logs.select("id").distinct().count() == accepted
    records = spark.read.parquet(f"{out}/order_records")
    added = records.where("source_request_id IS NOT NULL")
    assert added.count() == added.where("id IS NOT NULL").select("id").distinct().count() > 0
    assert added.agg(F.min("id")).first()[0] > ShopTables(spark, sf001).order_records.agg(F.max("id")).first()[0]
    final = report.where("outcome = 'accepted'").groupBy("order_id").agg(F.count("*"))
    assert final.count() <= lines.select("order_id").distinct().count()
