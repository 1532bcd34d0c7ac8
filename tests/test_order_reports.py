"""Order reports against plain SQL over the same tables, plus laws on odd data."""

import re

import pytest
from pyspark.sql import functions as F

from shopframe.operators import orders
from shopframe.plans import order_reports as plan
from tests.oracle import assert_matches_sql

FLAT = [
    ("unify_orders", plan.UNIFY_ORDERS_SQL),
    ("orders_in_status", plan.ORDERS_IN_STATUS_SQL),
    ("order_totals", plan.ORDER_TOTALS_SQL),
    ("count_orders", plan.COUNT_ORDERS_SQL),
    ("latest_rejection", plan.LATEST_REJECTION_SQL),
    ("latest_parcel", plan.LATEST_PARCEL_SQL),
    ("order_slip", plan.ORDER_SLIP_SQL),
    ("cancelled_by", plan.CANCELLED_BY_SQL),
    ("log_status_mismatch", plan.LOG_STATUS_MISMATCH_SQL),
    ("expired_orders", plan.EXPIRED_ORDERS_SQL),
    ("order_timeline", plan.ORDER_TIMELINE_SQL),
    ("order_problem", plan.ORDER_PROBLEM_SQL),
    ("order_status_conflicts", plan.ORDER_STATUS_CONFLICTS_SQL),
    ("order_history", plan.ORDER_HISTORY_SQL),
    ("payment_review_queue", plan.PAYMENT_REVIEW_QUEUE_SQL),
    ("search_orders", plan.SEARCH_ORDERS_SQL),
    ("order_detail", plan.ORDER_DETAIL_SQL),
]


@pytest.mark.parametrize("name,sql", FLAT, ids=[n for n, _ in FLAT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(getattr(plan, name)(spark, root), sql, root)


def test_snapshot_written_partitioned(spark, sf001, tmp_path):
    out = str(tmp_path / "snap")
    df = plan.snapshot_order_lines(spark, sf001, out_dir=out)
    assert_matches_sql(df, plan.SNAPSHOT_ORDER_LINES_SQL, sf001)
    assert df.groupBy("order_id").agg(F.countDistinct("status").alias("n")).where("n > 1").count() == 0
    assert df.groupBy("status", "id").count().where("count > 1").count() == 0


def test_catalogue_texts_reach_lines_where_they_are(spark):
    lines = spark.createDataFrame(
        [(1, 1, 7, "PACKING"), (2, 1, 7, "PACKING"), (3, 1, 8, "PACKING"), (4, 2, None, "PENDING"), (5, 2, 99, "PENDING"), (6, 3, 9, "PENDING")],
        "id long, order_id long, product_variants_id long, status string",
    )
    variants = spark.createDataFrame([(7, 70), (8, 80), (9, 90), (9, 90)], "id long, product_id long")
    products = spark.createDataFrame([(70, "a", "A"), (80, None, "B"), (90, "c", None)], "id long, image_url string, description string")
    got = orders.with_live_by_order(orders.clean_order_lines(lines), lines, variants, products)
    want = orders.with_live(orders.clean_order_lines(lines), variants, products)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("report", ["order_detail", "admin_order_detail"])
def test_documents_shuffle_each_text_once(spark, sf001, report, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    getattr(plan, report)(session, sf001).explain("formatted")
    shuffles = [node for node in capsys.readouterr().out.split("\n\n") if re.match(r"\(\d+\) Exchange", node.strip())]
    for text in ("address#", "product_name_snapshot#", "live_description#"):
        assert sum(text in node and "order_id#" in node for node in shuffles) == 1, text


def test_exported_documents_keep_nulls_and_are_compressed(spark, sf001, tmp_path):
    out = str(tmp_path / "documents")
    got = plan.export_order_documents(spark, sf001, out_dir=out)
    for form, report in (("customer", plan.order_detail), ("admin", plan.admin_order_detail)):
        want = report(spark, sf001)
        want = want.select("order_id", F.lit(form).alias("form"), F.to_json(F.struct(*want.columns), {"ignoreNullFields": "false"}).alias("document"))
        written = got.where(F.col("form") == form)
        assert written.count() == want.count() > 0
        assert written.exceptAll(want).isEmpty()
        assert all(p.name.endswith(".json.gz") for p in (tmp_path / "documents" / form).glob("part-*"))
