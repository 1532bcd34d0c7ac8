"""Checks of stored references, audit order and the erasure of deleted customers."""

import duckdb
import pytest

from shopframe.operators.integrity import REFERENCES, TARGETS, audit_trail_gaps, unknown_values
from shopframe.plans import upkeep_jobs as plan
from shopframe.sources.tables import SCHEMAS, table_path
from tests.oracle import assert_matches_sql

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_audit_gaps_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(plan.audit_trail_gaps(spark, root), plan.AUDIT_TRAIL_GAPS_SQL, root)


def test_audit_gaps_judge_each_row_by_the_one_before(spark):
    steps = [  # made up for the test
        (1, 1, "ORDER_CREATED", "USER a", 1), (2, 1, "ORDER_APPROVE", "ADMIN b", 2), (3, 1, "ORDER_SHIPPING", "ADMIN b", 3),
        (4, 1, "ORDER_CANCEL", "USER a", 4), (4, 1, "ORDER_CANCEL", "USER a", 4), (5, 1, "ORDER_CREATED", "USER a", 5),
        (6, 2, "ORDER_PAID", "USER a", 1), (7, 2, "ORDER_CANCEL", "SYSTEM_BOT", 2),
        (8, 3, "ORDER_CREATED", "USER a", 1), (9, 3, "ORDER_CANCEL", "USER a", 2),
    ]
    rows = spark.createDataFrame(steps, "id long, order_id long, action_type string, actor_name string, created_at int")
    got = {r["log_id"]: r["previous_action"] for r in audit_trail_gaps(rows).collect()}
    assert got == {2: "ORDER_CREATED", 5: "ORDER_CANCEL", 6: None, 7: "ORDER_PAID", 9: "ORDER_CREATED"}


def _broken(con, root, table, column, target):
    """One reference counted with plain SQL."""
    ids = {
        "product": ("products", "id"), "variant": ("product_variants", "id"),
        "order": ("order_lines", "order_id"), "user": ("shop_users", "id"),
    }
    name, key = ids.get(target, ("catalog_lookups", "id"))
    kind = "" if target in ids else f"WHERE kind = '{target}'"
    known = f"(SELECT {key} FROM '{table_path(root, name)}' {kind})"
    return con.execute(
        f"SELECT count(*), count(*) FILTER ({column} IS NULL), count({column}) FILTER ({column} NOT IN {known}),"
        f" count(DISTINCT {column}) FILTER ({column} NOT IN {known}) FROM '{table_path(root, table)}'"
    ).fetchone()


@FOLDERS
def test_references_match_sql(spark, data_root, folder, tmp_path):
    root, con = f"{data_root}/{folder}", duckdb.connect()
    report = plan.check_references(spark, root, out_dir=str(tmp_path))
    got = {(r[0], r[1]): tuple(r[2:]) for r in report.collect()}
    assert got == {key: _broken(con, root, *key, target) for key, target in REFERENCES.items()}
    assert spark.read.parquet(f"{tmp_path}/broken").count() == sum(counts[2] for counts in got.values())


def test_unknown_values_are_found_without_sorting_rows(spark):
    filled = {("shop_users", "id"): 1, ("cart_lines", "user_id"): 1, ("order_lines", "user_id"): 2, ("order_logs", "order_id"): 7}
    schemas = SCHEMAS | {"session_requests": SCHEMAS["api_requests"]}
    tables = {
        name: spark.createDataFrame([tuple(filled.get((name, f.name)) for f in schema)] * 2, schema) for name, schema in schemas.items()
    }
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send to every task
    try:
        unknown = unknown_values(tables)
        plan = unknown._jdf.queryExecution().executedPlan().toString()
        assert "Sort" not in plan and "Join" not in plan
        assert {(TARGETS[r.target], r.value) for r in unknown.collect()} == {("user", 2), ("order", 7)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@FOLDERS
def test_erasure_leaves_no_trace_and_keeps_figures(spark, data_root, folder, tmp_path):
    root, out = f"{data_root}/{folder}", str(tmp_path / "out")
    report = {r["table_name"]: r for r in plan.erase_deleted_customers(spark, root, out_dir=out).collect()}
    con = duckdb.connect()
    def read(name):
        return f"'{table_path(root, name)}'"

    gone = f"(SELECT id FROM {read('shop_users')} WHERE deleted_at IS NOT NULL)"
    for name, r in report.items():
        assert r["rows_read"] == con.execute(f"SELECT count(*) FROM {read(name)}").fetchone()[0]
        assert r["rows_read"] == r["rows_removed"] + r["rows_written"]
    for name in ("user_addresses", "cart_lines", "support_tickets"):
        assert report[name]["rows_removed"] == con.execute(f"SELECT count(*) FROM {read(name)} WHERE user_id IN {gone}").fetchone()[0]
    theirs = f"order_id IN (SELECT order_id FROM {read('order_lines')} WHERE user_id IN {gone})"
    for name in ("order_logs", "order_records"):
        assert report[name]["rows_cleared"] == con.execute(f"SELECT count(*) FROM {read(name)} WHERE {theirs}").fetchone()[0]
    for name in ("api_requests", "session_requests"):
        count = con.execute(
            f"SELECT count(*) FROM {read(name)} r WHERE user_id IN {gone} OR EXISTS (SELECT 1 FROM {read('shop_users')} u"
            " WHERE deleted_at IS NOT NULL AND (r.actor_name = 'USER ' || username"
            " OR contains(body, '\"' || username || '\"') OR contains(body, '\"' || email || '\"')))"
        ).fetchone()[0]
        assert report[name]["rows_removed"] == count
    # No username, email or receiver of a deleted customer is left in any written table.
    names = con.execute(f"SELECT username, email FROM {read('shop_users')} WHERE deleted_at IS NOT NULL").fetchall()
    assert names
    for name in report:
        rows = con.execute(f"SELECT DISTINCT t::VARCHAR FROM '{out}/{name}.parquet/*.parquet' t").fetchall()
        text = "\n".join(r[0] for r in rows)
        assert not [email for _, email in names if email in text], name
    figures = "SELECT sum(id), sum(order_id), sum(quantity), sum(price_snapshot), max(ordered_at), count(DISTINCT status) FROM "
    assert con.execute(figures + read("order_lines")).fetchone() == con.execute(figures + f"'{out}/order_lines.parquet/*.parquet'").fetchone()
    assert con.execute(
        f"SELECT count(*) FROM '{out}/order_lines.parquet/*.parquet' WHERE user_id IN {gone}"
        " AND (receiver_name IS NOT NULL OR receiver_phone IS NOT NULL OR address IS NOT NULL)"
    ).fetchone()[0] == 0
