"""Checkout admission against a plain serial model, plus stock and id laws."""

import json

import pandas as pd
from pyspark.sql import functions as F

from shopframe.operators import checkout as op
from shopframe.sources.tables import ShopTables


def serial_admission(reqs: pd.DataFrame, addresses: pd.DataFrame, variants: pd.DataFrame, products: set) -> dict:
    owned = set(zip(addresses.id, addresses.user_id))
    stock = {r.id: r.stock_quantity for r in variants.itertuples() if r.product_id in products}
    out = {}
    for r in reqs.sort_values(["ts", "request_id"]).itertuples():
        body = json.loads(r.body)
        if (body["addressId"], r.user_id) not in owned:
            out[r.request_id] = "address_not_found"
            continue
        want = {}
        for item in body["items"]:
            want[item["variantId"]] = want.get(item["variantId"], 0) + item["quantity"]
        reason = None
        for vid, q in want.items():
            if vid not in stock:
                reason = "variant_not_found"
                break
            if q > stock[vid]:
                reason = "out_of_stock"
                break
        if reason is None:
            for vid, q in want.items():
                stock[vid] -= q
        out[r.request_id] = reason
    return out


def test_admission_equals_serial_replay(spark, data_root):
    for folder in ("sf0.01", "odd"):
        t = ShopTables(spark, f"{data_root}/{folder}")
        reqs = op.checkout_requests(t.requests)
        lines = op.checkout_lines(reqs, t.variants, t.products)
        got = op.admit_checkouts(reqs, lines, t.addresses).toPandas()
        raw = t.requests.join(reqs.select("request_id"), "request_id", "left_semi").dropDuplicates(["request_id"])
        want = serial_admission(
            raw.toPandas(),
            t.addresses.select("id", "user_id").toPandas(),
            t.variants.select("id", "product_id", "stock_quantity").toPandas(),
            {r["id"] for r in t.products.select("id").collect()},
        )
        assert len(got) == len(want)
        for r in got.itertuples():
            reason = None if pd.isna(r.reject_reason) else r.reject_reason
            assert reason == want[r.request_id], (folder, r.request_id, reason, want[r.request_id])
            assert r.accepted == (reason is None)


def test_slices_of_time_share_their_stock(spark, sf001):
    t = ShopTables(spark, sf001)
    reqs = op.checkout_requests(t.requests)
    lines = op.checkout_lines(reqs, t.variants, t.products)
    whole = op.admit_checkouts(reqs, lines, t.addresses).toPandas().set_index("request_id").reject_reason
    cut = op.admit_checkouts(reqs, lines, t.addresses, slice_lines=40).toPandas().set_index("request_id")
    assert cut.reject_reason.fillna("").sort_index().equals(whole.fillna("").sort_index())
    assert 2 < cut.rounds.iloc[0]


def test_long_chains_of_waiting_requests_take_few_rounds(spark):
    # Request i wants the last piece of i and of i + 1, so every second one is refused because of the one before it.
    n = 60
    reqs = spark.range(n).selectExpr("id AS request_id", "timestamp_ntz'2026-01-01' AS ts", "1L AS address_id", "1L AS user_id")
    lines = reqs.selectExpr("request_id", "ts", "explode(array(0, 1)) AS first_pos").selectExpr(
        "*", "cast(request_id + first_pos AS string) AS pool", "1L AS qty", "1 AS stock"
    )
    got = op.admit_checkouts(reqs, lines, spark.sql("SELECT 1L AS id, 1L AS user_id")).toPandas()
    assert set(got.request_id[got.accepted]) == set(range(0, n, 2))
    assert set(got.rounds) == {1}


def test_placed_orders_respect_stock_and_ids(spark, sf001):
    t = ShopTables(spark, sf001)
    out = op.place_orders(t.requests, t.addresses, t.variants, t.products, t.lookups, t.carts, t.order_lines)
    stock = out["stock"]
    start = t.variants.select("id", F.col("stock_quantity").alias("s0"))
    j = stock.join(start, "id").where((F.col("s0") >= 0) & (F.col("stock_quantity") < 0))
    assert j.count() == 0
    receipts = out["receipts"]
    acc = receipts.where("accepted")
    assert acc.select("order_id").distinct().count() == acc.count()
    assert acc.agg(F.min("order_id")).first()[0] > t.order_lines.agg(F.max("order_id")).first()[0]
    lines = out["order_lines"]
    assert lines.select("id").distinct().count() == lines.count()
    assert lines.select("order_id").distinct().count() == acc.count()
    assert out["audit"].count() == acc.count()
    names = [r[0] for r in lines.select("product_name_snapshot").limit(50).collect()]
    assert all("(" not in n or n.endswith(")") for n in names)
