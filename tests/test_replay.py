"""Whole-log replay against a serial model that keeps the shop's state and decides one request after another."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopframe.operators.lifecycle import CUSTOMER_COMMANDS, TRANSITIONS
from shopframe.operators.orders import order_status
from shopframe.plans import replay_jobs
from shopframe.sources.requests import accepted, dedupe_requests, validated_requests
from shopframe.sources.tables import ShopTables

PATCH_KEYS = {"recipientName", "phoneNumber", "addressDetail", "province", "district", "subDistrict", "zipCode", "isDefault"}


class Shop:
    """The state that requests read and change: stock, carts, addresses, orders and accounts."""

    def __init__(self, t):
        rows = lambda df: df.toPandas().astype(object).where(lambda x: x.notna(), None).itertuples()
        products = {r.id for r in rows(t.products)}
        self.products = products
        self.owner = {r.id: r.product_id for r in rows(t.variants)}
        self.stock = {r.id: r.stock_quantity for r in rows(t.variants)}
        self.carts = {(r.user_id, r.product_variant_id): [r.id, r.quantity] for r in rows(t.carts)}
        self.cart_ids = {r.id for r in rows(t.carts)}
        self.homes = {r.id: r.user_id for r in rows(t.addresses)}
        self.home_ids = set(self.homes)
        self.orders = {r.order_id: [r.user_id, r.status] for r in rows(order_status(t.order_lines))}
        self.order_ids = set(self.orders)
        self.users = {r.id: r._asdict() for r in rows(t.users)}
        self.names, self.tokens = {}, {}
        for uid in sorted(self.users, reverse=True):
            self.names[self.users[uid]["username"]] = uid
            if self.users[uid]["verification_token"] is not None:
                self.tokens[self.users[uid]["verification_token"]] = uid
        self.emails = {u["email"] for u in self.users.values()}

    def remove_lines(self, user, ids):
        for key in [k for k, line in self.carts.items() if k[0] == user and line[0] in ids]:
            del self.carts[key]

    def decide(self, r, b):
        return getattr(self, r.kind, lambda *_: None)(r, b)

    def cart_add(self, r, b):
        line = self.carts.get((r.user_id, b["variantId"]))
        need = b["quantity"] + (line[1] if line else 0)
        if r.user_id is None or need > self.stock.get(b["variantId"], 0):
            return False
        self.carts[r.user_id, b["variantId"]] = [line[0] if line else None if r.request_id in self.cart_ids else r.request_id, need]
        return True

    def cart_set(self, r, b):
        line = self.carts.get((r.user_id, b["variantId"]))
        if not line or line[0] is None or line[0] != b["cartId"] or b["quantity"] > self.stock.get(b["variantId"], 0):
            return False
        line[1] = b["quantity"]
        return True

    def cart_remove(self, r, b):
        self.remove_lines(r.user_id, set(b["cartIds"]))
        return r.user_id is not None and len(b["cartIds"]) > 0

    def checkout(self, r, b):
        want = {}
        for item in b["items"]:
            want[item["variantId"]] = want.get(item["variantId"], 0) + item["quantity"]
        fits = all(v in self.stock and self.owner[v] in self.products and n <= self.stock[v] for v, n in want.items())
        if r.user_id is None or self.homes.get(b["addressId"]) != r.user_id or not fits:
            return False
        for v, n in want.items():
            self.stock[v] -= n
        self.remove_lines(r.user_id, {c for c in b.get("cartItemIds") or [] if c is not None})
        if r.request_id not in self.order_ids:
            self.orders[r.request_id] = [r.user_id, "PENDING"]
        return True

    def command(self, r, b):
        order = self.orders.get(b["orderId"])
        after = order and TRANSITIONS.get((r.kind, order[1]))
        if not after or (r.kind in CUSTOMER_COMMANDS and order[0] != r.user_id):
            return False
        order[1] = after
        return True

    pay = approve = reject = ship = receive = admin_receive = cancel = admin_cancel = command

    def address_add(self, r, b):
        if r.user_id is not None and r.request_id not in self.home_ids:
            self.homes[r.request_id] = r.user_id
        return r.user_id is not None

    def address_patch(self, r, b):
        return self.homes.get(b.get("addressId"), -1) == r.user_id and bool(PATCH_KEYS & set(b))

    def address_default(self, r, b):
        return self.homes.get(b.get("addressId"), -1) == r.user_id

    def address_delete(self, r, b):
        found = self.address_default(r, b)
        if found:
            del self.homes[b["addressId"]]
        return found

    def product_update(self, r, b):
        listed = {v.get("variantId"): v for v in b.get("variants") or [] if v.get("variantId") is not None}
        if b.get("productId") not in self.products or any(self.owner.get(v) != b["productId"] for v in listed):
            return False
        for v in [v for v, p in self.owner.items() if p == b["productId"]]:
            self.stock[v] = (listed[v].get("stockQuantity") or 0) if v in listed else 0
        return True

    def product_delete(self, r, b):
        return self.product_update(r, {"productId": b.get("productId")})

    def signup(self, r, b):
        if b["username"] in self.names or b["email"] in self.emails:
            return False
        uid = ("new", r.request_id)
        self.users[uid] = {"is_verify": True, "is_active": True, "deleted_at": None}
        self.names[b["username"]] = uid
        self.emails.add(b["email"])
        return True

    def login(self, r, b):
        u = self.users.get(self.names.get(b.get("username")))
        return bool(u and b.get("passwordOk") is True and u["is_verify"] and u["is_active"] and u["deleted_at"] is None)

    def verify_email(self, r, b):
        u = self.users.get(self.tokens.get(b.get("token")))
        if not u or u["verification_expires_at"] is None or r.ts > u["verification_expires_at"]:
            return False
        u["is_verify"] = True
        del self.tokens[b["token"]]
        return True

    def user_status(self, r, b):
        if b["userId"] not in self.users:
            return False
        self.users[b["userId"]]["is_active"] = b["isActive"]
        return True

    def user_delete(self, r, b):
        u = self.users.get(r.user_id)
        if not u or u["deleted_at"] is not None:
            return False
        u["deleted_at"], u["is_active"] = r.ts, False
        return True

    def profile_update(self, r, b):
        return r.user_id in self.users


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_serial_model(spark, data_root, tmp_path, folder):
    root, out = f"{data_root}/{folder}", str(tmp_path / "replay")
    report = replay_jobs.replay_request_log(spark, root, out_dir=out)
    assert report.columns == ["request_id", "kind", "accepted"]
    got = {r.request_id: r.accepted for r in report.collect()}
    t = ShopTables(spark, root)
    assert len(got) == report.count() == dedupe_requests(t.all_requests).count()

    log = validated_requests(dedupe_requests(t.all_requests)).select("request_id", "ts", "kind", "user_id", "body", "reject_reason").toPandas()
    log = log.astype(object).where(log.notna(), None).sort_values(["ts", "request_id"])
    shop, wrong, seen = Shop(t), {}, set()
    for r in log.itertuples():
        want = False if r.reject_reason else shop.decide(r, json.loads(r.body))
        if want is not None and bool(want) != got[r.request_id]:
            wrong.setdefault(r.kind, []).append((r.request_id, want, r.body[:200]))
        if want:
            seen.add(r.kind)
    assert not wrong, {k: (len(v), v[:2]) for k, v in wrong.items()}
    if folder != "odd":
        assert {"checkout", "cart_add", "pay", "login", "address_add", "product_update"} <= seen

    # The tables written are the state that the model ends in.
    stock = {r.id: r.stock_quantity for r in spark.read.parquet(f"{out}/product_variants").collect()}
    assert {v: stock[v] or 0 for v in shop.stock} == {v: n or 0 for v, n in shop.stock.items()}
    carts = spark.read.parquet(f"{out}/cart_lines").collect()
    assert {(r.user_id, r.product_variant_id): r.quantity for r in carts} == {k: line[1] for k, line in shop.carts.items()}
    refused = spark.read.parquet(f"{out}/decided").where(~F.col("accepted"))
    assert refused.where(F.col("reason").isNull()).count() == 0
    audit = spark.read.parquet(f"{out}/order_log_appends")
    assert audit.select("id").distinct().count() == audit.count() > 0


def test_validated_requests_are_not_parsed_again(spark, sf001, tmp_path):
    log = ShopTables(spark, sf001).requests
    validated_requests(log).write.parquet(f"{tmp_path}/requests")
    found = accepted(spark.read.parquet(f"{tmp_path}/requests"), ["checkout", "cart_add"])
    assert "from_json" not in found._jdf.queryExecution().optimizedPlan().toString()
    rows = lambda df: {r.request_id: r.j for r in df.collect()}
    assert rows(found) == rows(accepted(log, ["checkout", "cart_add"]))
