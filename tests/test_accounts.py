"""Sign-up admission and user updates against plain serial models."""

import json

import pandas as pd
from pyspark.sql import functions as F

from shopframe.operators import accounts as op
from shopframe.sources.tables import ShopTables


def serial_signups(reqs: pd.DataFrame, users: pd.DataFrame) -> dict:
    names, emails = set(users.username), set(users.email)
    out = {}
    for r in reqs.drop_duplicates("request_id").sort_values(["ts", "request_id"]).itertuples():
        try:
            body = json.loads(r.body)
            assert isinstance(body, dict)
        except Exception:
            out[r.request_id] = "invalid_body"
            continue
        u, e = body.get("username"), body.get("email")
        if u is None or e is None or u == "" or e == "":
            out[r.request_id] = "invalid_body"
        elif u in names:
            out[r.request_id] = "username_taken"
        elif e in emails:
            out[r.request_id] = "email_taken"
        else:
            names.add(u)
            emails.add(e)
            out[r.request_id] = None
    return out


def test_signups_equal_serial_model(spark, data_root):
    for folder in ("sf0.01", "odd"):
        t = ShopTables(spark, f"{data_root}/{folder}")
        got = op.register_accounts(t.requests, t.users).toPandas()
        want = serial_signups(
            t.requests.where("kind = 'signup'").toPandas(), t.users.select("username", "email").toPandas()
        )
        assert len(got) == len(want)
        for r in got.itertuples():
            reason = None if pd.isna(r.reject_reason) else r.reject_reason
            assert reason == want[r.request_id], (folder, r.request_id)


def test_admitted_names_are_unique(spark, sf001):
    t = ShopTables(spark, sf001)
    d = op.register_accounts(t.requests, t.users)
    new = op.admitted_users(d, t.users)
    everyone = t.users.select("username", "email").unionByName(new.select("username", "email"))
    assert everyone.select("username").distinct().count() == t.users.select("username").distinct().count() + new.count()
    assert new.where(~F.col("is_verify") | ~F.col("is_active")).count() == 0


def test_user_updates(spark, sf001):
    t = ShopTables(spark, sf001)
    out = op.apply_user_requests(t.requests, t.users)
    assert out.count() == t.users.count()
    j = out.alias("n").join(t.users.alias("o"), "id")
    assert j.where(F.col("o.deleted_at").isNotNull() & ~F.col("n.deleted_at").eqNullSafe(F.col("o.deleted_at"))).count() == 0
    assert j.where(F.col("n.last_login") < F.col("o.last_login")).count() == 0
    assert j.where(F.col("o.is_verify") & ~F.col("n.is_verify")).count() == 0
