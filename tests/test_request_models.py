"""Request jobs against plain serial models written from the rules.

Each model replays the requests one at a time in (ts, request_id) order,
the way the shop would, and the job's set-at-a-time result must equal it.
"""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopframe.operators import addresses, products
from shopframe.sources.tables import ShopTables

FOLDERS = ["sf0.01", "odd"]


def _requests(t, kinds, log=None):
    df = (log or t.requests).where(F.col("kind").isin(kinds)).dropDuplicates(["request_id"]).toPandas()
    return df.sort_values(["ts", "request_id"])


def _body(text):
    try:
        b = json.loads(text)
    except (ValueError, TypeError):
        return None
    return b if isinstance(b, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _bool(v):
    return v if isinstance(v, bool) else None


def _ts(v):
    if not isinstance(v, str):
        return None
    try:
        return pd.Timestamp(v.replace("Z", "")).to_pydatetime()
    except ValueError:
        return None


def _blank(v):
    return v is None or str(v).strip() == ""


# ---------------------------------------------------------------- banners


def banner_model(reqs):
    banners = {}
    for r in reqs.itertuples():
        b = _body(r.body)
        if b is None:
            continue
        if r.kind == "banner_create":
            if _blank(b.get("image_url")):
                continue
            banners[r.request_id] = dict(
                title=_text(b.get("title")) if b.get("title") is not None else "",
                image_url=_text(b.get("image_url")),
                is_active=_bool(b.get("is_active")) if b.get("is_active") is not None else True,
                sort_order=_int(b.get("sort_order")) if b.get("sort_order") is not None else 0,
                start_date=_ts(b.get("start_date")), end_date=_ts(b.get("end_date")),
                created_at=r.ts.to_pydatetime(), updated_at=r.ts.to_pydatetime(),
            )
            continue
        target = _int(b.get("bannerId"))
        if target not in banners:
            continue
        if r.kind == "banner_delete":
            del banners[target]
            continue
        for f, conv in (("title", _text), ("image_url", _text), ("is_active", _bool), ("sort_order", _int),
                        ("start_date", _ts), ("end_date", _ts)):
            if f in b:
                banners[target][f] = conv(b[f])
        banners[target]["updated_at"] = r.ts.to_pydatetime()
    return banners


# ---------------------------------------------------------------- tickets


def ticket_model(reqs, tickets):
    old = {r.id: dict(user_id=r.user_id, status=r.status, admin_response=r.admin_response,
                      resolver_name=r.resolver_name, updated_at=r.updated_at) for r in tickets.itertuples()}
    new = {}
    for r in reqs.itertuples():
        b = _body(r.body)
        if b is None:
            continue
        if r.kind == "ticket_open":
            if _blank(b.get("topic")) or _blank(b.get("message")):
                continue
            new[r.request_id] = dict(status="PENDING", topic=b["topic"], message=b["message"])
        else:
            tid = _int(b.get("ticketId"))
            if tid in old:
                actor = r.actor_name or ""
                old[tid].update(status="RESOLVED", admin_response=_text(b.get("adminResponse")),
                                resolver_name=actor[6:] if actor.startswith("ADMIN ") else actor,
                                updated_at=r.ts)
    return old, new


# ---------------------------------------------------------------- addresses

ADDRESS_KEYS = {
    "recipientName": "recipient_name", "phoneNumber": "phone_number", "addressDetail": "address_detail",
    "province": "province", "district": "district", "subDistrict": "sub_district", "zipCode": "zip_code",
}


def address_model(reqs, stored):
    book = {("old", r.id): dict(user_id=r.user_id, is_default=bool(r.is_default),
                                **{c: getattr(r, c) for c in ADDRESS_KEYS.values()}) for r in stored.itertuples()}

    stored_ids = set(stored.id)

    def make_default(user, key):
        for k, a in book.items():
            if a["user_id"] == user:
                a["is_default"] = k == key

    for r in reqs.itertuples():
        b = _body(r.body)
        if b is None:
            continue
        if r.kind == "address_add":
            if pd.isna(r.user_id) or any(_blank(b.get(k)) for k in ADDRESS_KEYS):
                continue
            key = ("new", r.request_id)
            book[key] = dict(user_id=r.user_id, is_default=False, **{c: b[k] for k, c in ADDRESS_KEYS.items()})
            if b.get("isDefault") is True:
                make_default(r.user_id, key)
            continue
        named = _int(b.get("addressId"))
        key = ("old" if named in stored_ids else "new", named)
        a = book.get(key)
        if a is None or pd.isna(r.user_id) or a["user_id"] != r.user_id:
            continue
        if r.kind == "address_delete":
            del book[key]
        elif r.kind == "address_default":
            make_default(r.user_id, key)
        else:
            fields = [k for k in list(ADDRESS_KEYS) + ["isDefault"] if k in b]
            if not fields:
                continue
            for k, c in ADDRESS_KEYS.items():
                if k in b:
                    a[c] = _text(b[k])
            if "isDefault" in b:
                if b["isDefault"] is True:
                    make_default(r.user_id, key)
                else:
                    a["is_default"] = False
    return book


@pytest.mark.parametrize("folder", FOLDERS)
def test_addresses_equal_serial_model(spark, data_root, folder):
    t = ShopTables(spark, f"{data_root}/{folder}")
    got, _ = addresses.apply_address_requests(t.all_requests, t.addresses)
    want = address_model(_requests(t, addresses.ADDRESS_KINDS, t.all_requests), t.addresses.toPandas())
    rows = got.toPandas()
    assert len(rows) == len(want)
    for r in rows.itertuples():
        w = want[("new" if r.is_new else "old", r.origin_id)]
        assert bool(r.is_default) == w["is_default"], r
        for c in ADDRESS_KEYS.values():
            gv, wv = getattr(r, c), w[c]
            assert (None if pd.isna(gv) else gv) == (None if wv is None or (not isinstance(wv, str) and pd.isna(wv)) else wv)
    defaults = rows[rows.is_default].groupby("user_id").size()
    stored_two = t.addresses.where("is_default").groupBy("user_id").count().where("count > 1").toPandas()
    assert all(n == 1 or u in set(stored_two.user_id) for u, n in defaults.items())


# ---------------------------------------------------------------- carts


def cart_model(reqs, stored, stock):
    lines = {(r.user_id, r.product_variant_id): dict(id=r.id, qty=r.quantity, created_at=r.created_at)
             for r in stored.itertuples()}
    by_id = {r.id: (r.user_id, r.product_variant_id) for r in stored.itertuples()}
    stored_ids = set(by_id)
    for r in reqs.itertuples():
        b = _body(r.body)
        if b is None:
            continue
        if r.kind in ("cart_add", "cart_set"):
            q, v = _int(b.get("quantity")), _int(b.get("variantId"))
            if q is None or q <= 0 or v is None or pd.isna(r.user_id):
                continue
            key = (r.user_id, v)
            cur = lines.get(key)
            if r.kind == "cart_add":
                need = q + (cur["qty"] if cur else 0)
                if need <= stock.get(v, 0):
                    if cur:
                        cur["qty"] = need
                    else:
                        named = None if r.request_id in stored_ids else r.request_id
                        lines[key] = dict(id=named, qty=need, created_at=r.ts, new=True)
                        if named is not None:
                            by_id[named] = key
            else:
                cid = _int(b.get("cartId"))
                if cur and cur["id"] is not None and cur["id"] == cid and q <= stock.get(v, 0):
                    cur["qty"] = q
        else:
            for cid in b.get("cartIds") or []:
                key = by_id.get(cid)
                if key and key[0] == r.user_id and key in lines and lines[key]["id"] == cid:
                    del lines[key]
    return lines


# ---------------------------------------------------------------- product edits


def product_model(reqs, prods, vars_, imgs):
    p = {r.id: dict(is_active=r.is_active) for r in prods.itertuples()}
    v = {("old", r.id): dict(product_id=r.product_id, stock=r.stock_quantity, active=r.is_active) for r in vars_.itertuples()}
    im = {("old", r.id): dict(product_id=r.product_id, order=r.display_order) for r in imgs.itertuples()}
    named = set()
    for r in reqs.itertuples():
        b = _body(r.body)
        if b is None:
            continue
        pid = _int(b.get("productId"))
        if pid not in p:
            continue
        if r.kind == "product_delete":
            p[pid]["is_active"] = False
            for x in v.values():
                if x["product_id"] == pid:
                    x.update(stock=0, active=False)
            named.add(pid)
            continue
        listed = b.get("variants") or []
        if any(e.get("variantId") is not None and v.get(("old", e["variantId"]), {}).get("product_id") != pid
               for e in listed):
            continue
        named.add(pid)
        p[pid]["is_active"] = b.get("isActive") if isinstance(b.get("isActive"), bool) else True
        gone = set(b.get("deletedGalleryIds") or [])
        for k in [k for k, x in im.items() if x["product_id"] == pid and k[0] == "old" and k[1] in gone]:
            del im[k]
        base = max([x["order"] for x in im.values() if x["product_id"] == pid] or [0])
        for i, _ in enumerate(b.get("newGallery") or []):
            im[("new", r.request_id, i)] = dict(product_id=pid, order=base + i + 1)
        keep = set()
        for i, e in enumerate(listed):
            active = e.get("isActive") if isinstance(e.get("isActive"), bool) else True
            stock = _int(e.get("stockQuantity"))
            if e.get("variantId") is not None:
                k = ("old", e["variantId"])
            else:
                k = ("new", r.request_id, i)
            v[k] = dict(product_id=pid, stock=stock, active=active)
            keep.add(k)
        for k, x in v.items():
            if x["product_id"] == pid and k not in keep:
                x.update(stock=0, active=False)
    report = {}
    for pid in named:
        act = [x for x in v.values() if x["product_id"] == pid and x["active"]]
        orders = [x["order"] for x in im.values() if x["product_id"] == pid]
        report[pid] = (p[pid]["is_active"], len(act), sum((x["stock"] or 0) for x in act), len(orders),
                       max(orders) if orders else None)
    return report


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_edits_equal_serial_model(spark, data_root, folder):
    t = ShopTables(spark, f"{data_root}/{folder}")
    got = products.apply_product_edits(t.requests, t.products, t.variants, t.images)["report"].collect()
    want = product_model(
        _requests(t, ["product_update", "product_delete"]), t.products.toPandas(), t.variants.toPandas(),
        t.images.toPandas(),
    )
    rows = {r["product_id"]: (r["is_active"], r["active_variants"], r["total_stock"], r["image_count"],
                              r["max_display_order"]) for r in got}
    assert rows == want


# ---------------------------------------------------------------- user table


def user_model(reqs, users):
    u = {r.id: dict(name=r.name, surname=r.surname, tel=r.tel, birthday=r.birthday, gender=r.gender,
                    is_active=r.is_active, is_verify=r.is_verify, token=r.verification_token,
                    expires=r.verification_expires_at, last_login=r.last_login, deleted_at=r.deleted_at,
                    updated_at=r.updated_at, username=r.username)
         for r in users.sort_values("id").itertuples()}
    extracted = {k: dict(v) for k, v in u.items()}
    holder = {}
    for k in sorted(extracted):
        tok = extracted[k]["token"]
        if isinstance(tok, str) and tok not in holder:
            holder[tok] = k
    by_name = {}
    for k in sorted(extracted):
        by_name.setdefault(extracted[k]["username"], k)
    for r in reqs.itertuples():
        b = _body(r.body)
        if b is None:
            continue
        uid = None if pd.isna(r.user_id) else int(r.user_id)
        if r.kind == "profile_update" and uid in u:
            bd = b.get("birthday")
            u[uid].update(name=_text(b.get("name")), surname=_text(b.get("surname")), tel=_text(b.get("tel")),
                          gender=_text(b.get("gender")),
                          birthday=pd.Timestamp(bd[:10]).date() if isinstance(bd, str) and len(bd) >= 10 else None,
                          updated_at=r.ts)
        elif r.kind == "user_status":
            target = _int(b.get("userId"))
            if target in u:
                u[target].update(is_active=_bool(b.get("isActive")), updated_at=r.ts)
        elif r.kind == "user_delete" and uid in u and pd.isna(u[uid]["deleted_at"]):
            u[uid].update(deleted_at=r.ts, is_active=False, updated_at=r.ts)
        elif r.kind == "verify_email":
            target = holder.get(b.get("token"))
            if target is not None and u[target]["token"] == b.get("token"):
                exp = extracted[target]["expires"]
                if not pd.isna(exp) and r.ts <= exp:
                    u[target].update(is_verify=True, token=None, updated_at=r.ts)
        elif r.kind == "login" and b.get("passwordOk") is True:
            target = by_name.get(b.get("username"))
            if target is not None:
                e = extracted[target]
                if e["is_verify"] and e["is_active"] and pd.isna(e["deleted_at"]):
                    cur = u[target]["last_login"]
                    u[target]["last_login"] = r.ts if pd.isna(cur) or r.ts > cur else cur
    return u


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_updates_equal_serial_model(spark, data_root, folder):
    from shopframe.operators import accounts

    t = ShopTables(spark, f"{data_root}/{folder}")
    got = accounts.apply_user_requests(t.requests, t.users).toPandas()
    want = user_model(_requests(t, accounts.USER_KINDS), t.users.toPandas())

    def same(a, b):
        if (a is None or (not isinstance(a, str) and pd.isna(a))) and (b is None or (not isinstance(b, str) and pd.isna(b))):
            return True
        if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
            return pd.Timestamp(a) == pd.Timestamp(b)
        return a == b

    assert len(got) == len(want)
    for r in got.itertuples():
        w = want[r.id]
        for col, key in (("name", "name"), ("surname", "surname"), ("tel", "tel"), ("gender", "gender"),
                         ("is_active", "is_active"), ("is_verify", "is_verify"), ("verification_token", "token"),
                         ("last_login", "last_login"), ("deleted_at", "deleted_at"), ("updated_at", "updated_at"),
                         ("birthday", "birthday")):
            assert same(getattr(r, col), w[key]), (r.id, col, getattr(r, col), w[key])
