"""Replay of both request logs in one event order across the whole shop.

Every request is decided on the state that all earlier ones left, in ``(ts, request_id)``
order. Nothing is replayed one by one: what a request can depend on forms a chain, and each link of
it is a set operation over the whole log. Sign-ups, account changes, addresses and product edits
depend on nothing but requests of their own kind. They give timelines, from which
later links read the state of the moment: a checkout sees the addresses and the stock of its
moment, a cart request the stock that edits set and checkouts took before it, a
login the verifications, bans and deletions before it, and an order command
the orders placed before it. Every new table is written under one folder; the result is one row per request.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.ranking import assign_ids, max_id
from shopframe.functions.scan import keyed_running_sum, latest_before
from shopframe.operators import accounts, addresses, cart, checkout, content, lifecycle, products, staff
from shopframe.session import fresh_dir
from shopframe.sources.requests import BODY_SCHEMA, accepted, to_long, validated_requests
from shopframe.sources.tables import ShopTables


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _outcomes(df: DataFrame, part: str, ok: str, reason: str) -> DataFrame:
    return df.select(
        "request_id",
        F.lit(part).alias("part"),
        F.col(ok).cast("boolean").alias("applied"),
        F.col(reason).cast("string").alias("reason"),
    )


def _accounts(spark: SparkSession, t: ShopTables, out: str) -> DataFrame:
    signups = _saved(accounts.register_accounts(t.all_requests, t.users), f"{out}/signups")
    users = t.users.unionByName(accounts.admitted_users(signups, t.users))
    accounts.apply_user_requests(t.all_requests, users).write.parquet(f"{out}/shop_users")
    found = accounts.account_outcomes(t.all_requests, t.users, signups).withColumn("_why", F.when(~F.col("ok"), F.col("outcome")))
    return _outcomes(signups, "accounts", "admitted", "reject_reason").unionByName(_outcomes(found, "accounts", "ok", "_why"))


def _staff(spark: SparkSession, t: ShopTables, out: str) -> DataFrame:
    for name, df in staff.apply_admin_requests(t.all_requests, t.admins).items():
        df.write.parquet(f"{out}/staff/{name}")
    staff.admin_table(spark.read.parquet(f"{out}/staff/accounts"), t.admins).write.parquet(f"{out}/shop_admins")
    logins = spark.read.parquet(f"{out}/staff/logins").withColumn("_ok", F.col("outcome") == "SUCCESS")
    refused = spark.read.parquet(f"{out}/staff/refused").withColumn("_ok", F.lit(False))
    return _outcomes(
        logins.withColumn("_why", F.when(~F.col("_ok"), F.col("outcome"))), "staff", "_ok", "_why"
    ).unionByName(_outcomes(refused, "staff", "_ok", "reject_reason"))


def _addresses(spark: SparkSession, t: ShopTables, out: str) -> DataFrame:
    book, refused = addresses.apply_address_requests(t.all_requests, t.addresses)
    book.write.parquet(f"{out}/address_book")
    book = spark.read.parquet(f"{out}/address_book")
    addresses.address_table(book, t.all_requests, t.addresses).write.parquet(f"{out}/user_addresses")
    refused.write.parquet(f"{out}/address_refused")
    refused = spark.read.parquet(f"{out}/address_refused")
    return _outcomes(refused.withColumn("_ok", F.lit(False)), "addresses", "_ok", "reject_reason")


def _checkouts(t: ShopTables, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checkout requests and lines with the addresses and stock of their moment, and all stock settings."""
    edits = products.product_edit_decisions(t.all_requests, t.products, t.variants)
    settings = _saved(products.stock_settings(edits, t.variants), f"{out}/stock_settings")
    spans = addresses.address_spans(addresses.address_decisions(t.all_requests, t.addresses), t.addresses)
    spans = _saved(spans, f"{out}/address_spans")

    now = F.struct("ts", "request_id")
    open_then = (F.col("since").isNull() | (F.col("since") < now)) & (F.col("until").isNull() | (now < F.col("until")))
    reqs = checkout.checkout_requests(t.all_requests)
    homes = spans.select(F.col("id").alias("address_id"), "user_id", "since", "until")
    valid = reqs.join(homes, ["address_id", "user_id"]).where(open_then).select("request_id", F.lit(True).alias("_home"))
    reqs = reqs.join(valid, "request_id", "left").withColumn("address_id", F.when(F.col("_home"), F.col("address_id"))).drop("_home")

    lines = latest_before(checkout.checkout_lines(reqs, t.variants, t.products), settings, "variant_id", "setting")
    for column in ("stock", "price"):
        lines = lines.withColumn(column, F.when(F.col("setting").isNotNull() & F.col("known"), F.col(f"setting.{column}")).otherwise(F.col(column)))
    # Each setting opens a new pool of stock that later checkouts draw from.
    lines = lines.withColumn("pool", F.concat_ws(":", "variant_id", "setting_count")).drop("setting")
    return _saved(reqs, f"{out}/checkout_requests"), _saved(lines, f"{out}/checkout_lines"), settings


def _stock_then(t: ShopTables, taken: DataFrame, settings: DataFrame) -> DataFrame:
    """The stock that each cart request finds: request_id and available."""
    asked = accepted(t.all_requests, ["cart_add", "cart_set"]).select("request_id", "ts", to_long(F.col("j.variantId")).alias("variant_id"))
    stored = t.variants.select(F.col("id").alias("variant_id"), F.col("stock_quantity").alias("_stored"))
    asked = latest_before(asked, settings, "variant_id", "setting").join(stored, "variant_id", "left").select(
        "request_id", "ts", F.concat_ws(":", "variant_id", "setting_count").alias("pool"), F.lit(0).cast("long").alias("qty"),
        F.when(F.col("setting").isNotNull(), F.col("setting.stock")).otherwise(F.coalesce("_stored", F.lit(0))).cast("long").alias("stock"),
    )
    sums = keyed_running_sum(
        asked.unionByName(taken.select("request_id", "ts", "pool", "qty"), allowMissingColumns=True), "pool", ["ts", "request_id"], ["qty"]
    )
    return sums.where(F.col("stock").isNotNull()).select("request_id", (F.col("stock") - F.col("qty_before")).alias("available"))


def _orders(spark: SparkSession, t: ShopTables, out: str) -> DataFrame:
    """Checkouts, then carts on the stock they left, then commands over old and new orders."""
    reqs, lines, settings = _checkouts(t, out)
    homes = spark.read.parquet(f"{out}/address_spans").drop("since", "until")
    placed = checkout.create_orders(reqs, lines, homes, t.variants, t.lookups, t.carts, t.order_lines)
    placed = {name: _saved(placed[name], f"{out}/checkout/{name}") for name in ("receipts", "order_lines", "audit")}
    receipts = placed["receipts"]
    parts = [_outcomes(receipts, "checkout", "accepted", "reject_reason")]

    created = reqs.join(receipts.where("accepted").select("request_id", "order_id"), "request_id")
    taken = _saved(lines.join(created.select("request_id"), "request_id"), f"{out}/stock_taken")
    cleared = created.select("user_id", "ts", "request_id", F.explode("cart_item_ids").alias("cart_id"))
    carts, found = cart.apply_cart_requests(t.all_requests, t.carts, t.variants, _stock_then(t, taken, settings), cleared)
    carts.write.parquet(f"{out}/cart_lines")
    parts.append(_outcomes(_saved(found, f"{out}/cart_outcomes"), "carts", "accepted", "reason"))

    all_lines = t.order_lines.unionByName(placed["order_lines"].select(*t.order_lines.columns))
    commands = _named_orders(lifecycle.order_commands(t.all_requests), t.order_lines, created)
    lifecycle.command_outcomes(commands, all_lines).withColumn("j", F.to_json("j")).write.parquet(f"{out}/command_outcomes")
    outcomes = spark.read.parquet(f"{out}/command_outcomes").withColumn("j", F.from_json("j", BODY_SCHEMA))
    lifecycle.moved_lines(all_lines, outcomes).write.partitionBy("status").parquet(f"{out}/order_lines")
    lifecycle.command_side_records(outcomes, t.order_records).write.parquet(f"{out}/order_records")
    audit = lifecycle.command_audit_rows(outcomes, all_lines).drop("source_request_id", "id").unionByName(placed["audit"])
    order = [F.col(c) for c in ("created_at", "order_id", "action_type", "description")]
    assign_ids(audit, order, max_id(t.order_logs)).write.parquet(f"{out}/order_log_appends")
    done = F.col("outcome") == "accepted"
    parts.append(_outcomes(outcomes.withColumn("_ok", done).withColumn("_why", F.when(~done, F.col("outcome"))), "orders", "_ok", "_why"))
    return reduce(DataFrame.unionByName, parts)


def _named_orders(commands: DataFrame, order_lines: DataFrame, created: DataFrame) -> DataFrame:
    """Commands with the order they name: a stored one, or the one that an earlier checkout with that request_id created."""
    stored = order_lines.select("order_id").distinct().withColumn("_stored", F.lit(True))
    new = created.select(F.col("request_id").alias("order_id"), F.col("order_id").alias("_new"), F.struct("ts", "request_id").alias("_born"))
    earlier = F.col("_born") < F.struct("ts", "request_id")
    order_id = F.when(F.col("_stored"), F.col("order_id")).when(earlier, F.col("_new"))
    return commands.join(stored, "order_id", "left").join(new, "order_id", "left").withColumn("order_id", order_id).drop("_stored", "_new", "_born")


def _content(spark: SparkSession, t: ShopTables, out: str) -> DataFrame:
    tickets, refused_tickets = content.apply_ticket_requests(t.all_requests, t.tickets)
    tickets.write.parquet(f"{out}/support_tickets")
    refused_tickets.write.parquet(f"{out}/ticket_refused")
    banners, refused_banners = content.apply_banner_requests(t.all_requests)
    banners.write.parquet(f"{out}/banner")
    refused_banners.write.parquet(f"{out}/banner_refused")
    return _outcomes(
        spark.read.parquet(f"{out}/ticket_refused").withColumn("_ok", F.lit(False)), "tickets", "_ok", "reject_reason"
    ).unionByName(
        _outcomes(
            spark.read.parquet(f"{out}/banner_refused").withColumn("_ok", F.lit(False)), "banners", "_ok", "reject_reason"
        )
    )


def _catalogue(spark: SparkSession, t: ShopTables, out: str) -> DataFrame:
    feed = products.ingest_product_feed(t.all_requests, t.products, t.variants, t.images)
    for name in ("report", "products", "variants", "images"):
        feed[name].write.parquet(f"{out}/feed/{name}")
    feed = {name: spark.read.parquet(f"{out}/feed/{name}") for name in ("report", "products", "variants", "images")}
    edits = products.apply_product_edits(t.all_requests, t.products, t.variants, t.images)
    for name in ("products", "variants", "images", "refused"):
        edits[name].write.parquet(f"{out}/edits/{name}")
    edits = {name: spark.read.parquet(f"{out}/edits/{name}") for name in ("products", "variants", "images", "refused")}
    edits["products"].unionByName(feed["products"]).write.parquet(f"{out}/products")
    edits["images"].unionByName(feed["images"]).write.parquet(f"{out}/product_images")
    return _outcomes(
        feed["report"].withColumn("_ok", F.col("reject_reason").isNull()), "catalogue", "_ok", "reject_reason"
    ).unionByName(_outcomes(edits["refused"].withColumn("_ok", F.lit(False)), "catalogue", "_ok", "reject_reason"))


def _final_variants(spark: SparkSession, out: str) -> DataFrame:
    """All variants after the log: what edits set last, less what was sold since."""
    variants = spark.read.parquet(f"{out}/edits/variants")
    last = spark.read.parquet(f"{out}/stock_settings").groupBy("variant_id").agg(F.count("*").alias("_last"))
    taken = spark.read.parquet(f"{out}/stock_taken").join(last, "variant_id", "left")
    taken = taken.where(F.col("setting_count") == F.coalesce("_last", F.lit(0))).groupBy(F.col("variant_id").alias("id")).agg(F.sum("qty").alias("_taken"))
    left = (F.col("stock_quantity") - F.coalesce("_taken", F.lit(0))).cast("int")
    sold = variants.join(taken, "id", "left").withColumn("stock_quantity", left).drop("_taken")
    return sold.unionByName(spark.read.parquet(f"{out}/feed/variants"))


def replay_request_log(spark: SparkSession, root: str, out_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """Decide every request of both logs in event order: request_id, kind, accepted.

    All changed tables are written to ``out_dir``, with ``decided``: the requests' reasons. A request
    is accepted if it was applied, the login succeeds, the token is valid or the mail due.
    Links that don't depend on each other run as concurrent Spark jobs.
    """
    t = ShopTables(spark, root)
    out = out_dir or fresh_dir(spark, "replay")
    # Every step reads the log, so it is parsed and validated once.
    t.all_requests = _saved(validated_requests(t.all_requests), f"{out}/requests")
    steps = [_orders, _accounts, _staff, _addresses, _content, _catalogue]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        parts = list(pool.map(lambda step: step(spark, t, out), steps))
    _final_variants(spark, out).write.parquet(f"{out}/product_variants")
    per_request = reduce(DataFrame.unionByName, parts).groupBy("request_id").agg(
        F.min("applied").alias("_ok"), F.first("reason", ignorenulls=True).alias("_why")
    )
    log = t.all_requests.select("request_id", "ts", "kind", "reject_reason")
    decided = log.join(per_request, "request_id", "left").select(
        "request_id", "ts", "kind",
        (F.col("reject_reason").isNull() & F.coalesce("_ok", F.lit(True))).alias("accepted"),
        F.coalesce("reject_reason", "_why").alias("reason"),
    )
    return _saved(decided, f"{out}/decided").select("request_id", "kind", "accepted")
