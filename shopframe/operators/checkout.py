"""Checkout: serial, all-or-nothing admission of orders against stock.

Requests are decided as if one at a time in ``(ts, request_id)`` order: a
request is refused when its address is not the user's, or at the first of
its variants (in order of appearance, quantities summed per variant) that is
unknown or short of the stock left by earlier *accepted* requests. A refused
request takes no stock, so a single running sum per variant is not enough.

Only lines of stock that is asked for more than it holds can be refused, so only they are
decided one after another. They are cut into slices of time. Every slice is served
in order by one task, all slices side by side, each on the stock that the slices before it left
by the last round's decisions. Rounds go on until no slice finds other stock than it was
served with; then all decisions are those of the serial replay. The first slice is right at once and
each round settles at least one more. A bestseller's lines are spread over all slices.
"""

from __future__ import annotations

from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.columns import total
from shopframe.functions.ranking import assign_ids, max_id
from shopframe.session import ensure_work_dir
from shopframe.sources.requests import accepted, to_decimal, to_long, to_quantity

#: Lines of scarce stock that one task decides in order.
SLICE_LINES = 1 << 14


def checkout_requests(requests: DataFrame) -> DataFrame:
    """Valid checkout requests with typed header fields."""
    c = accepted(requests, ["checkout"])
    return c.select(
        "request_id", "ts", "user_id", "actor_name",
        to_long(F.col("j.addressId")).alias("address_id"),
        F.col("j.paymentMethod").alias("payment_method"),
        F.col("j.shippingMethod").alias("shipping_method"),
        to_decimal(F.col("j.shippingCost")).alias("shipping_cost"),
        F.transform(F.coalesce(F.col("j.cartItemIds"), F.array().cast("array<string>")), lambda x: to_long(x)).alias(
            "cart_item_ids"
        ),
        F.col("j.items").alias("items"),
    )


def checkout_lines(reqs: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """One line per (request, variant): summed quantity, first position, stock and price.

    ``pool`` names the stock that a line draws from; lines of one pool have the same ``stock``.
    """
    raw = reqs.select("request_id", "ts", F.posexplode("items").alias("pos", "item")).select(
        "request_id", "ts", "pos",
        to_long(F.col("item.variantId")).alias("variant_id"),
        to_quantity(F.col("item.quantity")).alias("qty"),
    )
    lines = raw.groupBy("request_id", "ts", "variant_id").agg(
        F.min("pos").alias("first_pos"), F.sum("qty").cast("long").alias("qty")
    )
    catalog = variants.select(
        F.col("id").alias("variant_id"), "product_id", F.col("stock_quantity").alias("stock"), "price", "size_id", "color_id"
    ).join(products.select(F.col("id").alias("product_id"), "product_name"), "product_id")
    return lines.join(catalog, "variant_id", "left").withColumn("known", F.col("product_id").isNotNull()).withColumn(
        "pool", F.col("variant_id").cast("string")
    )


def _serve(lines: pd.DataFrame) -> pd.DataFrame:
    """A slice's lines with their request's ``reason``, decided one request after another from the stock ``free``."""
    lines = lines.sort_values(["ts", "request_id", "first_pos"], ignore_index=True)
    left, reasons = {}, []
    rows = zip(*(lines[c].tolist() for c in ("request_id", "pool", "qty", "free", "known")), strict=True)
    for _, request in groupby(rows, key=lambda row: row[0]):
        request, reason = list(request), None
        for _, pool, qty, free, known in request:
            if not known or qty > left.setdefault(pool, free):
                reason = "out_of_stock" if known else "variant_not_found"
                break
        if reason is None:
            for _, pool, qty, *_ in request:
                left[pool] -= qty
        reasons += [reason] * len(request)
    return lines.assign(reason=pd.Series(reasons, dtype=object))


def _refusals(asked: DataFrame, slice_lines: int) -> tuple[DataFrame, int]:
    """request_id and reason of the requests that ask for unknown variants or too much stock, and the rounds it took."""
    demand = asked.groupBy("pool").agg(F.sum("qty").alias("_demand"))
    scarce = (
        asked.join(demand, "pool", "left")
        .where(F.col("stock").isNull() | (F.col("_demand") > F.col("stock")))
        .select(
            "request_id", "ts", "first_pos", "pool", "qty", F.col("stock").isNotNull().alias("known"),
            F.coalesce("stock", F.lit(0)).cast("long").alias("stock"),
        )
    )
    slices = -(-scarce.count() // slice_lines)
    # Range bounds come from a sample, so the slices are written once and all rounds read the same.
    lines = (
        scarce.repartitionByRange(max(1, slices), "ts", "request_id")
        .select("*", F.col("stock").alias("free"), F.spark_partition_id().alias("slice"))
        .checkpoint()
    )
    schema = ", ".join(f"{name} {kind}" for name, kind in lines.dtypes) + ", reason string"
    earlier = Window.partitionBy("pool").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    rounds = 0
    while True:
        rounds += 1
        served = lines.groupBy("slice").applyInPandas(_serve, schema).checkpoint()
        if slices <= 1:
            break
        taken = served.where("known").groupBy("pool", "slice").agg(F.sum(F.when(F.col("reason").isNull(), F.col("qty"))).alias("_taken"))
        gone = taken.select("pool", "slice", F.coalesce(F.sum("_taken").over(earlier), F.lit(0)).alias("_gone"))
        # Slices may have sold the same stock twice; none is left then.
        free = F.greatest(F.col("stock") - F.coalesce("_gone", F.lit(0)), F.least("stock", F.lit(0)))
        found = served.join(gone, ["pool", "slice"], "left").withColumn("_found", free)
        if found.where(F.col("_found") != F.col("free")).isEmpty():
            break
        lines = found.withColumn("free", F.col("_found")).select(*lines.columns)
    return served.where(F.col("reason").isNotNull()).select("request_id", "reason").distinct(), rounds


def admit_checkouts(reqs: DataFrame, lines: DataFrame, addresses: DataFrame, slice_lines: int = SLICE_LINES) -> DataFrame:
    """Decide every checkout: request_id, ts, accepted, reject_reason, rounds."""
    ensure_work_dir(reqs.sparkSession)
    owned = addresses.select(F.col("id").alias("address_id"), "user_id", F.lit(True).alias("_owned"))
    state = (
        reqs.select("request_id", "ts", "address_id", "user_id")
        .join(owned, ["address_id", "user_id"], "left")
        .select("request_id", "ts", F.when(F.col("_owned").isNull(), F.lit("address_not_found")).alias("_home"))
        .checkpoint()
    )
    asked = (
        lines.select("request_id", "ts", "pool", "first_pos", "qty", "stock")
        .join(state.where(F.col("_home").isNull()).select("request_id"), "request_id")
        .checkpoint()
    )
    refused, rounds = _refusals(asked, slice_lines)
    reason = F.coalesce("_home", "reason")
    return state.join(refused, "request_id", "left").select(
        "request_id", "ts", reason.isNull().alias("accepted"), reason.alias("reject_reason"), F.lit(rounds).alias("rounds")
    )


def product_name_snapshot(base: Column, size: Column, color: Column) -> Column:
    """``Base (Size: S | Color: C)``, dropping a missing or empty part and the brackets when both are."""
    parts = F.concat_ws(
        " | ",
        F.when(size != "", F.concat(F.lit("Size: "), size)),
        F.when(color != "", F.concat(F.lit("Color: "), color)),
    )
    return F.when(parts == "", base).otherwise(F.concat(base, F.lit(" ("), parts, F.lit(")")))


def address_snapshot(a: str = "a") -> Column:
    """Detail, sub-district, district, province and postcode as stored, joined by spaces; nulls are skipped."""
    return F.concat_ws(" ", *[f"{a}.{c}" for c in ("address_detail", "sub_district", "district", "province", "zip_code")])


def place_orders(
    requests: DataFrame,
    addresses: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    lookups: DataFrame,
    carts: DataFrame,
    order_lines: DataFrame,
) -> dict[str, DataFrame]:
    """Whole checkout. Returns the receipts and every table it changes.

    Keys: ``receipts`` (one row per checkout request), ``order_lines`` (new
    PENDING lines), ``stock`` (new stock per variant), ``carts`` (cart lines
    left after pruning), ``audit`` (one ORDER_CREATED row per new order).
    """
    ensure_work_dir(requests.sparkSession)
    # Written once: every table below needs them, and parsing the log costs more than the rest.
    reqs = checkout_requests(requests).checkpoint()
    lines = checkout_lines(reqs, variants, products).checkpoint()
    return create_orders(reqs, lines, addresses, variants, lookups, carts, order_lines)


def create_orders(
    reqs: DataFrame,
    lines: DataFrame,
    addresses: DataFrame,
    variants: DataFrame,
    lookups: DataFrame,
    carts: DataFrame,
    order_lines: DataFrame,
) -> dict[str, DataFrame]:
    """``place_orders`` for prepared requests and lines, as ``checkout_requests`` and ``checkout_lines`` give them."""
    decisions = admit_checkouts(reqs, lines, addresses)
    sums = lines.groupBy("request_id").agg(
        total(F.sum(F.coalesce(F.col("price"), F.lit(0)) * F.col("qty"))).alias("items_total"),
        F.count(F.lit(1)).cast("int").alias("line_count"),
    )
    ok = decisions.where("accepted")
    numbered = assign_ids(
        ok.select("request_id", "ts"), [F.col("ts"), F.col("request_id")], max_id(order_lines, "order_id"), "order_id"
    )
    receipts = decisions.join(numbered.select("request_id", "order_id"), "request_id", "left").join(
        sums, "request_id", "left"
    ).select(
        "request_id", "accepted", "reject_reason", "order_id",
        F.coalesce(F.col("items_total"), F.lit(0).cast("decimal(18,2)")).alias("items_total"),
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
    )
    sizes = lookups.where(F.col("kind") == "size").select(F.col("id").alias("size_id"), F.col("name").alias("size"))
    colors = lookups.where(F.col("kind") == "color").select(F.col("id").alias("color_id"), F.col("name").alias("color"))
    header = reqs.join(numbered.select("request_id", "order_id"), "request_id").join(
        addresses.select(F.col("id").alias("address_id"), "user_id", F.struct(*addresses.columns).alias("a")),
        ["address_id", "user_id"],
    )
    placed = (
        lines.join(header.drop("ts"), "request_id")
        .join(sizes, "size_id", "left")
        .join(colors, "color_id", "left")
    )
    placed = assign_ids(placed, [F.col("order_id"), F.col("first_pos")], max_id(order_lines), "id")
    price = F.coalesce(F.col("price"), F.lit(0).cast("decimal(12,2)"))
    new_lines = placed.select(
        "id", "order_id", "user_id",
        F.col("variant_id").alias("product_variants_id"),
        F.col("price").alias("price_snapshot"),
        F.col("qty").try_cast("int").alias("quantity"),
        address_snapshot().alias("address"),
        F.col("a.recipient_name").alias("receiver_name"),
        F.col("a.phone_number").alias("receiver_phone"),
        product_name_snapshot(F.col("product_name"), F.col("size"), F.col("color")).alias("product_name_snapshot"),
        total(price * F.col("qty")).alias("net_total"),
        "payment_method", "shipping_method", "shipping_cost",
        F.col("ts").alias("ordered_at"),
        F.lit("PENDING").alias("status"),
    )
    taken = placed.groupBy("variant_id").agg(F.sum("qty").alias("_taken"))
    stock = variants.join(taken.withColumnRenamed("variant_id", "id"), "id", "left").withColumn(
        "stock_quantity", (F.col("stock_quantity") - F.coalesce(F.col("_taken"), F.lit(0))).cast("int")
    ).drop("_taken")
    pruned_ids = header.select("user_id", F.explode("cart_item_ids").alias("id")).where(F.col("id").isNotNull())
    new_carts = carts.join(pruned_ids, ["id", "user_id"], "left_anti")
    grand = header.join(sums, "request_id").select(
        "order_id", "actor_name", "ts", total(F.col("items_total") + F.col("shipping_cost")).alias("_g")
    )
    audit = grand.select(
        "order_id",
        F.lit("ORDER_CREATED").alias("action_type"),
        "actor_name",
        F.concat(F.lit("User created order via Checkout (Total: "), F.col("_g").cast("string"), F.lit(" THB)")).alias(
            "description"
        ),
        F.col("ts").alias("created_at"),
    )
    return {"receipts": receipts, "order_lines": new_lines, "stock": stock, "carts": new_carts, "audit": audit}
