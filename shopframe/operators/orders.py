"""Order reads: the cleaned line view, totals, documents, search and side records.

Order lines are denormalised: receiver, address, shipping and time repeat on
every line, so an order's header is taken from its lowest-id line and
shipping is counted once, never summed. The stacked status tables can hold
exact repeated rows and stale copies of an order under an earlier status;
:func:`clean_order_lines` removes both and leaves the lines hash-partitioned
by ``order_id`` so per-order aggregation downstream needs no new shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.columns import (
    actor_label,
    ceil_div,
    matches_any,
    status_of_rank,
    status_rank,
    total,
    ts_lit,
)
from shopframe.functions.nesting import earliest, latest, sorted_list
from shopframe.functions.ranking import global_rank, take_page
from shopframe.functions.scan import keyed_position
from shopframe.sources.tables import ATTACHMENT, ORDER_STATUSES

ATTACHMENT_OUT = "array<struct<file_url:string,file_path:string,media_type:string>>"


def _keys(df: DataFrame, ids: DataFrame | None, key: str) -> DataFrame:
    """Optional key filter: keep rows whose ``key`` is in ``ids``' first column."""
    if ids is None:
        return df
    keys = ids.select(F.col(ids.columns[0]).alias(key)).distinct()
    return df.join(keys, key, "left_semi")


# ---------------------------------------------------------------- cleaning


def order_status_ranks(lines: DataFrame) -> DataFrame:
    """Per order, the rank of the last lifecycle status it shows under."""
    return lines.groupBy("order_id").agg(F.max(status_rank("status")).alias("_kept_rank"))


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Exact repeated rows once; an order under several statuses keeps the last.

    The per-order status is a partial aggregate (one small row per order);
    the lines are shuffled once by ``order_id``, and joining the status back and
    the de-duplication then run inside that partitioning.
    """
    kept = order_status_ranks(lines)
    return (
        lines.repartition("order_id")
        .join(kept, "order_id")
        # No rank is above the kept one. An equality would become a join key, and so part of the partitioning.
        .where(status_rank("status") >= F.col("_kept_rank"))
        .select(*lines.columns)
        .distinct()
    )


def order_status(lines: DataFrame) -> DataFrame:
    """One row per order: order_id, status (last in the sequence), user_id, ordered_at."""
    return (
        lines.groupBy("order_id")
        .agg(
            F.max(status_rank("status")).alias("_r"),
            earliest([F.col("id")], {"user_id": F.col("user_id"), "ordered_at": F.col("ordered_at")}).alias("_h"),
        )
        .select(
            "order_id",
            status_of_rank("_r").alias("status"),
            F.col("_h.user_id").alias("user_id"),
            F.col("_h.ordered_at").alias("ordered_at"),
        )
    )


def order_heads(lines: DataFrame) -> DataFrame:
    """Per order, user_id and ordered_at of the lowest line under its last status, as its document shows them.

    One aggregation of narrow rows; repeated rows change nothing, so none need cleaning first.
    """
    place = F.struct(status_rank("status"), -F.col("id"))
    head = F.max_by(F.struct("user_id", "ordered_at", "status"), place)
    return lines.groupBy("order_id").agg(head.alias("_head")).select("order_id", "_head.*")


def live_catalog(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Live image and description per variant id, from the variant's product."""
    return variants.select(F.col("id").alias("_vid"), F.col("product_id").alias("_pid")).join(
        products.select(
            F.col("id").alias("_pid"),
            F.col("image_url").alias("live_image_url"),
            F.col("description").alias("live_description"),
        ),
        "_pid",
    ).select("_vid", "live_image_url", "live_description")


def with_live(lines: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the product's live image and description to each line."""
    live = live_catalog(variants, products)
    return lines.join(live, lines.product_variants_id == live._vid, "left").drop("_vid")


def with_live_by_order(cleaned: DataFrame, lines: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """As :func:`with_live`, for the cleaned rows of ``lines``, which stay dealt by ``order_id``.

    Only ids travel to the catalogue. The texts found there are sent to the orders, one map
    from variants per order, so that joining them needs no other partitioning.
    """
    keys = ["order_id", "product_variants_id"]
    live = live_catalog(variants, products).withColumnRenamed("_vid", "product_variants_id")
    texts = (
        lines.select(*keys)
        .distinct()
        .join(live, "product_variants_id")
        .repartition("order_id")
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("live_image_url", "live_description")).alias("_found"))
        .groupBy("order_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("product_variants_id", "_found"))).alias("_texts"))
    )
    found = F.explode_outer(F.try_element_at("_texts", F.col("product_variants_id")))
    return cleaned.join(texts, "order_id", "left").select(*cleaned.columns, found.alias("_live")).select(
        *cleaned.columns, "_live.live_image_url", "_live.live_description"
    )


def unify_orders(lines: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """All cleaned lines of every status, with live image and description."""
    return with_live(clean_order_lines(lines), variants, products).select(
        "id", "status", "order_id", "user_id", "product_variants_id",
        "product_name_snapshot", "price_snapshot", "quantity", "net_total", "ordered_at",
        F.col("live_image_url").alias("image_url"),
        F.col("live_description").alias("description"),
    )


def orders_in_status(lines: DataFrame, status: str = "PACKING") -> DataFrame:
    """Cleaned lines in one status; any other status value is an error."""
    if status not in ORDER_STATUSES:
        raise ValueError(f"unknown order status {status!r}; expected one of {ORDER_STATUSES}")
    return clean_order_lines(lines).where(F.col("status") == status).select(
        "id", "order_id", "user_id", "product_variants_id", "quantity",
        "price_snapshot", "net_total", "ordered_at",
    )


# ---------------------------------------------------------------- headers and totals


def _header_fields() -> dict[str, Column]:
    return {
        "status": F.col("status"),
        "user_id": F.col("user_id"),
        "ordered_at": F.col("ordered_at"),
        "payment_method": F.col("payment_method"),
        "shipping_method": F.col("shipping_method"),
        "shipping_cost": F.col("shipping_cost"),
        "receiver_name": F.col("receiver_name"),
        "receiver_phone": F.col("receiver_phone"),
        "address": F.col("address"),
    }


def _items_total() -> Column:
    return total(F.sum(F.coalesce(F.col("net_total"), F.lit(0))))


def _customer_items() -> Column:
    return sorted_list(
        [F.col("id")],
        {
            "name": F.col("product_name_snapshot"),
            "quantity": F.col("quantity"),
            "price": F.col("price_snapshot"),
            "line_total": F.col("net_total"),
            "image": F.col("live_image_url"),
            "description": F.col("live_description"),
        },
    )


def _receiver(h: str = "_h") -> Column:
    return F.struct(
        F.col(f"{h}.receiver_name").alias("name"),
        F.col(f"{h}.receiver_phone").alias("phone"),
        F.col(f"{h}.address").alias("address"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Items total (null as 0), shipping once, grand total and line count per order."""
    cleaned = clean_order_lines(lines)
    agg = cleaned.groupBy("order_id").agg(
        earliest([F.col("id")], {"status": F.col("status"), "shipping_cost": F.col("shipping_cost")}).alias("_h"),
        _items_total().alias("items_total"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return agg.select(
        "order_id",
        F.col("_h.status").alias("status"),
        "items_total",
        F.col("_h.shipping_cost").alias("shipping_cost"),
        total(F.col("items_total") + F.col("_h.shipping_cost")).alias("grand_total"),
        "line_count",
    )


def order_documents_base(lines: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with its header, totals and customer-form items."""
    cleaned = with_live_by_order(clean_order_lines(lines), lines, variants, products)
    return cleaned.groupBy("order_id").agg(
        earliest([F.col("id")], _header_fields()).alias("_h"),
        _items_total().alias("items_total"),
        F.count(F.lit(1)).alias("item_count"),
        _customer_items().alias("items"),
    )


def order_history(
    lines: DataFrame, variants: DataFrame, products: DataFrame, user_ids: DataFrame | None = None
) -> DataFrame:
    """Each customer's orders, newest first, with receiver and nested items.

    Positions per customer come from a keyed scan over the orders' heads, so a customer
    with a huge history is numbered by several tasks and no document is sorted.
    """
    chosen = _keys(lines, user_ids, "user_id")
    heads = order_heads(chosen).drop("status")
    places = keyed_position(heads, "user_id", [F.col("ordered_at").desc(), F.col("order_id").desc()])
    documents = order_documents_base(chosen, variants, products)
    return documents.join(places.select("order_id", "position"), "order_id").select(
        F.col("_h.user_id").alias("user_id"),
        "position",
        "order_id",
        F.col("_h.status").alias("status"),
        F.col("_h.ordered_at").alias("ordered_at"),
        F.col("items_total").alias("total_amount"),
        _receiver().alias("receiver"),
        "items",
    )


# ---------------------------------------------------------------- side records


def records_of(records: DataFrame, kind: str, order_ids: DataFrame | None = None) -> DataFrame:
    return _keys(records.where(F.col("kind") == kind), order_ids, "order_id")


def latest_rejection(records: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Newest rejection per order by (created_at, id); null times rank lowest."""
    r = records_of(records, "rejection", order_ids)
    return r.groupBy("order_id").agg(
        latest(
            [F.col("created_at"), F.col("id")],
            {"id": F.col("id"), "reason": F.col("reason"), "rejected_by": F.col("rejected_by"), "created_at": F.col("created_at")},
        ).alias("_r")
    ).select(
        "order_id",
        F.col("_r.id").alias("rejection_id"),
        F.col("_r.reason").alias("reason"),
        F.col("_r.rejected_by").alias("rejected_by"),
        F.col("_r.created_at").alias("created_at"),
    )


def latest_parcel(records: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Newest parcel per order by (created_at, id); null times rank lowest."""
    r = records_of(records, "parcel", order_ids)
    return r.groupBy("order_id").agg(
        latest(
            [F.col("created_at"), F.col("id")],
            {
                "id": F.col("id"),
                "shipping_carrier": F.col("shipping_carrier"),
                "parcel_number": F.col("parcel_number"),
                "created_at": F.col("created_at"),
            },
        ).alias("_r")
    ).select(
        "order_id",
        F.col("_r.id").alias("parcel_id"),
        F.col("_r.shipping_carrier").alias("shipping_carrier"),
        F.col("_r.parcel_number").alias("parcel_number"),
        F.col("_r.created_at").alias("created_at"),
    )


def order_slip(records: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """The lowest-id slip of each order and how many slips it has."""
    r = records_of(records, "slip", order_ids)
    return r.groupBy("order_id").agg(
        earliest([F.col("id")], {"image_url": F.col("image_url"), "file_path": F.col("file_path")}).alias("_s"),
        F.count(F.lit(1)).alias("slip_count"),
    ).select(
        "order_id",
        F.col("_s._k0").alias("slip_id"),
        F.col("_s.image_url").alias("image_url"),
        F.col("_s.file_path").alias("file_path"),
        "slip_count",
    )


def _sorted_attachments(c: Column) -> Column:
    empty = F.array().cast(f"array<{ATTACHMENT.simpleString()}>")
    sorted_ = F.array_sort(F.coalesce(c, empty))
    return F.transform(
        sorted_,
        lambda a: F.struct(a["file_url"].alias("file_url"), a["file_path"].alias("file_path"), a["media_type"].alias("media_type")),
    )


def order_problem(records: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """The lowest-id problem per order with attachments sorted by id ([] if none)."""
    r = records_of(records, "problem", order_ids)
    return r.groupBy("order_id").agg(
        earliest(
            [F.col("id")],
            {"problem_text": F.col("problem_text"), "created_at": F.col("created_at"), "attachments": F.col("attachments")},
        ).alias("_p")
    ).select(
        "order_id",
        F.col("_p._k0").alias("problem_id"),
        F.col("_p.problem_text").alias("problem_text"),
        F.col("_p.created_at").alias("created_at"),
        _sorted_attachments(F.col("_p.attachments")).alias("attachments"),
    )


def dedupe_logs(logs: DataFrame) -> DataFrame:
    """Audit rows once each (rows equal in id are copies), dealt by ``order_id`` for what follows."""
    return logs.repartition("order_id").dropDuplicates(["order_id", "id"])


def cancelled_by(
    logs: DataFrame,
    actions: tuple[str, ...] = ("ORDER_CANCEL", "ORDER_REJECT"),
    order_ids: DataFrame | None = None,
) -> DataFrame:
    """Who acted last among the given actions, labelled ADMIN, SYSTEM or USER.

    Action names are compared exactly, so ``ORDER_REJECT`` never matches the
    logged ``ORDER_REJECTED``.
    """
    lg = _keys(dedupe_logs(logs.where(F.col("action_type").isin(list(actions)))), order_ids, "order_id")
    return lg.groupBy("order_id").agg(
        latest([F.col("created_at"), F.col("id")], {"id": F.col("id"), "actor_name": F.col("actor_name")}).alias("_l")
    ).select(
        "order_id",
        F.col("_l.id").alias("log_id"),
        F.col("_l.actor_name").alias("actor_name"),
        actor_label(F.col("_l.actor_name")).alias("actor"),
    )


def _timeline_entries() -> Column:
    return sorted_list(
        [F.col("created_at"), F.col("id")],
        {
            "id": F.col("id"),
            "action_type": F.col("action_type"),
            "actor_name": F.col("actor_name"),
            "description": F.col("description"),
            "created_at": F.col("created_at"),
        },
    )


def order_timeline(logs: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Each order's audit entries, oldest first."""
    lg = _keys(dedupe_logs(logs), order_ids, "order_id")
    return lg.groupBy("order_id").agg(
        _timeline_entries().alias("entries"), F.count(F.lit(1)).alias("entry_count")
    )


# ---------------------------------------------------------------- documents


def _order_documents(
    lines: DataFrame, records: DataFrame, variants: DataFrame, products: DataFrame, order_ids: DataFrame | None
) -> DataFrame:
    """What the customer and the admin document share, and the order's ``user_id``."""
    base = order_documents_base(_keys(lines, order_ids, "order_id"), variants, products)
    rej = latest_rejection(records).select("order_id", F.col("reason").alias("_rej"))
    parcel = latest_parcel(records).select(
        "order_id",
        F.struct(F.col("shipping_carrier").alias("carrier"), F.col("parcel_number").alias("parcel_number")).alias("_parcel"),
    )
    # Flat columns here; the struct is built after the left join, where its
    # fields are nullable like the struct itself.
    problem = order_problem(records).select(
        "order_id",
        F.col("problem_text").alias("_p_text"),
        F.col("created_at").alias("_p_created"),
        F.col("attachments").alias("_p_attachments"),
        F.lit(True).alias("_has_problem"),
    )
    doc = base.join(rej, "order_id", "left").join(parcel, "order_id", "left").join(problem, "order_id", "left")
    status = F.col("_h.status")
    return doc.select(
        "order_id",
        F.col("_h.user_id").alias("user_id"),
        status.alias("status"),
        F.col("_h.ordered_at").alias("ordered_at"),
        F.col("_h.payment_method").alias("payment_method"),
        F.col("_h.shipping_method").alias("shipping_method"),
        F.col("_h.shipping_cost").alias("shipping_cost"),
        "items_total",
        total(F.col("items_total") + F.col("_h.shipping_cost")).alias("grand_total"),
        "item_count",
        _receiver().alias("receiver"),
        "items",
        F.when(status == "PENDING", F.col("_rej")).alias("rejection_reason"),
        F.when(status.isin("SHIPPING", "COMPLETE", "CANCEL"), F.col("_parcel")).alias("parcel"),
        F.when(
            (status == "CANCEL") & F.col("_has_problem"),
            F.struct(
                F.col("_p_text").alias("text"),
                F.col("_p_created").alias("created_at"),
                F.col("_p_attachments").alias("attachments"),
            ),
        ).alias("problem"),
    )


def order_detail(
    lines: DataFrame,
    records: DataFrame,
    logs: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    order_ids: DataFrame | None = None,
) -> DataFrame:
    """Customer order document with status-gated side records."""
    doc = _order_documents(lines, records, variants, products, order_ids).drop("user_id")
    canceller = cancelled_by(logs, actions=("ORDER_CANCEL",)).select("order_id", F.col("actor").alias("_cby"))
    return doc.join(canceller, "order_id", "left").select(
        *doc.columns, F.when(F.col("status") == "CANCEL", F.col("_cby")).alias("cancelled_by")
    )


def admin_order_detail(
    lines: DataFrame,
    records: DataFrame,
    logs: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    order_ids: DataFrame | None = None,
) -> DataFrame:
    """Admin order document: customer document plus user, slip and timeline."""
    doc = _order_documents(lines, records, variants, products, order_ids)
    slip = order_slip(records).select(
        "order_id", F.struct(F.col("image_url").alias("image_url"), F.col("file_path").alias("file_path")).alias("_slip")
    )
    timeline = order_timeline(logs).select("order_id", F.col("entries").alias("_tl"))
    empty_tl = F.array().cast(
        "array<struct<id:bigint,action_type:string,actor_name:string,description:string,created_at:timestamp_ntz>>"
    )
    return doc.join(slip, "order_id", "left").join(timeline, "order_id", "left").select(
        *doc.columns,
        F.when(F.col("status") != "PENDING", F.col("_slip")).alias("slip"),
        F.coalesce(F.col("_tl"), empty_tl).alias("timeline"),
    )


# ---------------------------------------------------------------- admin search


def _order_filter(status: str, search: str | None, start_date: str | None, end_date: str | None) -> Column:
    cond = F.lit(True)
    if status and status != "ALL":
        cond = cond & (F.col("status") == status)
    cond = cond & matches_any(search, [F.col("receiver_name"), F.col("order_id").cast("string")])
    if start_date:
        cond = cond & (F.col("ordered_at") >= ts_lit(f"{start_date} 00:00:00"))
    if end_date:
        cond = cond & (F.col("ordered_at") <= ts_lit(f"{end_date} 23:59:59"))
    return cond


def _admin_total() -> Column:
    qty = F.when(F.coalesce(F.col("quantity"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("quantity"))
    return F.sum(F.coalesce(F.col("price_snapshot"), F.lit(0)) * qty)


ORDER_SORTS = ("newest", "oldest", "price_asc", "price_desc")


def _order_sort(sort: str) -> list[Column]:
    if sort == "oldest":
        return [F.col("last_ordered_at").asc(), F.col("order_id").asc()]
    if sort == "price_asc":
        return [F.col("net_sum").asc_nulls_last(), F.col("order_id").asc()]
    if sort == "price_desc":
        return [F.col("net_sum").desc_nulls_first(), F.col("order_id").desc()]
    return [F.col("last_ordered_at").desc(), F.col("order_id").desc()]


def matching_orders(
    lines: DataFrame,
    status: str = "ALL",
    search: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """One row per order with a matching cleaned line, with its sort keys."""
    cleaned = clean_order_lines(lines).where(_order_filter(status, search, start_date, end_date))
    return cleaned.groupBy("order_id").agg(
        F.max("ordered_at").alias("last_ordered_at"),
        total(F.sum("net_total")).alias("net_sum"),
        earliest([F.col("id")], {"status": F.col("status"), "receiver_name": F.col("receiver_name"), "shipping_cost": F.col("shipping_cost")}).alias("_h"),
        _admin_total().alias("_items_value"),
    )


def search_orders(
    lines: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    status: str = "ALL",
    search: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    sort: str = "newest",
    page: int = 1,
    limit: int = 10,
) -> DataFrame:
    """One page of matching orders ranked by time or value, items nested.

    Orders are ranked first and only the page's orders are joined back to
    their lines (late materialisation); the page is at most ``limit`` rows,
    so broadcasting it is bounded.
    """
    if sort not in ORDER_SORTS:
        raise ValueError(f"unknown sort {sort!r}")
    orders = matching_orders(lines, status, search, start_date, end_date)
    paged = take_page(orders, _order_sort(sort), page, limit)
    page_keys = paged.select("order_id")
    items_src = with_live(
        clean_order_lines(lines.join(F.broadcast(page_keys), "order_id", "left_semi")), variants, products
    ).where(F.col("product_variants_id").isNotNull())
    items = items_src.groupBy("order_id").agg(
        sorted_list(
            [F.col("id")],
            {
                "id": F.col("id"),
                "variant_id": F.col("product_variants_id"),
                "product_name": F.col("product_name_snapshot"),
                "price": F.col("price_snapshot"),
                "quantity": F.col("quantity"),
                "line_total": F.col("net_total"),
                "image": F.col("live_image_url"),
            },
        ).alias("items")
    )
    empty = F.array().cast(
        "array<struct<id:bigint,variant_id:bigint,product_name:string,price:decimal(12,2),quantity:int,line_total:decimal(18,2),image:string>>"
    )
    return paged.join(F.broadcast(items), "order_id", "left").select(
        "rank",
        "order_id",
        F.col("_h.status").alias("status"),
        F.col("last_ordered_at").alias("ordered_at"),
        F.col("_h.receiver_name").alias("receiver_name"),
        "net_sum",
        total(F.col("_h.shipping_cost") + F.col("_items_value")).alias("total_price"),
        F.coalesce(F.col("items"), empty).alias("items"),
    )


def count_orders(
    lines: DataFrame,
    status: str = "ALL",
    search: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    page: int = 1,
    limit: int = 10,
) -> DataFrame:
    """Distinct matching orders, page count, and whether more pages follow."""
    cleaned = clean_order_lines(lines).where(_order_filter(status, search, start_date, end_date))
    n = cleaned.select("order_id").distinct().agg(F.count(F.lit(1)).alias("total"))
    return n.select(
        "total",
        ceil_div(F.col("total"), limit).alias("total_pages"),
        (F.col("total") > F.lit(page * limit)).alias("has_more"),
    )


def payment_review_queue(lines: DataFrame, records: DataFrame) -> DataFrame:
    """INSPECTING orders oldest first, with slip, receiver, items and total."""
    cleaned = clean_order_lines(lines).where(F.col("status") == "INSPECTING")
    agg = cleaned.groupBy("order_id").agg(
        earliest([F.col("id")], _header_fields()).alias("_h"),
        sorted_list(
            [F.col("id")],
            {"name": F.col("product_name_snapshot"), "price": F.col("price_snapshot"), "quantity": F.col("quantity")},
        ).alias("items"),
        _admin_total().alias("_value"),
    )
    slip = order_slip(records).select(
        "order_id", F.struct(F.col("image_url").alias("image_url"), F.col("file_path").alias("file_path")).alias("slip")
    )
    heads = order_heads(lines).where(F.col("status") == "INSPECTING").select("order_id", "ordered_at")
    places = global_rank(heads, [F.col("ordered_at").asc(), F.col("order_id").asc()], "position")
    return agg.join(slip, "order_id", "left").join(places.drop("ordered_at"), "order_id").select(
        "position",
        "order_id",
        F.col("_h.user_id").alias("user_id"),
        F.col("_h.ordered_at").alias("ordered_at"),
        _receiver().alias("receiver"),
        "slip",
        "items",
        total(F.col("_h.shipping_cost") + F.col("_value")).alias("total"),
    )


# ---------------------------------------------------------------- consistency checks


def order_status_conflicts(lines: DataFrame) -> DataFrame:
    """Orders whose lines carry two or more statuses, and the status kept."""
    per_status = (
        lines.select("order_id", "status", "id")
        .distinct()
        .groupBy("order_id", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per_status.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(status_rank("status").alias("r"), F.col("status"), F.col("n")))).alias("_s")
    ).where(F.size("_s") >= 2)
    return grouped.select(
        "order_id",
        F.transform("_s", lambda x: x["status"]).alias("statuses"),
        F.element_at("_s", -1)["status"].alias("kept_status"),
        F.aggregate(F.slice("_s", 1, F.size("_s") - 1), F.lit(0).cast("long"), lambda acc, x: acc + x["n"]).alias(
            "stale_lines"
        ),
    )


# Status each audit action leaves an order in.
ACTION_STATUS = {
    "ORDER_CREATED": "PENDING",
    "ORDER_REJECTED": "PENDING",
    "ORDER_PAID": "INSPECTING",
    "ORDER_APPROVE": "PACKING",
    "ORDER_SHIPPING": "SHIPPING",
    "ORDER_COMPLETE": "COMPLETE",
    "ORDER_CANCEL": "CANCEL",
}


def log_status_mismatch(lines: DataFrame, logs: DataFrame) -> DataFrame:
    """Orders whose latest audit action disagrees with their status, or have none."""
    status = order_status(lines).select("order_id", "status")
    last = dedupe_logs(logs).groupBy("order_id").agg(
        latest([F.col("created_at"), F.col("id")], {"action_type": F.col("action_type")}).alias("_l")
    ).select("order_id", F.col("_l.action_type").alias("last_action"))
    implied = F.create_map(*[x for k, v in ACTION_STATUS.items() for x in (F.lit(k), F.lit(v))])
    out = status.join(last, "order_id", "left").withColumn(
        "implied_status", F.when(F.col("last_action").isNotNull(), F.try_element_at(implied, F.col("last_action")))
    )
    return out.where(F.col("last_action").isNull() | ~F.col("implied_status").eqNullSafe(F.col("status"))).select(
        "order_id", "status", "last_action", "implied_status"
    )


def snapshot_order_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines with ``net_total`` recomputed as price x quantity."""
    return clean_order_lines(lines).withColumn(
        "net_total", total(F.col("price_snapshot") * F.col("quantity"))
    )


def completed_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """``id``, ``order_id`` and the given columns of the snapshot's COMPLETE lines.

    Rows equal in id and status are copies, so copies are found by narrow rows, without the
    texts of names and addresses.
    """
    needed = dict.fromkeys(["id", "order_id", "status", "price_snapshot", "quantity", *columns])
    narrow = lines.select(*[c for c in needed if c != "net_total"])
    return snapshot_order_lines(narrow).where(F.col("status") == "COMPLETE").select("id", "order_id", *columns)


def expired_orders(lines: DataFrame, as_of: str = "2026-07-01 00:00:00", hours: int = 24) -> DataFrame:
    """Orders still PENDING whose ordered_at is strictly before as_of - hours."""
    cutoff = ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    st = order_status(lines)
    return st.where((F.col("status") == "PENDING") & (F.col("ordered_at") < cutoff)).select(
        "order_id", "user_id", "ordered_at"
    )
