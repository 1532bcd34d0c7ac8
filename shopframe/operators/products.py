"""Catalogue changes from the request log: new products, edits and deletions.

Acceptance of an edit or a delete depends only on stored rows (the product
must exist and every listed variant must be one of its own), never on the
order of requests. What the order decides is the final state, and each part
of it is the effect of one request:

* product fields come from the product's last accepted update, activity
  from its last update or delete;
* a stored variant takes its values from the last update that lists it, and
  is retired (stock 0, inactive) when a later update omits it or a delete
  follows; a variant inserted by an update is retired by any later event;
* a stored image disappears with the first update that deletes it; images
  added by an update are numbered after the highest display order left at
  that moment, which is a running maximum over the product's updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.ranking import assign_ids, max_id
from shopframe.sources.requests import dedupe_requests, json_requests, parse_bodies, to_bool, to_decimal, to_int, to_long

PRODUCT_FIELDS = [
    ("productName", "product_name", "string"),
    ("description", "description", "string"),
    ("imageUrl", "image_url", "string"),
    ("filePath", "file_path", "string"),
    ("categoryId", "category_id", "long"),
    ("genderId", "gender_id", "long"),
]


def _key() -> Column:
    return F.struct(F.col("ts").alias("ts"), F.col("request_id").alias("request_id"))


def _typed(c: Column, t: str) -> Column:
    return to_long(c) if t == "long" else c


def _variant_struct(e: Column) -> Column:
    return F.struct(
        to_long(e["colorId"]).alias("color_id"),
        to_long(e["sizeId"]).alias("size_id"),
        to_decimal(e["price"]).alias("price"),
        to_int(e["stockQuantity"]).alias("stock_quantity"),
        F.coalesce(to_bool(e["isActive"]), F.lit(True)).alias("is_active"),
    )


# ---------------------------------------------------------------- new products


def ingest_product_feed(
    requests: DataFrame, products: DataFrame, variants: DataFrame, images: DataFrame
) -> dict[str, DataFrame]:
    """Turn product_create requests into product, variant and image rows.

    Keys: ``report`` (one row per request), ``products``, ``variants`` and
    ``images`` (the new rows, with new ids above the current maxima).
    """
    raw = dedupe_requests(requests.where(F.col("kind") == "product_create"))
    parsed = parse_bodies(raw)
    n_variants = F.coalesce(F.size(F.col("j.variants")), F.lit(-1))
    reason = (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.col("j.variants").isNull() | (n_variants <= 0), F.lit("no_variants"))
    )
    decided = parsed.withColumn("reject_reason", reason)
    ok = decided.where(F.col("reject_reason").isNull())
    new_products = assign_ids(ok, [F.col("ts"), F.col("request_id")], max_id(products), "id").select(
        "id", "request_id", "ts",
        *[_typed(F.col(f"j.{k}"), t).alias(c) for k, c, t in PRODUCT_FIELDS],
        F.coalesce(to_bool(F.col("j.isActive")), F.lit(True)).alias("is_active"),
        F.col("j.variants").alias("_variants"),
        F.col("j.gallery").alias("_gallery"),
    )
    v = new_products.select(F.col("id").alias("product_id"), F.posexplode("_variants").alias("pos", "e"))
    new_variants = assign_ids(v, [F.col("product_id"), F.col("pos")], max_id(variants), "id").select(
        "id", "product_id", _variant_struct(F.col("e")).alias("v")
    ).select("id", "product_id", "v.color_id", "v.size_id", "v.price", "v.stock_quantity", "v.is_active")
    g = new_products.select(F.col("id").alias("product_id"), F.posexplode("_gallery").alias("pos", "e"))
    new_images = assign_ids(g, [F.col("product_id"), F.col("pos")], max_id(images), "id").select(
        "id", "product_id", F.col("e.imageUrl").alias("image_url"), F.col("e.filePath").alias("file_path"),
        (F.col("pos") + 1).cast("int").alias("display_order"),
    )
    stock = F.aggregate(
        F.coalesce(F.col("j.variants"), F.array().cast("array<struct<variantId:string,colorId:string,sizeId:string,price:string,stockQuantity:string,isActive:string>>")),
        F.lit(0).cast("long"),
        lambda acc, e: acc + F.coalesce(to_int(e["stockQuantity"]), F.lit(0)).cast("long"),
    )
    accepted_row = F.col("reject_reason").isNull()
    report = decided.select(
        "request_id",
        "reject_reason",
        F.when(accepted_row, F.col("j.productName")).alias("product_name"),
        F.when(accepted_row, F.size("j.variants")).cast("int").alias("variant_count"),
        F.when(accepted_row, F.coalesce(F.size("j.gallery"), F.lit(0))).cast("int").alias("image_count"),
        F.when(accepted_row, stock).alias("total_stock"),
    )
    product_rows = new_products.select(
        "id", "product_name", "description", "image_url", "file_path", "category_id", "gender_id", "is_active"
    )
    return {"report": report, "products": product_rows, "variants": new_variants, "images": new_images}


# ---------------------------------------------------------------- edits and deletions


def product_edit_decisions(requests: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """product_update and product_delete requests with ``reject_reason`` (null if applied)."""
    reqs = json_requests(requests, ["product_update", "product_delete"]).withColumn("_key", _key())
    reqs = reqs.withColumn("product_id", to_long(F.col("j.productId")))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    listed = reqs.where(F.col("kind") == "product_update").select(
        "request_id", "product_id", F.explode("j.variants").alias("e")
    ).select("request_id", "product_id", to_long(F.col("e.variantId")).alias("variant_id"), F.col("e.variantId").alias("_raw"))
    own = variants.select(F.col("id").alias("variant_id"), F.col("product_id").alias("_owner"))
    foreign = (
        listed.where(F.col("_raw").isNotNull())
        .join(own, "variant_id", "left")
        .where(~F.col("_owner").eqNullSafe(F.col("product_id")))
        .select("request_id")
        .distinct()
        .withColumn("_foreign", F.lit(True))
    )
    d = reqs.join(known, "product_id", "left").join(foreign, "request_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("not_found")).when(F.col("_foreign"), F.lit("foreign_variant"))
    return d.withColumn("reject_reason", reason).drop("_known", "_foreign")


def stock_settings(decisions: DataFrame, variants: DataFrame) -> DataFrame:
    """What every applied edit and deletion sets its product's stored variants to: variant_id, ts, request_id, setting.

    A setting is the variant's stock and price from then on. An edit sets both for the variants it
    lists; the stock of all others becomes 0 and their price stays.
    """
    ok = decisions.where(F.col("reject_reason").isNull())
    listed = ok.where(F.col("kind") == "product_update").select("request_id", F.posexplode("j.variants").alias("pos", "e"))
    listed = listed.groupBy("request_id", to_long(F.col("e.variantId")).alias("variant_id")).agg(
        F.max_by(_variant_struct(F.col("e")), "pos").alias("v")
    )
    rows = variants.select(F.col("id").alias("variant_id"), "product_id", F.col("price").alias("stored_price")).join(ok.select("request_id", "ts", "product_id"), "product_id")
    so_far = Window.partitionBy("variant_id").orderBy("ts", "request_id")
    price = F.last(F.when(F.col("v").isNotNull(), F.struct(F.col("v.price").alias("price"))), ignorenulls=True).over(so_far)
    return (
        rows.join(listed, ["request_id", "variant_id"], "left")
        .withColumn("_price", F.coalesce(price, F.struct(F.col("stored_price").alias("price"))))
        .select(
            "variant_id", "ts", "request_id",
            F.struct(F.coalesce("v.stock_quantity", F.lit(0)).alias("stock"), F.col("_price.price").alias("price")).alias("setting"),
        )
    )


def apply_product_edits(
    requests: DataFrame, products: DataFrame, variants: DataFrame, images: DataFrame
) -> dict[str, DataFrame]:
    """Apply edits and deletions. Keys: products, variants, images, refused, freed, report."""
    d = product_edit_decisions(requests, products, variants)
    ok = d.where(F.col("reject_reason").isNull())
    updates = ok.where(F.col("kind") == "product_update")
    events = ok.select("product_id", "_key", "kind")
    last_event = events.groupBy("product_id").agg(F.max_by("kind", "_key").alias("_last_kind"), F.max("_key").alias("_last_key"))

    # Products: fields from the last update, activity from the last event.
    last_update = updates.groupBy("product_id").agg(
        F.max_by(
            F.struct(
                *[_typed(F.col(f"j.{k}"), t).alias(c) for k, c, t in PRODUCT_FIELDS],
                F.coalesce(to_bool(F.col("j.isActive")), F.lit(True)).alias("is_active"),
            ),
            F.col("_key"),
        ).alias("_u")
    )
    p = products.withColumnRenamed("id", "product_id").join(last_update, "product_id", "left").join(last_event, "product_id", "left")
    new_products = p.select(
        F.col("product_id").alias("id"),
        *[F.when(F.col("_u").isNotNull(), F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c) for _, c, _ in PRODUCT_FIELDS],
        F.when(F.col("_last_kind") == "product_delete", F.lit(False))
        .when(F.col("_last_kind") == "product_update", F.col("_u.is_active"))
        .otherwise(F.col("is_active"))
        .alias("is_active"),
    )

    # Variants listed by updates, with their values.
    listed = updates.select("product_id", "_key", F.posexplode("j.variants").alias("pos", "e")).select(
        "product_id", "_key", "pos", to_long(F.col("e.variantId")).alias("variant_id"), _variant_struct(F.col("e")).alias("v")
    )
    stored_listing = listed.where(F.col("variant_id").isNotNull()).groupBy("variant_id").agg(
        F.max_by("v", "_key").alias("_lv"), F.max("_key").alias("_lk")
    )
    v = variants.join(stored_listing.withColumnRenamed("variant_id", "id"), "id", "left").join(
        last_event, "product_id", "left"
    )
    listed_last = F.col("_lk").isNotNull() & (F.col("_lk") == F.col("_last_key"))
    touched = F.col("_last_key").isNotNull()
    retired = touched & ~listed_last
    stored_variants = v.select(
        "id", "product_id",
        F.when(F.col("_lv").isNotNull(), F.col("_lv.color_id")).otherwise(F.col("color_id")).alias("color_id"),
        F.when(F.col("_lv").isNotNull(), F.col("_lv.size_id")).otherwise(F.col("size_id")).alias("size_id"),
        F.when(F.col("_lv").isNotNull(), F.col("_lv.price")).otherwise(F.col("price")).alias("price"),
        F.when(retired, F.lit(0)).when(F.col("_lv").isNotNull(), F.col("_lv.stock_quantity")).otherwise(F.col("stock_quantity")).alias("stock_quantity"),
        F.when(retired, F.lit(False)).when(F.col("_lv").isNotNull(), F.col("_lv.is_active")).otherwise(F.col("is_active")).alias("is_active"),
    )
    inserted = listed.where(F.col("variant_id").isNull()).join(last_event, "product_id")
    inserted = assign_ids(inserted, [F.col("_key"), F.col("pos")], max_id(variants), "id").select(
        "id", "product_id", "v.color_id", "v.size_id", "v.price",
        F.when(F.col("_key") != F.col("_last_key"), F.lit(0)).otherwise(F.col("v.stock_quantity")).alias("stock_quantity"),
        F.when(F.col("_key") != F.col("_last_key"), F.lit(False)).otherwise(F.col("v.is_active")).alias("is_active"),
    )
    new_variants = stored_variants.unionByName(inserted)

    # Gallery: deletions by id (first update wins), additions after the running maximum.
    deletions = updates.select("product_id", "_key", "request_id", F.explode("j.deletedGalleryIds").alias("_gid")).select(
        "product_id", "_key", "request_id", to_long(F.col("_gid")).alias("image_id")
    )
    first_deletion = images.select(F.col("id").alias("image_id"), "product_id", "display_order", "file_path").join(
        deletions, ["image_id", "product_id"]
    ).groupBy("image_id", "product_id", "display_order", "file_path").agg(F.min("_key").alias("_del_key"))
    kept_images = images.join(first_deletion.select(F.col("image_id").alias("id")), "id", "left_anti")
    # Numbering of added images. Let M_i be the highest stored display_order
    # left after update i's deletions (it only falls) and S_i the number of
    # images added by earlier updates. Until the first update that adds,
    # base_i = M_i; from then on the added images are always the highest, so
    # base_i = M_first + S_i. Both come from ordered windows over a per-product
    # timeline of deletions and updates, with no pairing of updates and images.
    upd = updates.select(
        "product_id", "_key",
        F.coalesce(F.size("j.newGallery"), F.lit(0)).alias("_adds"),
        F.col("j.newGallery").alias("_new"),
    )
    never_deleted = kept_images.groupBy("product_id").agg(F.max("display_order").alias("_kept_max"))
    timeline = first_deletion.select(
        "product_id", F.col("_del_key").alias("_key"), F.lit(0).alias("_type"),
        F.col("display_order").alias("_order"), F.lit(0).alias("_adds"),
    ).unionByName(
        upd.select("product_id", "_key", F.lit(1).alias("_type"), F.lit(None).cast("int").alias("_order"), "_adds")
    )
    later = Window.partitionBy("product_id").orderBy("_key", "_type").rowsBetween(1, Window.unboundedFollowing)
    earlier = Window.partitionBy("product_id").orderBy("_key", "_type").rowsBetween(Window.unboundedPreceding, -1)
    steps = timeline.select(
        "product_id", "_key", "_type", "_adds",
        F.max("_order").over(later).alias("_deleted_later_max"),
        F.coalesce(F.sum("_adds").over(earlier), F.lit(0)).alias("_added_before"),
    ).where(F.col("_type") == 1).join(never_deleted, "product_id", "left").withColumn(
        "_m", F.coalesce(F.greatest(F.col("_kept_max"), F.col("_deleted_later_max")), F.lit(0))
    )
    first_add = steps.where(F.col("_adds") > 0).groupBy("product_id").agg(F.min_by("_m", "_key").alias("_m_first"))
    bases = steps.join(first_add, "product_id", "left").select(
        "product_id", "_key",
        F.when(F.col("_added_before") == 0, F.col("_m"))
        .otherwise(F.col("_m_first") + F.col("_added_before"))
        .cast("int")
        .alias("base"),
    )
    added = upd.join(bases, ["product_id", "_key"]).select(
        "product_id", "_key", "base", F.posexplode(F.col("_new")).alias("pos", "e")
    )
    added = assign_ids(added, [F.col("_key"), F.col("pos")], max_id(images), "id").select(
        "id", "product_id", F.col("e.imageUrl").alias("image_url"), F.col("e.filePath").alias("file_path"),
        (F.col("base") + F.col("pos") + 1).cast("int").alias("display_order"),
    )
    new_images = kept_images.unionByName(added)

    # Freed files: replaced covers and deleted gallery images.
    covers = updates.select("product_id", "_key", "request_id", F.col("j.filePath").alias("_new_path"))
    history = products.select(F.col("id").alias("product_id"), F.col("file_path").alias("_new_path")).withColumn(
        "_key", F.struct(F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("long").alias("request_id"))
    ).withColumn("request_id", F.lit(None).cast("long"))
    chain = history.unionByName(covers)
    # Each update's cover against the cover before it (stored, or the previous update's).
    prev = Window.partitionBy("product_id").orderBy(F.col("_key").asc_nulls_first())
    cover_steps = chain.withColumn("_old_path", F.lag("_new_path").over(prev)).where(F.col("request_id").isNotNull())
    freed_covers = cover_steps.where(
        F.col("_old_path").isNotNull() & ~F.col("_old_path").eqNullSafe(F.col("_new_path"))
    ).select(
        F.col("_old_path").alias("file_path"), F.lit("cover").alias("source"),
        F.col("_key.ts").alias("ts"), F.col("request_id"),
    )
    freed_gallery = first_deletion.where(F.col("file_path").isNotNull()).select(
        "file_path", F.lit("gallery").alias("source"), F.col("_del_key.ts").alias("ts"),
        F.col("_del_key.request_id").alias("request_id"),
    )
    freed = freed_covers.unionByName(freed_gallery)

    named = ok.select("product_id").distinct()
    active_v = new_variants.where(F.col("is_active"))
    report = (
        new_products.withColumnRenamed("id", "product_id").join(named, "product_id", "left_semi")
        .join(active_v.groupBy("product_id").agg(
            F.count(F.lit(1)).cast("int").alias("active_variants"),
            F.sum("stock_quantity").cast("long").alias("total_stock"),
        ), "product_id", "left")
        .join(new_images.groupBy("product_id").agg(
            F.count(F.lit(1)).cast("int").alias("image_count"), F.max("display_order").alias("max_display_order")
        ), "product_id", "left")
        .select(
            "product_id", "is_active",
            F.coalesce(F.col("active_variants"), F.lit(0)).alias("active_variants"),
            F.coalesce(F.col("total_stock"), F.lit(0).cast("long")).alias("total_stock"),
            F.coalesce(F.col("image_count"), F.lit(0)).alias("image_count"),
            "max_display_order",
        )
    )
    refused = d.where(F.col("reject_reason").isNotNull()).select("request_id", "kind", "product_id", "reject_reason")
    return {
        "products": new_products, "variants": new_variants, "images": new_images,
        "refused": refused, "freed": freed, "report": report,
    }
