"""Catalogue reads: search, facets, per-product child lists and stock roll-ups.

Children (variants, images, colours, sizes) are aggregated per product
before they meet the product table, so fan-out never multiplies totals.
The lookup table is a fixed set of a few dozen rows; it is the only input
broadcast by hint. Products and variants grow with the data and are left to
adaptive execution, which broadcasts them only when their measured size is
under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.columns import ceil_div, matches_any
from shopframe.functions.nesting import sorted_list
from shopframe.functions.ranking import global_rank, take_page
from shopframe.functions.scan import keyed_position

PRODUCT_SORTS = ("newest", "oldest", "price_asc", "price_desc")


def _keys(df: DataFrame, ids: DataFrame | None, key: str) -> DataFrame:
    if ids is None:
        return df
    keys = ids.select(F.col(ids.columns[0]).alias(key)).distinct()
    return df.join(keys, key, "left_semi")


def lookup(lookups: DataFrame, kind: str, prefix: str) -> DataFrame:
    """Rows of one lookup kind as ``{prefix}_id``, ``{prefix}`` (name) and ``{prefix}_code``."""
    return lookups.where(F.col("kind") == kind).select(
        F.col("id").alias(f"{prefix}_id"),
        F.col("name").alias(prefix),
        F.col("hex_code").alias(f"{prefix}_code"),
    )


def with_product_facets(products: DataFrame, lookups: DataFrame) -> DataFrame:
    """Products with category and gender names (null when unset or unknown)."""
    cat = lookup(lookups, "category", "category").drop("category_code")
    gen = lookup(lookups, "gender", "gender").drop("gender_code")
    return products.join(cat, "category_id", "left").join(gen, "gender_id", "left")


# ---------------------------------------------------------------- search


def _variant_rollup(variants: DataFrame, lookups: DataFrame, size: str | None) -> DataFrame:
    v = variants
    if size is not None and size != "All":
        sizes = lookup(lookups, "size", "size").where(F.col("size") == size).select("size_id")
        v = v.join(sizes, "size_id", "left_semi")
    return v.groupBy("product_id").agg(
        F.min("price").alias("price"),
        F.sum("stock_quantity").cast("long").alias("total_stock"),
    )


def matching_products(
    products: DataFrame,
    variants: DataFrame,
    lookups: DataFrame,
    search: str | None = None,
    category: str | None = None,
    gender: str | None = None,
    size: str | None = None,
    min_price=None,
    max_price=None,
) -> DataFrame:
    """Active products matching the text and facets, after the price bounds."""
    p = with_product_facets(products.where(F.col("is_active")), lookups)
    p = p.where(matches_any(search, [F.col("product_name"), F.col("description")]))
    if category is not None and category != "All":
        p = p.where(F.col("category") == category)
    if gender is not None and gender != "All":
        p = p.where(F.col("gender") == gender)
    roll = _variant_rollup(variants, lookups, size)
    sized = size is not None and size != "All"
    p = p.join(roll, p.id == roll.product_id, "inner" if sized else "left").drop("product_id")
    if min_price is not None:
        p = p.where(F.col("price") >= F.lit(min_price).cast("decimal(12,2)"))
    if max_price is not None:
        p = p.where(F.col("price") <= F.lit(max_price).cast("decimal(12,2)"))
    return p.withColumn("total_stock", F.coalesce(F.col("total_stock"), F.lit(0).cast("long")))


def _product_sort(sort: str) -> list[Column]:
    if sort == "oldest":
        return [F.col("id").asc()]
    if sort == "price_asc":
        return [F.col("price").asc_nulls_last(), F.col("id").desc()]
    if sort == "price_desc":
        return [F.col("price").desc_nulls_first(), F.col("id").desc()]
    return [F.col("id").desc()]


def search_products(
    products: DataFrame,
    variants: DataFrame,
    lookups: DataFrame,
    search: str | None = None,
    category: str | None = None,
    gender: str | None = None,
    size: str | None = None,
    min_price=None,
    max_price=None,
    sort: str = "newest",
    page: int = 1,
    limit: int = 12,
) -> DataFrame:
    """One page of the catalogue search with rank over all matches."""
    if sort not in PRODUCT_SORTS:
        raise ValueError(f"unknown sort {sort!r}")
    m = matching_products(products, variants, lookups, search, category, gender, size, min_price, max_price)
    return take_page(m, _product_sort(sort), page, limit).select(
        "rank", "id", "product_name", "price", "total_stock", "category", "gender"
    )


def count_products(
    products: DataFrame,
    variants: DataFrame,
    lookups: DataFrame,
    search: str | None = None,
    category: str | None = None,
    gender: str | None = None,
    size: str | None = None,
    min_price=None,
    max_price=None,
    limit: int = 12,
) -> DataFrame:
    """Number of matching products and pages."""
    m = matching_products(products, variants, lookups, search, category, gender, size, min_price, max_price)
    n = m.agg(F.count(F.lit(1)).alias("total_items"))
    return n.select("total_items", ceil_div(F.col("total_items"), limit).alias("total_pages"))


# ---------------------------------------------------------------- per-product children


def product_colors(variants: DataFrame, lookups: DataFrame, product_ids: DataFrame | None = None) -> DataFrame:
    """Distinct (name, code) colours per product, sorted by name then code."""
    colors = lookup(lookups, "color", "color")
    v = _keys(variants, product_ids, "product_id").join(colors, "color_id")
    pairs = v.select("product_id", F.col("color").alias("name"), F.col("color_code").alias("code")).distinct()
    return pairs.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "code"))).alias("colors")
    )


def product_sizes(variants: DataFrame, lookups: DataFrame, product_ids: DataFrame | None = None) -> DataFrame:
    """Distinct (id, name) sizes per product in size-id order, and the names alone."""
    sizes = lookup(lookups, "size", "size").drop("size_code")
    v = _keys(variants, product_ids, "product_id").join(sizes, "size_id")
    pairs = v.select("product_id", F.col("size_id").alias("id"), F.col("size").alias("name")).distinct()
    agg = pairs.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("id", "name"))).alias("sizes"))
    return agg.select("product_id", "sizes", F.transform("sizes", lambda s: s["name"]).alias("size_names"))


def product_gallery(images: DataFrame, product_ids: DataFrame | None = None) -> DataFrame:
    """Images per product in (display_order, id) order, admin form."""
    im = _keys(images, product_ids, "product_id")
    return im.groupBy("product_id").agg(
        sorted_list(
            [F.col("display_order"), F.col("id")],
            {
                "id": F.col("id"),
                "image_url": F.col("image_url"),
                "file_path": F.col("file_path"),
                "display_order": F.col("display_order"),
            },
        ).alias("gallery")
    )


def variant_matrix(
    variants: DataFrame, lookups: DataFrame, admin: bool = False, product_ids: DataFrame | None = None
) -> DataFrame:
    """Variants per product in id order; the shop form needs a known colour and size."""
    how = "left" if admin else "inner"
    colors = lookup(lookups, "color", "color")
    sizes = lookup(lookups, "size", "size").drop("size_code")
    v = _keys(variants, product_ids, "product_id").join(colors, "color_id", how).join(sizes, "size_id", how)
    return v.groupBy("product_id").agg(
        sorted_list(
            [F.col("id")],
            {
                "id": F.col("id"),
                "color": F.col("color"),
                "color_code": F.col("color_code"),
                "size": F.col("size"),
                "price": F.col("price"),
                "stock_quantity": F.col("stock_quantity"),
                "is_active": F.col("is_active"),
            },
        ).alias("variants")
    )


def product_detail(
    products: DataFrame,
    variants: DataFrame,
    images: DataFrame,
    lookups: DataFrame,
    product_ids: DataFrame | None = None,
) -> DataFrame:
    """Detail document per active product; missing children give null arrays."""
    p = with_product_facets(_keys(products, product_ids, "id").where(F.col("is_active")), lookups)
    price = variants.groupBy("product_id").agg(F.min("price").alias("price"))
    colors = product_colors(variants, lookups)
    sizes = product_sizes(variants, lookups).select("product_id", F.col("size_names").alias("sizes"))
    gallery = product_gallery(images).select(
        "product_id", F.transform("gallery", lambda g: g["image_url"]).alias("gallery")
    )
    shop_variants = variant_matrix(variants, lookups, admin=False)
    doc = p
    for child in (price, colors, sizes, gallery, shop_variants):
        doc = doc.join(child.withColumnRenamed("product_id", "id"), "id", "left")
    return doc.select(
        "id", "product_name", "description", "image_url", "category", "gender", "price",
        "colors", "sizes", "gallery", "variants",
    )


def inventory_summary(products: DataFrame, variants: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every product with price range, total stock and a status badge, newest first."""
    roll = variants.groupBy("product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("stock_quantity").cast("long").alias("total_stock"),
    )
    p = with_product_facets(products, lookups).join(roll.withColumnRenamed("product_id", "id"), "id", "left")
    p = p.withColumn("total_stock", F.coalesce(F.col("total_stock"), F.lit(0).cast("long"))).withColumn(
        "badge",
        F.when(~F.col("is_active"), F.lit("Inactive"))
        .when(F.col("total_stock") > 0, F.lit("Active"))
        .otherwise(F.lit("Out of Stock")),
    )
    return p.join(global_rank(products.select("id"), [F.col("id").desc()], "rank"), "id").select(
        "rank", "id", "product_name", "image_url", "file_path", "category", "gender",
        "min_price", "max_price", "total_stock", "badge",
    )


def product_edit_view(
    products: DataFrame,
    variants: DataFrame,
    images: DataFrame,
    lookups: DataFrame,
    product_ids: DataFrame | None = None,
) -> DataFrame:
    """Admin edit form: raw product, admin gallery and all variants."""
    p = _keys(products, product_ids, "id")
    gallery = product_gallery(images)
    colors = lookup(lookups, "color", "color")
    sizes = lookup(lookups, "size", "size").drop("size_code")
    v = variants.join(colors, "color_id", "left").join(sizes, "size_id", "left")
    all_variants = v.groupBy("product_id").agg(
        sorted_list(
            [F.col("id")],
            {
                "id": F.col("id"),
                "color_id": F.col("color_id"),
                "size_id": F.col("size_id"),
                "color": F.col("color"),
                "size": F.col("size"),
                "price": F.col("price"),
                "stock_quantity": F.col("stock_quantity"),
                "is_active": F.col("is_active"),
            },
        ).alias("variants")
    )
    doc = p.join(gallery.withColumnRenamed("product_id", "id"), "id", "left").join(
        all_variants.withColumnRenamed("product_id", "id"), "id", "left"
    )
    return doc.select(
        "id", "product_name", "description", "image_url", "file_path", "category_id", "gender_id",
        "is_active", "gallery", "variants",
    )


def resolve_variants(
    variant_ids: DataFrame, variants: DataFrame, products: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Current price, stock, names and activity for each asked-for variant id."""
    keys = variant_ids.select(F.col(variant_ids.columns[0]).alias("id")).distinct()
    v = variants.join(keys, "id", "left_semi")
    p = products.select(
        F.col("id").alias("product_id"), "product_name", F.col("is_active").alias("product_active")
    )
    colors = lookup(lookups, "color", "color").drop("color_code")
    sizes = lookup(lookups, "size", "size").drop("size_code")
    out = v.join(p, "product_id").join(sizes, "size_id", "left").join(colors, "color_id", "left")
    return out.select(
        F.col("id").alias("variant_id"), "product_id", "product_name", "price", "stock_quantity",
        "size", "color", F.col("is_active").alias("variant_active"), "product_active",
    )


def stock_levels(variant_ids: DataFrame, variants: DataFrame) -> DataFrame:
    """Stock per asked-for variant, 0 (and not known) when it no longer exists."""
    keys = variant_ids.select(F.col(variant_ids.columns[0]).alias("variant_id")).distinct()
    v = variants.select(F.col("id").alias("variant_id"), "stock_quantity", F.lit(True).alias("_known"))
    out = keys.join(v, "variant_id", "left")
    return out.select(
        "variant_id",
        F.coalesce(F.col("stock_quantity"), F.lit(0)).alias("stock_quantity"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def reference_lists(lookups: DataFrame) -> DataFrame:
    """Colour, size, gender and category lists with their position by id.

    The lookup table is fixed and tiny, so a window per kind is cheap.
    """
    w = Window.partitionBy("kind").orderBy("id")
    return lookups.select(
        "kind", "id", "name",
        F.when(F.col("kind") == "color", F.col("hex_code")).alias("hex_code"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def cart_contents(
    carts: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    lookups: DataFrame,
    user_ids: DataFrame | None = None,
) -> DataFrame:
    """Cart lines with product, category, colour, size, price and stock, oldest first.

    A line shows only when its variant has a known colour and size and its
    product a known category.
    """
    c = _keys(carts, user_ids, "user_id")
    v = variants.select(
        F.col("id").alias("variant_id"), "product_id", "color_id", "size_id", "price", "stock_quantity"
    )
    v = v.join(lookup(lookups, "color", "color").drop("color_code"), "color_id").join(
        lookup(lookups, "size", "size").drop("size_code"), "size_id"
    )
    p = products.select(
        F.col("id").alias("product_id"), "product_name", "description", "image_url", "category_id"
    ).join(lookup(lookups, "category", "category").drop("category_code"), "category_id")
    goods = v.join(p, "product_id")
    # Cart lines are numbered before names and descriptions join them.
    shown = c.join(goods.select(F.col("variant_id").alias("product_variant_id")), "product_variant_id", "left_semi")
    shown = keyed_position(shown, "user_id", ["created_at", "id"])
    return shown.join(goods, shown.product_variant_id == goods.variant_id).select(
        "user_id",
        F.col("id").alias("cart_item_id"),
        "product_id", "variant_id", "product_name", "category", "color", "size", "price",
        "description", "image_url", "quantity", "stock_quantity", "position",
    )
