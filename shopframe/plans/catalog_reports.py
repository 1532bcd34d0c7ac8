"""Ready-to-run catalogue and cart reports over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import catalog as op
from shopframe.sources.requests import json_requests, to_long
from shopframe.sources.tables import ShopTables


def search_products(spark: SparkSession, root: str, **params) -> DataFrame:
    t = ShopTables(spark, root)
    return op.search_products(t.products, t.variants, t.lookups, **params)


def count_products(spark: SparkSession, root: str, **params) -> DataFrame:
    t = ShopTables(spark, root)
    return op.count_products(t.products, t.variants, t.lookups, **params)


def product_colors(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.product_colors(t.variants, t.lookups)


def product_sizes(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.product_sizes(t.variants, t.lookups)


def product_gallery(spark: SparkSession, root: str) -> DataFrame:
    return op.product_gallery(ShopTables(spark, root).images)


def variant_matrix(spark: SparkSession, root: str, admin: bool = False) -> DataFrame:
    t = ShopTables(spark, root)
    return op.variant_matrix(t.variants, t.lookups, admin=admin)


def product_detail(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.product_detail(t.products, t.variants, t.images, t.lookups)


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.inventory_summary(t.products, t.variants, t.lookups)


def product_edit_view(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.product_edit_view(t.products, t.variants, t.images, t.lookups)


def checkout_variant_ids(requests: DataFrame) -> DataFrame:
    """Distinct integer variantId values in the items of readable checkout bodies."""
    items = json_requests(requests, ["checkout"]).select(F.explode_outer("j.items").alias("item"))
    return items.select(to_long(F.col("item.variantId")).alias("variant_id")).where(
        F.col("variant_id").isNotNull()
    ).distinct()


def resolve_variants(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.resolve_variants(checkout_variant_ids(t.requests), t.variants, t.products, t.lookups)


def stock_levels(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.stock_levels(t.carts.select("product_variant_id"), t.variants)


def reference_lists(spark: SparkSession, root: str) -> DataFrame:
    return op.reference_lists(ShopTables(spark, root).lookups)


def cart_contents(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.cart_contents(t.carts, t.variants, t.products, t.lookups)


# ---------------------------------------------------------------- SQL statements of the same results

SEARCH_PRODUCTS_SQL = """
WITH roll AS (
  SELECT product_id, min(price) AS price, CAST(sum(stock_quantity) AS BIGINT) AS total_stock
  FROM product_variants GROUP BY product_id),
m AS (
  SELECT p.id, p.product_name, r.price, coalesce(r.total_stock, 0) AS total_stock,
         c.name AS category, g.name AS gender
  FROM products p
  LEFT JOIN roll r ON r.product_id = p.id
  LEFT JOIN (SELECT * FROM catalog_lookups WHERE kind = 'category') c ON c.id = p.category_id
  LEFT JOIN (SELECT * FROM catalog_lookups WHERE kind = 'gender') g ON g.id = p.gender_id
  WHERE p.is_active)
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, *
FROM m ORDER BY id DESC LIMIT 12
"""

COUNT_PRODUCTS_SQL = """
SELECT count(*) AS total_items, CAST(ceil(count(*) / 12.0) AS BIGINT) AS total_pages
FROM products WHERE is_active
"""

INVENTORY_SUMMARY_SQL = """
WITH roll AS (
  SELECT product_id, min(price) AS min_price, max(price) AS max_price,
         CAST(sum(stock_quantity) AS BIGINT) AS total_stock
  FROM product_variants GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY p.id DESC) AS INTEGER) AS rank, p.id, p.product_name,
       p.image_url, p.file_path, c.name AS category, g.name AS gender, r.min_price, r.max_price,
       coalesce(r.total_stock, 0) AS total_stock,
       CASE WHEN NOT p.is_active THEN 'Inactive' WHEN coalesce(r.total_stock, 0) > 0 THEN 'Active'
            ELSE 'Out of Stock' END AS badge
FROM products p
LEFT JOIN roll r ON r.product_id = p.id
LEFT JOIN (SELECT * FROM catalog_lookups WHERE kind = 'category') c ON c.id = p.category_id
LEFT JOIN (SELECT * FROM catalog_lookups WHERE kind = 'gender') g ON g.id = p.gender_id
"""

RESOLVE_VARIANTS_SQL = """
WITH keys AS (
  SELECT DISTINCT CAST(json_extract(e, '$.variantId') AS BIGINT) AS variant_id
  FROM (SELECT unnest(json_extract(body, '$.items[*]')) AS e
        FROM (SELECT DISTINCT request_id, body FROM api_requests WHERE kind = 'checkout')
        WHERE json_valid(body) AND json_type(body) = 'OBJECT')
  WHERE json_type(json_extract(e, '$.variantId')) IN ('UBIGINT', 'BIGINT'))
SELECT v.id AS variant_id, v.product_id, p.product_name, v.price, v.stock_quantity,
       s.name AS size, c.name AS color, v.is_active AS variant_active, p.is_active AS product_active
FROM keys JOIN product_variants v ON v.id = keys.variant_id
JOIN products p ON p.id = v.product_id
LEFT JOIN (SELECT * FROM catalog_lookups WHERE kind = 'size') s ON s.id = v.size_id
LEFT JOIN (SELECT * FROM catalog_lookups WHERE kind = 'color') c ON c.id = v.color_id
"""

STOCK_LEVELS_SQL = """
SELECT k.variant_id, coalesce(v.stock_quantity, 0) AS stock_quantity, v.id IS NOT NULL AS known
FROM (SELECT DISTINCT product_variant_id AS variant_id FROM cart_lines) k
LEFT JOIN product_variants v ON v.id = k.variant_id
"""

REFERENCE_LISTS_SQL = """
SELECT kind, id, name, CASE WHEN kind = 'color' THEN hex_code END AS hex_code,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY id) AS INTEGER) AS position
FROM catalog_lookups
"""

CART_CONTENTS_SQL = """
SELECT c.user_id, c.id AS cart_item_id, p.id AS product_id, v.id AS variant_id, p.product_name,
       cat.name AS category, col.name AS color, sz.name AS size, v.price, p.description,
       p.image_url, c.quantity, v.stock_quantity,
       CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.created_at, c.id) AS INTEGER) AS position
FROM cart_lines c
JOIN product_variants v ON v.id = c.product_variant_id
JOIN (SELECT * FROM catalog_lookups WHERE kind = 'size') sz ON sz.id = v.size_id
JOIN (SELECT * FROM catalog_lookups WHERE kind = 'color') col ON col.id = v.color_id
JOIN products p ON p.id = v.product_id
JOIN (SELECT * FROM catalog_lookups WHERE kind = 'category') cat ON cat.id = p.category_id
"""

PRODUCT_COLORS_SQL = """
WITH pairs AS (
  SELECT DISTINCT v.product_id, c.name, c.hex_code AS code
  FROM product_variants v JOIN catalog_lookups c ON c.kind = 'color' AND c.id = v.color_id)
SELECT product_id, list({'name': name, 'code': code} ORDER BY name NULLS FIRST, code NULLS FIRST) AS colors
FROM pairs GROUP BY product_id
"""

PRODUCT_SIZES_SQL = """
WITH pairs AS (
  SELECT DISTINCT v.product_id, s.id, s.name
  FROM product_variants v JOIN catalog_lookups s ON s.kind = 'size' AND s.id = v.size_id)
SELECT product_id, list({'id': id, 'name': name} ORDER BY id) AS sizes,
       list(name ORDER BY id) AS size_names
FROM pairs GROUP BY product_id
"""

PRODUCT_GALLERY_SQL = """
SELECT product_id,
       list({'id': id, 'image_url': image_url, 'file_path': file_path, 'display_order': display_order}
            ORDER BY display_order, id) AS gallery
FROM product_images GROUP BY product_id
"""

VARIANT_MATRIX_SQL = """
SELECT v.product_id,
       list({'id': v.id, 'color': c.name, 'color_code': c.hex_code, 'size': s.name, 'price': v.price,
             'stock_quantity': v.stock_quantity, 'is_active': v.is_active} ORDER BY v.id) AS variants
FROM product_variants v
JOIN catalog_lookups c ON c.kind = 'color' AND c.id = v.color_id
JOIN catalog_lookups s ON s.kind = 'size' AND s.id = v.size_id
GROUP BY v.product_id
"""

PRODUCT_DETAIL_SQL = """
WITH lk AS (SELECT * FROM catalog_lookups),
price AS (SELECT product_id, min(price) AS price FROM product_variants GROUP BY product_id),
colors AS (
  SELECT product_id, list({'name': name, 'code': code} ORDER BY name NULLS FIRST, code NULLS FIRST) AS colors
  FROM (SELECT DISTINCT v.product_id, c.name, c.hex_code AS code
        FROM product_variants v JOIN lk c ON c.kind = 'color' AND c.id = v.color_id) GROUP BY product_id),
sizes AS (
  SELECT product_id, list(name ORDER BY id) AS sizes
  FROM (SELECT DISTINCT v.product_id, s.id, s.name
        FROM product_variants v JOIN lk s ON s.kind = 'size' AND s.id = v.size_id) GROUP BY product_id),
gallery AS (SELECT product_id, list(image_url ORDER BY display_order, id) AS gallery FROM product_images GROUP BY product_id),
variants AS (
  SELECT v.product_id,
         list({'id': v.id, 'color': c.name, 'color_code': c.hex_code, 'size': s.name, 'price': v.price,
               'stock_quantity': v.stock_quantity, 'is_active': v.is_active} ORDER BY v.id) AS variants
  FROM product_variants v JOIN lk c ON c.kind = 'color' AND c.id = v.color_id
  JOIN lk s ON s.kind = 'size' AND s.id = v.size_id GROUP BY v.product_id)
SELECT p.id, p.product_name, p.description, p.image_url, cat.name AS category, g.name AS gender, price.price,
       colors.colors, sizes.sizes, gallery.gallery, variants.variants
FROM products p
LEFT JOIN lk cat ON cat.kind = 'category' AND cat.id = p.category_id
LEFT JOIN lk g ON g.kind = 'gender' AND g.id = p.gender_id
LEFT JOIN price ON price.product_id = p.id
LEFT JOIN colors ON colors.product_id = p.id
LEFT JOIN sizes ON sizes.product_id = p.id
LEFT JOIN gallery ON gallery.product_id = p.id
LEFT JOIN variants ON variants.product_id = p.id
WHERE p.is_active
"""

PRODUCT_EDIT_VIEW_SQL = """
WITH lk AS (SELECT * FROM catalog_lookups),
gallery AS (
  SELECT product_id,
         list({'id': id, 'image_url': image_url, 'file_path': file_path, 'display_order': display_order}
              ORDER BY display_order, id) AS gallery
  FROM product_images GROUP BY product_id),
variants AS (
  SELECT v.product_id,
         list({'id': v.id, 'color_id': v.color_id, 'size_id': v.size_id, 'color': c.name, 'size': s.name,
               'price': v.price, 'stock_quantity': v.stock_quantity, 'is_active': v.is_active} ORDER BY v.id) AS variants
  FROM product_variants v
  LEFT JOIN lk c ON c.kind = 'color' AND c.id = v.color_id
  LEFT JOIN lk s ON s.kind = 'size' AND s.id = v.size_id
  GROUP BY v.product_id)
SELECT p.id, p.product_name, p.description, p.image_url, p.file_path, p.category_id, p.gender_id, p.is_active,
       gallery.gallery, variants.variants
FROM products p LEFT JOIN gallery ON gallery.product_id = p.id LEFT JOIN variants ON variants.product_id = p.id
"""
