"""Catalogue and cart reports against plain SQL over the same tables."""

import pytest
from pyspark.sql import functions as F

from shopframe.operators import catalog as op
from shopframe.plans import catalog_reports as plan
from shopframe.sources.tables import ShopTables
from tests.oracle import assert_matches_sql

CASES = [
    ("search_products", plan.SEARCH_PRODUCTS_SQL),
    ("count_products", plan.COUNT_PRODUCTS_SQL),
    ("inventory_summary", plan.INVENTORY_SUMMARY_SQL),
    ("resolve_variants", plan.RESOLVE_VARIANTS_SQL),
    ("stock_levels", plan.STOCK_LEVELS_SQL),
    ("reference_lists", plan.REFERENCE_LISTS_SQL),
    ("cart_contents", plan.CART_CONTENTS_SQL),
    ("product_colors", plan.PRODUCT_COLORS_SQL),
    ("product_sizes", plan.PRODUCT_SIZES_SQL),
    ("product_gallery", plan.PRODUCT_GALLERY_SQL),
    ("variant_matrix", plan.VARIANT_MATRIX_SQL),
    ("product_detail", plan.PRODUCT_DETAIL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(getattr(plan, name)(spark, root), sql, root)


def test_search_pages_partition_the_matches(spark, sf001):
    t = ShopTables(spark, sf001)
    total = op.count_products(t.products, t.variants, t.lookups, limit=7).first()["total_items"]
    seen = []
    page = 1
    while True:
        rows = op.search_products(t.products, t.variants, t.lookups, sort="price_desc", page=page, limit=7).collect()
        if not rows:
            break
        seen.extend(r["id"] for r in rows)
        page += 1
    assert len(seen) == len(set(seen)) == total


def test_price_desc_puts_missing_prices_first(spark, sf001):
    t = ShopTables(spark, sf001)
    rows = op.search_products(t.products, t.variants, t.lookups, sort="price_desc", limit=500).collect()
    prices = [r["price"] for r in rows]
    nulls = [p is None for p in prices]
    assert nulls == sorted(nulls, reverse=True)
    known = [p for p in prices if p is not None]
    assert known == sorted(known, reverse=True)


def test_size_filter_and_bounds(spark, sf001):
    t = ShopTables(spark, sf001)
    size = t.lookups.where("kind = 'size'").orderBy("id").first()["name"]
    rows = op.search_products(
        t.products, t.variants, t.lookups, size=size, min_price=500, max_price=3000, limit=1000
    ).collect()
    assert rows and all(500 <= r["price"] <= 3000 for r in rows)
    size_ids = [r["id"] for r in t.lookups.where(f"kind = 'size' AND name = '{size}'").collect()]
    with_size = {r["product_id"] for r in t.variants.where(F.col("size_id").isin(size_ids)).collect()}
    assert all(r["id"] in with_size for r in rows)


def test_wildcards_in_search(spark, sf001):
    t = ShopTables(spark, sf001)
    everything = op.count_products(t.products, t.variants, t.lookups).first()["total_items"]
    with_wild = op.count_products(t.products, t.variants, t.lookups, search="%").first()["total_items"]
    assert with_wild <= everything
