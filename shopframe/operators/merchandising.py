"""What to buy and what to suggest: restocking and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.columns import ts_lit
from shopframe.operators.orders import completed_lines, snapshot_order_lines


def restock_plan(
    lines: DataFrame, variants: DataFrame, products: DataFrame, as_of: str = "2026-07-01 00:00:00", days: int = 30
) -> DataFrame:
    """How long each active variant's stock lasts at the rate of the last ``days``, and how much to buy.

    Cancelled orders count as sold, since cancelling puts nothing back into stock.
    ``days_left`` is 0 without stock and null without sales. ``restock`` covers another
    period of the same length; negative stock is owed to customers and adds to it.
    """
    end = ts_lit(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    sold = (
        snapshot_order_lines(lines)
        .where((F.col("ordered_at") >= start) & (F.col("ordered_at") < end) & (F.col("quantity") > 0))
        .groupBy(F.col("product_variants_id").alias("product_variant_id"))
        .agg(F.sum("quantity").alias("units_sold"))
    )
    offered = variants.where("is_active").join(
        products.where("is_active").select(F.col("id").alias("product_id")), "product_id", "left_semi"
    )
    stock, units = F.col("stock_quantity"), F.col("units_sold")
    return (
        offered.select(F.col("id").alias("product_variant_id"), "product_id", "stock_quantity")
        .join(sold, "product_variant_id", "left")
        .withColumn("units_sold", F.coalesce(units, F.lit(0)).cast("long"))
        .withColumn(
            "days_left",
            F.when(stock <= 0, F.lit(0.0)).when(units > 0, stock.cast("double") * days / units),
        )
        .withColumn("restock", F.greatest(units - stock, F.lit(0)).cast("long"))
    )


def bought_together(lines: DataFrame, variants: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """For each active product, the ``top`` others found with it in the most completed orders.

    Each order's products are made distinct first. A pair is counted once, lower id first,
    and turned round only after counting, which halves the rows that are shuffled. Ties go
    to the lower id. Products never bought with another have no row.
    """
    product_of = variants.select(F.col("id").alias("product_variants_id"), "product_id").join(
        products.where("is_active").select(F.col("id").alias("product_id")), "product_id", "left_semi"
    )
    baskets = (
        completed_lines(lines, "product_variants_id")
        .join(product_of, "product_variants_id")
        .select("order_id", "product_id")
        .distinct()
    )
    pairs = (
        baskets.join(baskets.withColumnRenamed("product_id", "other_id"), "order_id")
        .where(F.col("product_id") < F.col("other_id"))
        .groupBy("product_id", "other_id")
        .agg(F.count("*").alias("orders"))
    )
    both = pairs.unionByName(pairs.select(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "orders"))
    best = Window.partitionBy("product_id").orderBy(F.col("orders").desc(), "other_id")
    return (
        both.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= top)
        .select("product_id", "position", "other_id", "orders")
    )
