"""Management reports: monthly sales per category, customers who return, and time spent in each order status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.operators.orders import completed_lines

#: Order status that each audit action starts.
STATUS_AFTER = {
    "ORDER_CREATED": "PENDING",
    "ORDER_REJECTED": "PENDING",
    "ORDER_PAID": "INSPECTING",
    "ORDER_APPROVE": "PACKING",
    "ORDER_SHIPPING": "SHIPPING",
    "ORDER_COMPLETE": "COMPLETE",
    "ORDER_CANCEL": "CANCEL",
}


def _month(column: str):
    return F.trunc(F.col(column).cast("date"), "month").alias("month")


def monthly_sales(lines: DataFrame, variants: DataFrame, products: DataFrame, lookups: DataFrame) -> DataFrame:
    """Completed orders, units and revenue (without shipping) per month and product category.

    Lines whose variant, product or category is unknown form one row per month with a
    null category. Null quantities and totals count as 0.
    """
    categories = lookups.where(F.col("kind") == "category").select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    catalog = (
        variants.select(F.col("id").alias("product_variants_id"), "product_id")
        .join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id")
        .join(categories.dropDuplicates(["category_id"]), "category_id")
        .drop("product_id")
    )
    return (
        completed_lines(lines, "product_variants_id", "ordered_at", "quantity", "net_total")
        .join(catalog, "product_variants_id", "left")
        .groupBy(_month("ordered_at"), "category_id", "category")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.sum(F.coalesce("quantity", F.lit(0))).alias("units"),
            F.sum(F.coalesce("net_total", F.lit(0))).cast("decimal(28,2)").alias("revenue"),
        )
    )


def order_stage_times(logs: DataFrame) -> DataFrame:
    """Per month and status: stays begun, those still open, and the mean hours of the ended ones.

    Every audit row begins a stay in the status its action implies; the order's next row
    ends it. Repeated rows count once, and one shuffle by order serves both steps.
    """
    status = F.create_map(*[F.lit(x) for pair in STATUS_AFTER.items() for x in pair])
    following = F.lead("created_at").over(Window.partitionBy("order_id").orderBy("created_at", "id"))
    stays = (
        logs.where(F.col("action_type").isin(*STATUS_AFTER))
        .select("order_id", "id", "created_at", status[F.col("action_type")].alias("status"))
        .repartition("order_id")
        .dropDuplicates(["order_id", "id"])
        .withColumn("_end", following)
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("_end")) / 3.6e9
    return stays.groupBy(_month("created_at"), "status").agg(
        F.count("*").alias("stays"), F.count_if(F.col("_end").isNull()).alias("open_stays"), F.avg(hours).alias("mean_hours")
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of the first completed order: how many customers order again in later months, and for how much.

    Lines are summed per customer, order and month before they meet the customer's first
    month, so a customer's many lines travel once. Revenue leaves out shipping.
    """
    orders = (
        completed_lines(lines, "user_id", "ordered_at", "net_total")
        .groupBy("user_id", "order_id", _month("ordered_at"))
        .agg(F.sum(F.coalesce("net_total", F.lit(0))).alias("revenue"))
    )
    first = orders.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    active = orders.join(first, "user_id").groupBy("cohort", "month").agg(
        F.count_distinct("user_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    return active.join(sizes, "cohort").select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size", "customers", "orders", "revenue",
    )
