"""Ready-to-run management reports, each with a SQL statement of the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import merchandising, sales
from shopframe.plans.order_reports import CLEAN_LINES_SQL
from shopframe.sources.tables import ShopTables


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, units and revenue per month and product category."""
    t = ShopTables(spark, root)
    return sales.monthly_sales(t.order_lines, t.variants, t.products, t.lookups)


def order_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """How long orders stay in each status, by the month in which the stay begins."""
    return sales.order_stage_times(ShopTables(spark, root).order_logs)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month order again later, and for how much."""
    return sales.customer_retention(ShopTables(spark, root).order_lines)


def restock_plan(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00", days: int = 30) -> DataFrame:
    """Variants with their stock, recent sales, the days that stock lasts and the units to buy."""
    t = ShopTables(spark, root)
    return merchandising.restock_plan(t.order_lines, t.variants, t.products, as_of, days)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The ten products most often bought in the same order as each product."""
    t = ShopTables(spark, root)
    return merchandising.bought_together(t.order_lines, t.variants, t.products)


MONTHLY_SALES_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL})
SELECT CAST(date_trunc('month', cl.ordered_at) AS DATE) AS month, c.id AS category_id, c.name AS category,
       count(DISTINCT cl.order_id) AS orders, CAST(sum(coalesce(cl.quantity, 0)) AS BIGINT) AS units,
       CAST(sum(coalesce(cl.price_snapshot * cl.quantity, 0)) AS DECIMAL(28,2)) AS revenue
FROM cl
LEFT JOIN product_variants v ON v.id = cl.product_variants_id
LEFT JOIN products p ON p.id = v.product_id
LEFT JOIN catalog_lookups c ON c.kind = 'category' AND c.id = p.category_id
WHERE cl.status = 'COMPLETE'
GROUP BY ALL
"""

ORDER_STAGE_TIMES_SQL = """
WITH steps AS (
  SELECT DISTINCT id, order_id, created_at, CASE action_type
    WHEN 'ORDER_CREATED' THEN 'PENDING' WHEN 'ORDER_REJECTED' THEN 'PENDING'
    WHEN 'ORDER_PAID' THEN 'INSPECTING' WHEN 'ORDER_APPROVE' THEN 'PACKING'
    WHEN 'ORDER_SHIPPING' THEN 'SHIPPING' WHEN 'ORDER_COMPLETE' THEN 'COMPLETE'
    WHEN 'ORDER_CANCEL' THEN 'CANCEL' END AS status
  FROM order_logs
), stays AS (
  SELECT *, lead(created_at) OVER (PARTITION BY order_id ORDER BY created_at, id) AS ended
  FROM steps WHERE status IS NOT NULL
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, status, count(*) AS stays,
       count(*) FILTER (ended IS NULL) AS open_stays, avg(epoch_us(ended) - epoch_us(created_at)) / 3.6e9 AS mean_hours
FROM stays GROUP BY ALL
"""

CUSTOMER_RETENTION_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL}), done AS (
  SELECT user_id, order_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month,
         CAST(coalesce(price_snapshot * quantity, 0) AS DECIMAL(28,2)) AS amount
  FROM cl WHERE status = 'COMPLETE'
), first AS (SELECT user_id, min(month) AS cohort FROM done GROUP BY user_id)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
       (SELECT count(*) FROM first f WHERE f.cohort = first.cohort) AS cohort_size,
       count(DISTINCT user_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM done JOIN first USING (user_id) GROUP BY cohort, month
"""

RESTOCK_PLAN_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL}), sold AS (
  SELECT product_variants_id AS id, sum(greatest(coalesce(quantity, 0), 0)) AS units
  FROM cl WHERE ordered_at >= TIMESTAMP '2026-06-01' AND ordered_at < TIMESTAMP '2026-07-01' GROUP BY ALL
)
SELECT v.id AS product_variant_id, v.product_id, v.stock_quantity, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN stock_quantity <= 0 THEN 0.0 WHEN coalesce(units, 0) > 0
            THEN CAST(stock_quantity AS DOUBLE) * 30 / units END AS days_left,
       CAST(greatest(coalesce(units, 0) - stock_quantity, 0) AS BIGINT) AS restock
FROM product_variants v JOIN products p ON p.id = v.product_id LEFT JOIN sold ON sold.id = v.id
WHERE v.is_active AND p.is_active
"""

BOUGHT_TOGETHER_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL}), basket AS (
  SELECT DISTINCT cl.order_id, p.id AS product_id
  FROM cl JOIN product_variants v ON v.id = cl.product_variants_id JOIN products p ON p.id = v.product_id
  WHERE cl.status = 'COMPLETE' AND p.is_active
), pairs AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS orders
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_id) AS INT) AS position,
       other_id, orders
FROM pairs QUALIFY position <= 10
"""
