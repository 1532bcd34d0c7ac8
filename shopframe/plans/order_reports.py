"""Ready-to-run order reports over a folder of shop tables.

Each job takes ``(spark, root)``, reads the typed tables under ``root`` and
returns the report with its default parameters. The SQL constants state the
same results in plain SQL over the raw tables, for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import orders as op
from shopframe.session import fresh_dir
from shopframe.sources.tables import ShopTables


def unify_orders(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.unify_orders(t.order_lines, t.variants, t.products)


def orders_in_status(spark: SparkSession, root: str, status: str = "PACKING") -> DataFrame:
    return op.orders_in_status(ShopTables(spark, root).order_lines, status)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return op.order_totals(ShopTables(spark, root).order_lines)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.order_history(t.order_lines, t.variants, t.products)


def order_detail(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.order_detail(t.order_lines, t.order_records, t.order_logs, t.variants, t.products)


def admin_order_detail(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.admin_order_detail(t.order_lines, t.order_records, t.order_logs, t.variants, t.products)


def search_orders(spark: SparkSession, root: str, **params) -> DataFrame:
    t = ShopTables(spark, root)
    return op.search_orders(t.order_lines, t.variants, t.products, **params)


def count_orders(spark: SparkSession, root: str, **params) -> DataFrame:
    return op.count_orders(ShopTables(spark, root).order_lines, **params)


def payment_review_queue(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.payment_review_queue(t.order_lines, t.order_records)


def latest_rejection(spark: SparkSession, root: str) -> DataFrame:
    return op.latest_rejection(ShopTables(spark, root).order_records)


def latest_parcel(spark: SparkSession, root: str) -> DataFrame:
    return op.latest_parcel(ShopTables(spark, root).order_records)


def order_slip(spark: SparkSession, root: str) -> DataFrame:
    return op.order_slip(ShopTables(spark, root).order_records)


def order_problem(spark: SparkSession, root: str) -> DataFrame:
    return op.order_problem(ShopTables(spark, root).order_records)


def cancelled_by(spark: SparkSession, root: str) -> DataFrame:
    return op.cancelled_by(ShopTables(spark, root).order_logs)


def order_timeline(spark: SparkSession, root: str) -> DataFrame:
    return op.order_timeline(ShopTables(spark, root).order_logs)


def order_status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return op.order_status_conflicts(ShopTables(spark, root).order_lines)


def log_status_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return op.log_status_mismatch(t.order_lines, t.order_logs)


def expired_orders(spark: SparkSession, root: str) -> DataFrame:
    return op.expired_orders(ShopTables(spark, root).order_lines).select("order_id", "user_id")


def snapshot_order_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned lines partitioned by status to a new folder and read them back."""
    out = out_dir or fresh_dir(spark, "order_lines_snapshot")
    snap = op.snapshot_order_lines(ShopTables(spark, root).order_lines)
    snap.write.partitionBy("status").mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    return written.select(
        "id", "status", "order_id", "user_id", "product_variants_id", "quantity",
        "price_snapshot", "net_total",
    )


# ---------------------------------------------------------------- SQL statements of the same results

# Lines with exact repeats removed and, per order, only its last status kept.
CLEAN_LINES_SQL = """
WITH ranked AS (
  SELECT DISTINCT *, CASE status WHEN 'PENDING' THEN 1 WHEN 'INSPECTING' THEN 2
    WHEN 'PACKING' THEN 3 WHEN 'SHIPPING' THEN 4 WHEN 'COMPLETE' THEN 5
    WHEN 'CANCEL' THEN 6 ELSE 0 END AS r
  FROM order_lines
), kept AS (SELECT order_id, max(r) AS kr FROM ranked GROUP BY order_id)
SELECT ranked.* EXCLUDE (r) FROM ranked JOIN kept USING (order_id) WHERE r = kr
"""

UNIFY_ORDERS_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL})
SELECT cl.id, cl.status, cl.order_id, cl.user_id, cl.product_variants_id,
       cl.product_name_snapshot, cl.price_snapshot, cl.quantity, cl.net_total, cl.ordered_at,
       p.image_url, p.description
FROM cl LEFT JOIN product_variants v ON v.id = cl.product_variants_id
        LEFT JOIN products p ON p.id = v.product_id
"""

ORDERS_IN_STATUS_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL})
SELECT id, order_id, user_id, product_variants_id, quantity, price_snapshot, net_total, ordered_at
FROM cl WHERE status = 'PACKING'
"""

ORDER_TOTALS_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL})
SELECT order_id, arg_min(status, id) AS status,
       CAST(sum(coalesce(net_total, 0)) AS DECIMAL(18,2)) AS items_total,
       arg_min(shipping_cost, id) AS shipping_cost,
       CAST(sum(coalesce(net_total, 0)) + arg_min(shipping_cost, id) AS DECIMAL(18,2)) AS grand_total,
       count(*) AS line_count
FROM cl GROUP BY order_id
"""

COUNT_ORDERS_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL}), n AS (SELECT count(DISTINCT order_id) AS total FROM cl)
SELECT total, CAST(ceil(total / 10.0) AS BIGINT) AS total_pages, total > 10 AS has_more FROM n
"""

LATEST_REJECTION_SQL = """
SELECT order_id, arg_max(id, (created_at, id)) AS rejection_id,
       arg_max(reason, (created_at, id)) AS reason,
       arg_max(rejected_by, (created_at, id)) AS rejected_by,
       arg_max(created_at, (created_at, id)) AS created_at
FROM (SELECT * FROM order_records WHERE kind = 'rejection') GROUP BY order_id
"""

LATEST_PARCEL_SQL = """
SELECT order_id, arg_max(id, (created_at, id)) AS parcel_id,
       arg_max(shipping_carrier, (created_at, id)) AS shipping_carrier,
       arg_max(parcel_number, (created_at, id)) AS parcel_number,
       arg_max(created_at, (created_at, id)) AS created_at
FROM (SELECT * FROM order_records WHERE kind = 'parcel') GROUP BY order_id
"""

ORDER_SLIP_SQL = """
SELECT order_id, min(id) AS slip_id, arg_min(image_url, id) AS image_url,
       arg_min(file_path, id) AS file_path, count(*) AS slip_count
FROM order_records WHERE kind = 'slip' GROUP BY order_id
"""

CANCELLED_BY_SQL = """
WITH lg AS (SELECT DISTINCT * FROM order_logs WHERE action_type IN ('ORDER_CANCEL', 'ORDER_REJECT')),
last AS (
  SELECT order_id, arg_max(id, (created_at, id)) AS log_id,
         arg_max(actor_name, (created_at, id)) AS actor_name
  FROM lg GROUP BY order_id)
SELECT order_id, log_id, actor_name,
       CASE WHEN contains(upper(actor_name), 'ADMIN') THEN 'ADMIN'
            WHEN contains(upper(actor_name), 'SYSTEM') THEN 'SYSTEM' ELSE 'USER' END AS actor
FROM last
"""

LOG_STATUS_MISMATCH_SQL = f"""
WITH st AS (
  SELECT order_id, CASE max(CASE status WHEN 'PENDING' THEN 1 WHEN 'INSPECTING' THEN 2
    WHEN 'PACKING' THEN 3 WHEN 'SHIPPING' THEN 4 WHEN 'COMPLETE' THEN 5 WHEN 'CANCEL' THEN 6 ELSE 0 END)
    WHEN 1 THEN 'PENDING' WHEN 2 THEN 'INSPECTING' WHEN 3 THEN 'PACKING' WHEN 4 THEN 'SHIPPING'
    WHEN 5 THEN 'COMPLETE' WHEN 6 THEN 'CANCEL' END AS status
  FROM order_lines GROUP BY order_id),
last AS (
  SELECT order_id, arg_max(action_type, (created_at, id)) AS last_action
  FROM (SELECT DISTINCT * FROM order_logs) GROUP BY order_id),
j AS (
  SELECT st.order_id, st.status, last.last_action,
    CASE last.last_action WHEN 'ORDER_CREATED' THEN 'PENDING' WHEN 'ORDER_REJECTED' THEN 'PENDING'
      WHEN 'ORDER_PAID' THEN 'INSPECTING' WHEN 'ORDER_APPROVE' THEN 'PACKING'
      WHEN 'ORDER_SHIPPING' THEN 'SHIPPING' WHEN 'ORDER_COMPLETE' THEN 'COMPLETE'
      WHEN 'ORDER_CANCEL' THEN 'CANCEL' END AS implied_status
  FROM st LEFT JOIN last USING (order_id))
SELECT * FROM j WHERE last_action IS NULL OR implied_status IS DISTINCT FROM status
"""

EXPIRED_ORDERS_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL})
SELECT order_id, arg_min(user_id, id) AS user_id FROM cl
GROUP BY order_id
HAVING arg_min(status, id) = 'PENDING'
   AND arg_min(ordered_at, id) < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 24 HOUR
"""

SNAPSHOT_ORDER_LINES_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL})
SELECT id, status, order_id, user_id, product_variants_id, quantity, price_snapshot,
       CAST(price_snapshot * quantity AS DECIMAL(18,2)) AS net_total
FROM cl
"""


def export_order_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every order's customer and admin documents as JSON, null fields kept.

    Files go to ``{out}/customer`` and ``{out}/admin`` (one JSON object per
    line, compressed with gzip, as the documents repeat each product's texts);
    the result lists each written document with its order id.
    """
    t = ShopTables(spark, root)
    out = out_dir or fresh_dir(spark, "order_documents")
    customer = op.order_detail(t.order_lines, t.order_records, t.order_logs, t.variants, t.products)
    admin = op.admin_order_detail(t.order_lines, t.order_records, t.order_logs, t.variants, t.products)
    for form, documents in (("customer", customer), ("admin", admin)):
        documents.write.option("ignoreNullFields", "false").mode("errorifexists").json(f"{out}/{form}", compression="gzip")
    docs = spark.read.text(f"{out}/customer").select(F.lit("customer").alias("form"), F.col("value").alias("document"))
    docs = docs.unionByName(
        spark.read.text(f"{out}/admin").select(F.lit("admin").alias("form"), F.col("value").alias("document"))
    )
    return docs.select(
        F.get_json_object("document", "$.order_id").cast("long").alias("order_id"), "form", "document"
    )

ORDER_TIMELINE_SQL = """
SELECT order_id,
       list({'id': id, 'action_type': action_type, 'actor_name': actor_name, 'description': description,
             'created_at': created_at} ORDER BY created_at, id) AS entries,
       count(*) AS entry_count
FROM (SELECT DISTINCT * FROM order_logs) GROUP BY order_id
"""

ORDER_PROBLEM_SQL = """
WITH p AS (
  SELECT order_id, min(id) AS problem_id,
         arg_min({'t': problem_text, 'c': created_at, 'a': attachments}, id) AS first
  FROM order_records WHERE kind = 'problem' GROUP BY order_id)
SELECT order_id, problem_id, first.t AS problem_text, first.c AS created_at,
       list_transform(list_sort(coalesce(first.a, [])),
                      lambda a: {'file_url': a.file_url, 'file_path': a.file_path, 'media_type': a.media_type}) AS attachments
FROM p
"""

ORDER_STATUS_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT order_id, status, id FROM order_lines),
s AS (
  SELECT order_id, status, count(*) AS n,
         CASE status WHEN 'PENDING' THEN 1 WHEN 'INSPECTING' THEN 2 WHEN 'PACKING' THEN 3
           WHEN 'SHIPPING' THEN 4 WHEN 'COMPLETE' THEN 5 WHEN 'CANCEL' THEN 6 ELSE 0 END AS r
  FROM d GROUP BY order_id, status)
SELECT order_id, list(status ORDER BY r, status) AS statuses, arg_max(status, (r, status)) AS kept_status,
       CAST(sum(n) - arg_max(n, (r, status)) AS BIGINT) AS stale_lines
FROM s GROUP BY order_id HAVING count(*) >= 2
"""

ORDER_HISTORY_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL}),
live AS (
  SELECT cl.*, p.image_url AS live_image, p.description AS live_description
  FROM cl LEFT JOIN product_variants v ON v.id = cl.product_variants_id LEFT JOIN products p ON p.id = v.product_id),
o AS (
  SELECT order_id, arg_min(user_id, id) AS user_id, arg_min(status, id) AS status,
         arg_min(ordered_at, id) AS ordered_at,
         CAST(sum(coalesce(net_total, 0)) AS DECIMAL(18,2)) AS total_amount,
         arg_min({{'name': receiver_name, 'phone': receiver_phone, 'address': address}}, id) AS receiver,
         list({{'name': product_name_snapshot, 'quantity': quantity, 'price': price_snapshot, 'line_total': net_total,
               'image': live_image, 'description': live_description}} ORDER BY id) AS items
  FROM live GROUP BY order_id)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY ordered_at DESC, order_id DESC) AS INTEGER) AS position,
       order_id, status, ordered_at, total_amount, receiver, items
FROM o
"""

PAYMENT_REVIEW_QUEUE_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL}),
o AS (
  SELECT order_id, arg_min(user_id, id) AS user_id, arg_min(ordered_at, id) AS ordered_at,
         arg_min({{'name': receiver_name, 'phone': receiver_phone, 'address': address}}, id) AS receiver,
         list({{'name': product_name_snapshot, 'price': price_snapshot, 'quantity': quantity}} ORDER BY id) AS items,
         CAST(arg_min(shipping_cost, id)
              + sum(coalesce(price_snapshot, 0) * CASE WHEN coalesce(quantity, 0) = 0 THEN 1 ELSE quantity END)
              AS DECIMAL(18,2)) AS total
  FROM cl WHERE status = 'INSPECTING' GROUP BY order_id),
s AS (
  SELECT order_id, {{'image_url': arg_min(image_url, id), 'file_path': arg_min(file_path, id)}} AS slip
  FROM order_records WHERE kind = 'slip' GROUP BY order_id)
SELECT CAST(row_number() OVER (ORDER BY o.ordered_at, o.order_id) AS INTEGER) AS position,
       o.order_id, o.user_id, o.ordered_at, o.receiver, s.slip, o.items, o.total
FROM o LEFT JOIN s USING (order_id)
"""

SEARCH_ORDERS_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL}),
live AS (
  SELECT cl.*, p.image_url AS live_image
  FROM cl LEFT JOIN product_variants v ON v.id = cl.product_variants_id LEFT JOIN products p ON p.id = v.product_id),
o AS (
  SELECT order_id, max(ordered_at) AS last_ordered_at, CAST(sum(net_total) AS DECIMAL(18,2)) AS net_sum,
         arg_min(status, id) AS status, arg_min({{'r': receiver_name}}, id).r AS receiver_name,
         CAST(arg_min(shipping_cost, id)
              + sum(coalesce(price_snapshot, 0) * CASE WHEN coalesce(quantity, 0) = 0 THEN 1 ELSE quantity END)
              AS DECIMAL(18,2)) AS total_price,
         list({{'id': id, 'variant_id': product_variants_id, 'product_name': product_name_snapshot,
               'price': price_snapshot, 'quantity': quantity, 'line_total': net_total, 'image': live_image}}
              ORDER BY id) FILTER (WHERE product_variants_id IS NOT NULL) AS items
  FROM live GROUP BY order_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY last_ordered_at DESC, order_id DESC) AS INTEGER) AS rank, * FROM o)
SELECT rank, order_id, status, last_ordered_at AS ordered_at, receiver_name, net_sum, total_price,
       coalesce(items, []) AS items
FROM r WHERE rank <= 10
"""

ORDER_DETAIL_SQL = f"""
WITH cl AS ({CLEAN_LINES_SQL}),
live AS (
  SELECT cl.*, p.image_url AS live_image, p.description AS live_description
  FROM cl LEFT JOIN product_variants v ON v.id = cl.product_variants_id LEFT JOIN products p ON p.id = v.product_id),
o AS (
  SELECT order_id,
         arg_min({{'status': status, 'ordered_at': ordered_at, 'payment_method': payment_method,
                  'shipping_method': shipping_method, 'shipping_cost': shipping_cost,
                  'name': receiver_name, 'phone': receiver_phone, 'address': address}}, id) AS h,
         CAST(sum(coalesce(net_total, 0)) AS DECIMAL(18,2)) AS items_total,
         count(*) AS item_count,
         list({{'name': product_name_snapshot, 'quantity': quantity, 'price': price_snapshot, 'line_total': net_total,
               'image': live_image, 'description': live_description}} ORDER BY id) AS items
  FROM live GROUP BY order_id),
rej AS (
  SELECT order_id, arg_max({{'r': reason}}, (created_at, id)).r AS reason
  FROM order_records WHERE kind = 'rejection' GROUP BY order_id),
par AS (
  SELECT order_id, arg_max({{'carrier': shipping_carrier, 'parcel_number': parcel_number}}, (created_at, id)) AS parcel
  FROM order_records WHERE kind = 'parcel' GROUP BY order_id),
prob AS (
  SELECT order_id, arg_min({{'t': problem_text, 'c': created_at, 'a': attachments}}, id) AS f
  FROM order_records WHERE kind = 'problem' GROUP BY order_id),
canc AS (
  SELECT order_id, arg_max(actor_name, (created_at, id)) AS actor_name
  FROM (SELECT DISTINCT * FROM order_logs WHERE action_type = 'ORDER_CANCEL') GROUP BY order_id)
SELECT o.order_id, o.h.status AS status, o.h.ordered_at AS ordered_at, o.h.payment_method AS payment_method,
       o.h.shipping_method AS shipping_method, o.h.shipping_cost AS shipping_cost, o.items_total,
       CAST(o.items_total + o.h.shipping_cost AS DECIMAL(18,2)) AS grand_total, o.item_count,
       {{'name': o.h.name, 'phone': o.h.phone, 'address': o.h.address}} AS receiver, o.items,
       CASE WHEN o.h.status = 'PENDING' THEN rej.reason END AS rejection_reason,
       CASE WHEN o.h.status IN ('SHIPPING', 'COMPLETE', 'CANCEL') THEN par.parcel END AS parcel,
       CASE WHEN o.h.status = 'CANCEL' AND prob.f IS NOT NULL THEN
         {{'text': prob.f.t, 'created_at': prob.f.c,
          'attachments': list_transform(list_sort(coalesce(prob.f.a, [])),
            lambda a: {{'file_url': a.file_url, 'file_path': a.file_path, 'media_type': a.media_type}})}} END AS problem,
       CASE WHEN o.h.status = 'CANCEL' AND canc.actor_name IS NOT NULL THEN
         CASE WHEN contains(upper(canc.actor_name), 'ADMIN') THEN 'ADMIN'
              WHEN contains(upper(canc.actor_name), 'SYSTEM') THEN 'SYSTEM' ELSE 'USER' END END AS cancelled_by
FROM o LEFT JOIN rej USING (order_id) LEFT JOIN par USING (order_id) LEFT JOIN prob USING (order_id)
LEFT JOIN canc USING (order_id)
"""
