"""Declared schemas and typed reads of the shop tables.

Every table is read with an explicit ``StructType``; nothing is inferred. A
folder of shop tables holds one Parquet file (or folder) per table, named
``<table>.parquet``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
DATE = T.DateType()
MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ATTACHMENT = _struct(
    ("id", LONG), ("file_url", STR), ("file_path", STR), ("media_type", STR)
)

SCHEMAS: dict[str, T.StructType] = {
    "catalog_lookups": _struct(
        ("kind", STR), ("id", LONG), ("name", STR), ("hex_code", STR)
    ),
    "products": _struct(
        ("id", LONG), ("product_name", STR), ("description", STR), ("image_url", STR),
        ("file_path", STR), ("category_id", LONG), ("gender_id", LONG), ("is_active", BOOL),
    ),
    "product_variants": _struct(
        ("id", LONG), ("product_id", LONG), ("color_id", LONG), ("size_id", LONG),
        ("price", MONEY), ("stock_quantity", INT), ("is_active", BOOL),
    ),
    "product_images": _struct(
        ("id", LONG), ("product_id", LONG), ("image_url", STR), ("file_path", STR),
        ("display_order", INT),
    ),
    "shop_users": _struct(
        ("id", LONG), ("username", STR), ("email", STR), ("name", STR), ("surname", STR),
        ("tel", STR), ("birthday", DATE), ("gender", STR), ("is_active", BOOL),
        ("is_verify", BOOL), ("verification_token", STR), ("verification_expires_at", TS),
        ("reset_password_token", STR), ("reset_password_expires_at", TS),
        ("created_at", TS), ("updated_at", TS), ("last_login", TS), ("deleted_at", TS),
    ),
    "user_addresses": _struct(
        ("id", LONG), ("user_id", LONG), ("recipient_name", STR), ("phone_number", STR),
        ("address_detail", STR), ("province", STR), ("district", STR),
        ("sub_district", STR), ("zip_code", STR), ("is_default", BOOL), ("created_at", TS),
    ),
    "cart_lines": _struct(
        ("id", LONG), ("user_id", LONG), ("product_variant_id", LONG), ("quantity", INT),
        ("created_at", TS),
    ),
    "order_lines": _struct(
        ("id", LONG), ("order_id", LONG), ("user_id", LONG), ("product_variants_id", LONG),
        ("price_snapshot", MONEY), ("quantity", INT), ("address", STR),
        ("receiver_name", STR), ("receiver_phone", STR), ("product_name_snapshot", STR),
        ("net_total", TOTAL), ("payment_method", STR), ("shipping_method", STR),
        ("shipping_cost", MONEY), ("ordered_at", TS), ("status", STR),
    ),
    "order_logs": _struct(
        ("id", LONG), ("order_id", LONG), ("action_type", STR), ("actor_name", STR),
        ("description", STR), ("created_at", TS),
    ),
    "order_records": _struct(
        ("id", LONG), ("kind", STR), ("order_id", LONG), ("user_id", LONG),
        ("image_url", STR), ("file_path", STR), ("reason", STR), ("rejected_by", STR),
        ("shipping_carrier", STR), ("parcel_number", STR), ("problem_text", STR),
        ("attachments", T.ArrayType(ATTACHMENT, True)), ("created_at", TS),
    ),
    "support_tickets": _struct(
        ("id", LONG), ("user_id", LONG), ("topic", STR), ("message", STR), ("status", STR),
        ("admin_response", STR), ("resolver_name", STR), ("created_at", TS),
        ("updated_at", TS),
    ),
    "api_requests": _struct(
        ("request_id", LONG), ("ts", TS), ("kind", STR), ("route", STR),
        ("client_key", STR), ("user_id", LONG), ("actor_name", STR), ("body", STR),
    ),
}

SHOP_TABLES = list(SCHEMAS)

#: Staff accounts, read by the staff jobs alone.
ADMIN_SCHEMA = _struct(("id", LONG), ("username", STR), ("admin_name", STR), ("last_login", TS))

# Columns each table guarantees to be filled; a null there marks an invalid row.
FILLED: dict[str, list[str]] = {
    "catalog_lookups": ["id", "kind", "name"],
    "products": ["id", "is_active", "product_name"],
    "product_variants": ["id", "is_active", "product_id", "stock_quantity"],
    "product_images": ["display_order", "file_path", "id", "image_url", "product_id"],
    "shop_users": ["created_at", "email", "id", "is_active", "is_verify", "username"],
    "user_addresses": ["created_at", "id", "is_default", "user_id"],
    "cart_lines": ["created_at", "id", "product_variant_id", "quantity", "user_id"],
    "order_lines": ["id", "order_id", "ordered_at", "shipping_cost", "status", "user_id"],
    "order_logs": ["action_type", "actor_name", "created_at", "description", "id", "order_id"],
    "order_records": ["id", "kind", "order_id"],
    "support_tickets": ["created_at", "id", "message", "status", "topic", "updated_at"],
    "api_requests": ["body", "client_key", "kind", "request_id", "route", "ts"],
}

# Order lifecycle states in their sequence; the last one wins when an order
# shows up under several.
ORDER_STATUSES = ["PENDING", "INSPECTING", "PACKING", "SHIPPING", "COMPLETE", "CANCEL"]

# Audit actions written to order_logs.
ORDER_ACTIONS = [
    "ORDER_CREATED", "ORDER_PAID", "ORDER_REJECTED", "ORDER_APPROVE",
    "ORDER_SHIPPING", "ORDER_COMPLETE", "ORDER_CANCEL",
]

# Enumerated columns and their allowed values (compared exactly).
ENUMS: dict[str, dict[str, list[str]]] = {
    "order_lines": {"status": ORDER_STATUSES},
    "order_logs": {"action_type": ORDER_ACTIONS},
    "order_records": {"kind": ["slip", "rejection", "parcel", "problem"]},
    "support_tickets": {"status": ["PENDING", "RESOLVED"]},
    "catalog_lookups": {"kind": ["color", "size", "gender", "category"]},
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_columns(spark: SparkSession, root: str, name: str) -> None:
    """Fail when a table is missing or lacks a declared column."""
    found = set(spark.read.parquet(table_path(root, name)).columns)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in found]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one shop table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class ShopTables:
    """Lazily read typed shop tables from one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def lookups(self) -> DataFrame:
        return self.table("catalog_lookups")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def variants(self) -> DataFrame:
        return self.table("product_variants")

    @cached_property
    def images(self) -> DataFrame:
        return self.table("product_images")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("shop_users")

    @cached_property
    def addresses(self) -> DataFrame:
        return self.table("user_addresses")

    @cached_property
    def carts(self) -> DataFrame:
        return self.table("cart_lines")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def order_logs(self) -> DataFrame:
        return self.table("order_logs")

    @cached_property
    def order_records(self) -> DataFrame:
        return self.table("order_records")

    @cached_property
    def tickets(self) -> DataFrame:
        return self.table("support_tickets")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("api_requests")

    @cached_property
    def session_requests(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["api_requests"]).parquet(table_path(self.root, "session_requests"))

    @cached_property
    def all_requests(self) -> DataFrame:
        """Both request logs stacked; they share no request_id."""
        return self.requests.unionByName(self.session_requests)

    @cached_property
    def admins(self) -> DataFrame:
        return self.spark.read.schema(ADMIN_SCHEMA).parquet(table_path(self.root, "shop_admins"))
