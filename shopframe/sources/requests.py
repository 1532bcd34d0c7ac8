"""The raw request log: de-duplication, JSON parsing and validation.

Bodies are parsed once with one fixed schema whose scalar fields are all
strings, so any JSON token keeps its text and can be checked and cast later
with ``try_cast``. Field presence (needed for sparse patches, where an
explicit null differs from an absent field) comes from ``json_object_keys``,
which is also null for anything that is not a JSON object.

Requests are ordered by ``(ts, request_id)``; client retries repeat a
``request_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe.sources.tables import SCHEMAS

S = T.StringType()


def _obj(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


def _arr(elem: T.DataType) -> T.ArrayType:
    return T.ArrayType(elem, True)


ITEM = _obj("variantId", "quantity")
VARIANT_IN = _obj("variantId", "colorId", "sizeId", "price", "stockQuantity", "isActive")
IMAGE_IN = _obj("imageUrl", "filePath")
ATTACHMENT_IN = _obj("file_url", "file_path", "media_type")

# Every body field used by any request kind, scalars as text.
BODY_SCHEMA = T.StructType(
    [
        T.StructField(n, S, True)
        for n in (
            "addressId", "paymentMethod", "shippingMethod", "shippingCost", "orderId", "reason",
            "shippingCarrier", "parcelNumber", "problemDescription", "variantId", "quantity",
            "cartId", "recipientName", "phoneNumber", "addressDetail", "province", "district",
            "subDistrict", "zipCode", "isDefault", "name", "surname", "tel", "birthday", "gender",
            "userId", "isActive", "username", "email", "passwordOk", "token", "topic", "message",
            "ticketId", "adminResponse", "bannerId", "title", "image_url", "sort_order",
            "is_active", "start_date", "end_date", "productId", "productName", "description",
            "imageUrl", "filePath", "categoryId", "genderId", "adminName",
        )
    ]
    + [
        T.StructField("items", _arr(ITEM), True),
        T.StructField("cartItemIds", _arr(S), True),
        T.StructField("cartIds", _arr(S), True),
        T.StructField("imageObj", IMAGE_IN, True),
        T.StructField("attachments", _arr(ATTACHMENT_IN), True),
        T.StructField("variants", _arr(VARIANT_IN), True),
        T.StructField("gallery", _arr(IMAGE_IN), True),
        T.StructField("newGallery", _arr(IMAGE_IN), True),
        T.StructField("deletedGalleryIds", _arr(S), True),
    ]
)

ORDER_COMMANDS = ["pay", "approve", "reject", "ship", "receive", "admin_receive", "cancel", "admin_cancel"]

ADDRESS_FIELDS = {
    "recipientName": "recipient_name",
    "phoneNumber": "phone_number",
    "addressDetail": "address_detail",
    "province": "province",
    "district": "district",
    "subDistrict": "sub_district",
    "zipCode": "zip_code",
}

# Required body fields per kind (absent or null is missing_field).
REQUIRED: dict[str, list[str]] = {
    "checkout": ["addressId", "items", "paymentMethod", "shippingMethod", "shippingCost"],
    **{k: ["orderId"] for k in ORDER_COMMANDS},
    "cart_add": ["variantId", "quantity"],
    "cart_set": ["cartId", "variantId", "quantity"],
    "address_add": list(ADDRESS_FIELDS),
    "ticket_open": ["topic", "message"],
    "banner_create": ["image_url"],
}
REQUIRED["pay"] = ["orderId", "imageObj"]
REQUIRED["reject"] = ["orderId", "reason"]
REQUIRED["admin_cancel"] = ["orderId", "reason"]
REQUIRED["ship"] = ["orderId", "shippingCarrier", "parcelNumber"]
REQUIRED["cancel"] = ["orderId", "problemDescription"]

# Required fields that are numbers and must be above zero.
POSITIVE: dict[str, list[str]] = {
    "checkout": ["shippingCost"],
    "cart_add": ["quantity"],
    "cart_set": ["quantity"],
}

# Required fields that are texts and must not be blank after trimming.
TEXTS: dict[str, list[str]] = {
    "checkout": ["paymentMethod", "shippingMethod"],
    "reject": ["reason"],
    "admin_cancel": ["reason"],
    "ship": ["shippingCarrier", "parcelNumber"],
    "cancel": ["problemDescription"],
    "address_add": list(ADDRESS_FIELDS),
    "ticket_open": ["topic", "message"],
    "banner_create": ["image_url"],
}


NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
# Far above any stock, and small enough that sums of quantities stay exact.
MOST_UNITS = 10**10


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (rows repeating a request_id are retries)."""
    return requests.dropDuplicates(["request_id"])


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add ``j`` (parsed body), ``keys`` (its top-level keys) and ``is_object``."""
    keys = F.json_object_keys("body")
    return requests.withColumn("keys", keys).withColumn("is_object", keys.isNotNull()).withColumn(
        "j", F.when(keys.isNotNull(), F.from_json("body", BODY_SCHEMA))
    )


def has(field: str) -> Column:
    """True when the body sets ``field`` (explicit null included)."""
    return F.coalesce(F.array_contains(F.col("keys"), field), F.lit(False))


def to_long(c: Column) -> Column:
    """A whole number, null when unreadable or beyond 64 bits."""
    return F.when(c.rlike(r"^-?[0-9]+$"), c).try_cast("long")


def to_int(c: Column) -> Column:
    """A whole number, null when unreadable or beyond 32 bits."""
    return to_long(c).try_cast("int")


def to_quantity(c: Column, most: int = MOST_UNITS) -> Column:
    """Units asked for, part units rounded up; more than ``most`` reads as that many."""
    units = F.when(c.rlike(NUMBER), c).try_cast("double")
    return F.when(units > most, most).otherwise(F.coalesce(to_long(c), F.ceil(units))).cast("long")


def to_decimal(c: Column, precision: int = 12, scale: int = 2) -> Column:
    return F.when(c.rlike(NUMBER), c).try_cast("double").try_cast(
        f"decimal({precision},{scale})"
    )


def to_bool(c: Column) -> Column:
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def to_ts(c: Column) -> Column:
    """ISO date-time text to a zone-less timestamp (null when unreadable)."""
    cleaned = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    readable = cleaned.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$")
    return F.to_timestamp_ntz(F.when(readable, cleaned))


def _missing(field: str) -> Column:
    return F.col(f"j.{field}").isNull()


def _blank(field: str) -> Column:
    return ~F.col(f"j.{field}").rlike(r"\S")


def _not_positive(value: Column) -> Column:
    """No number, or not above zero; compared as a double, so that no number is too small or too large."""
    number = F.when(value.rlike(NUMBER), value).try_cast("double")
    return number.isNull() | (number <= 0)


def reject_reason(kinds: list[str] | None = None) -> Column:
    """First failing rule per request: invalid_json, missing_field, bad_value.

    With ``kinds`` given, only those kinds' rules are built (smaller plans).
    """
    missing = F.lit(False)
    bad = F.lit(False)
    kind = F.col("kind")

    def wanted(k: str) -> bool:
        return kinds is None or k in kinds

    for k, fields in REQUIRED.items():
        if not wanted(k):
            continue
        cond = F.lit(False)
        for f in fields:
            cond = cond | _missing(f)
        if k == "checkout":
            items = F.col("j.items")
            cond = cond | (F.size(items) == 0) | F.exists(
                items, lambda i: i["variantId"].isNull() | i["quantity"].isNull() | i.isNull()
            )
        missing = missing | ((kind == k) & cond)
    for k, fields in POSITIVE.items():
        if not wanted(k):
            continue
        cond = F.lit(False)
        for f in fields:
            cond = cond | _not_positive(F.col(f"j.{f}"))
        if k == "checkout":
            cond = cond | F.exists(F.col("j.items"), lambda i: _not_positive(i["quantity"]))
        bad = bad | ((kind == k) & cond)
    for k, fields in TEXTS.items():
        if not wanted(k):
            continue
        cond = F.lit(False)
        for f in fields:
            cond = cond | _blank(f)
        bad = bad | ((kind == k) & cond)
    return (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad, F.lit("bad_value"))
    )


def validated_requests(requests: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """De-duplicated requests with the parsed body and a ``reject_reason`` (null if valid).

    Requests that have these columns already, as a job with many steps stores them, stay as they are.
    """
    if kinds is not None:
        requests = requests.where(F.col("kind").isin(kinds))
    if "reject_reason" in requests.columns:
        return requests
    return parse_bodies(dedupe_requests(requests)).withColumn("reject_reason", reject_reason(kinds))


def accepted(requests: DataFrame, kinds: list[str]) -> DataFrame:
    """Valid requests of the given kinds."""
    return validated_requests(requests, kinds).where(F.col("reject_reason").isNull())


def json_requests(requests: DataFrame, kinds: list[str]) -> DataFrame:
    """Requests of the given kinds (one per request_id) whose body is a JSON object."""
    p = requests.where(F.col("kind").isin(kinds))
    if "is_object" not in p.columns:
        p = parse_bodies(dedupe_requests(p))
    return p.where(F.col("is_object"))


REQUEST_SCHEMA = SCHEMAS["api_requests"]
