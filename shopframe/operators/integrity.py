"""Checks of the stored tables: references that point nowhere and audit rows out of order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What each reference points to: (table, column) -> the target's name.
REFERENCES = {
    ("products", "category_id"): "category",
    ("products", "gender_id"): "gender",
    ("product_variants", "color_id"): "color",
    ("product_variants", "size_id"): "size",
    ("product_variants", "product_id"): "product",
    ("product_images", "product_id"): "product",
    ("cart_lines", "product_variant_id"): "variant",
    ("order_lines", "product_variants_id"): "variant",
    ("order_logs", "order_id"): "order",
    ("order_records", "order_id"): "order",
    ("user_addresses", "user_id"): "user",
    ("cart_lines", "user_id"): "user",
    ("order_lines", "user_id"): "user",
    ("order_records", "user_id"): "user",
    ("support_tickets", "user_id"): "user",
    ("api_requests", "user_id"): "user",
    ("session_requests", "user_id"): "user",
}

TARGETS = list(dict.fromkeys(REFERENCES.values()))

#: Audit actions that may stand directly before each action.
BEFORE = {
    "ORDER_PAID": ["ORDER_CREATED", "ORDER_REJECTED"],
    "ORDER_REJECTED": ["ORDER_PAID"],
    "ORDER_APPROVE": ["ORDER_PAID"],
    "ORDER_SHIPPING": ["ORDER_APPROVE"],
    "ORDER_COMPLETE": ["ORDER_SHIPPING"],
}
#: The same for cancellations, by who cancels.
BEFORE_CANCEL_BY_SYSTEM = ["ORDER_CREATED", "ORDER_REJECTED"]
BEFORE_CANCEL_BY_CUSTOMER = ["ORDER_SHIPPING"]
BEFORE_CANCEL_BY_STAFF = ["ORDER_CREATED", "ORDER_REJECTED", "ORDER_PAID", "ORDER_APPROVE", "ORDER_SHIPPING"]


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def reference_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every referring value of the tables: reference, target, row_id, value. One scan per table.

    References and targets are numbered by their place in ``REFERENCES`` and ``TARGETS``, so rows stay narrow.
    """
    frames = []
    for name in dict.fromkeys(table for table, _ in REFERENCES):
        fields = [
            F.struct(F.lit(i).alias("reference"), F.lit(TARGETS.index(target)).alias("target"), F.col(column).alias("value"))
            for i, ((table, column), target) in enumerate(REFERENCES.items())
            if table == name
        ]
        row_id = "request_id" if "request_id" in tables[name].columns else "id"
        frames.append(tables[name].select(F.col(row_id).alias("row_id"), F.inline(F.array(*fields))))
    return _stack(frames)


def _with_names(rows: DataFrame, *columns: str) -> DataFrame:
    """table_name and column_name of each row's reference, and the given columns."""
    names = [F.get(F.array(*[F.lit(key[i]) for key in REFERENCES]), F.col("reference")) for i in (0, 1)]
    return rows.select(names[0].alias("table_name"), names[1].alias("column_name"), *columns)


def reference_targets(tables: dict[str, DataFrame]) -> DataFrame:
    """All values that a reference may have: target and value."""
    kinds = F.array(*[F.lit(target) for target in TARGETS])
    lookups = tables["catalog_lookups"].where(F.col("kind").isin(TARGETS))
    ids = [lookups.select((F.array_position(kinds, F.col("kind")) - 1).cast("int").alias("target"), F.col("id").alias("value"))]
    for target, table, column in (
        ("product", "products", "id"),
        ("variant", "product_variants", "id"),
        ("order", "order_lines", "order_id"),
        ("user", "shop_users", "id"),
    ):
        ids.append(tables[table].select(F.lit(TARGETS.index(target)).alias("target"), F.col(column).alias("value")))
    return _stack(ids)


def unknown_values(tables: dict[str, DataFrame]) -> DataFrame:
    """The values, each once, that some reference has and no target: target and value. A null is never unknown.

    One aggregation of both sides, so a value that most rows hold is counted where it is read and nothing is sorted.
    """
    used = reference_values(tables).where(F.col("value").isNotNull()).select("target", "value", F.lit(False).alias("known"))
    both = used.unionByName(reference_targets(tables).withColumn("known", F.lit(True)))
    return both.groupBy("target", "value").agg(F.max("known").alias("known")).where(~F.col("known")).drop("known")


def broken_references(tables: dict[str, DataFrame], unknown: DataFrame) -> DataFrame:
    """The rows whose reference has one of the ``unknown`` values: table_name, column_name, row_id, value."""
    rows = reference_values(tables).where(F.col("value").isNotNull())
    return _with_names(rows.join(unknown, ["target", "value"], "left_semi"), "row_id", "value")


def reference_report(tables: dict[str, DataFrame], broken: DataFrame) -> DataFrame:
    """One row per reference, broken or not: rows read, nulls, broken rows and their distinct values."""
    keys = ["table_name", "column_name"]
    spark = broken.sparkSession
    read = reference_values(tables).groupBy("reference").agg(
        F.count("*").alias("rows_read"), F.count_if(F.col("value").isNull()).alias("null_rows")
    )
    read = _with_names(read, "rows_read", "null_rows")
    found = broken.groupBy(*keys).agg(
        F.count("*").alias("broken_rows"), F.count_distinct("value").alias("broken_ids")
    )
    every = spark.createDataFrame(list(REFERENCES), "table_name string, column_name string")
    return every.join(read, keys, "left").join(found, keys, "left").fillna(0)


def audit_trail_gaps(logs: DataFrame) -> DataFrame:
    """Audit rows that the order lifecycle doesn't allow after the order's row just before them.

    Rows repeating a log id count once. A row is judged by its predecessor whether or not
    that one was allowed itself. ``previous_action`` is null for an order's first row.
    """
    previous, action, actor = F.col("previous_action"), F.col("action_type"), F.col("actor_name")
    cancel = (
        F.when(actor == "SYSTEM_BOT", previous.isin(BEFORE_CANCEL_BY_SYSTEM))
        .when(actor.startswith("USER "), previous.isin(BEFORE_CANCEL_BY_CUSTOMER))
        .otherwise(previous.isin(BEFORE_CANCEL_BY_STAFF))
    )
    allowed = F.when(action == "ORDER_CREATED", previous.isNull()).when(action == "ORDER_CANCEL", cancel)
    for name, before in BEFORE.items():
        allowed = allowed.when(action == name, previous.isin(before))
    in_order = Window.partitionBy("order_id").orderBy("created_at", "id")
    return (
        logs.select("id", "order_id", "action_type", "actor_name", "created_at")
        .repartition("order_id")
        .dropDuplicates(["order_id", "id"])
        .withColumn("previous_action", F.lag("action_type").over(in_order))
        .where(~F.coalesce(allowed, F.lit(False)))
        .withColumnRenamed("id", "log_id")
    )
