"""Erase the personal data of deleted customers, keeping what their orders add up to.

A customer is deleted when ``deleted_at`` is set. Their addresses, carts, tickets and
requests are removed. Their account, order lines, audit rows and side records stay, without
names, contacts, addresses, tokens, free text and links to files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REMOVED, CLEARED = "removed", "cleared"

#: New values, as SQL, of the columns that tell who a customer is, for each table whose rows stay.
BLANKS: dict[str, dict[str, str]] = {
    "shop_users": {
        # These two are never null, and stay unique.
        "username": "concat('erased-', id)",
        "email": "concat('erased-', id)",
        **dict.fromkeys(
            ["name", "surname", "tel", "birthday", "gender", "verification_token", "reset_password_token"], "NULL"
        ),
    },
    "order_lines": dict.fromkeys(["address", "receiver_name", "receiver_phone"], "NULL"),
    "order_logs": {
        "actor_name": "if(startswith(actor_name, 'USER '), 'USER erased', actor_name)",
        # A customer's cancellation quotes their reason; the other descriptions name no customer.
        "description": """if(startswith(actor_name, 'USER ') AND action_type = 'ORDER_CANCEL',
                             'User Cancelled.', description)""",
    },
    "order_records": dict.fromkeys(["image_url", "file_path", "problem_text", "attachments"], "NULL"),
}


def _quoted(body: Column) -> Column:
    """The distinct texts that stand between two double quotes next to each other."""
    parts = F.split(body, '"')
    return F.array_distinct(F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0))))


def requests_of(erased: DataFrame, requests: DataFrame) -> DataFrame:
    """Ids of requests sent by the given users or holding their username or email in double quotes.

    A name with a double quote of its own is escaped in a body, so it never stands there as stored.
    """
    names = erased.select(F.explode(F.array("username", "email")).alias("name")).distinct()
    sent = requests.join(erased.select(F.col("id").alias("user_id")), "user_id", "left_semi").select("request_id")
    acted = requests.join(
        erased.select(F.concat(F.lit("USER "), F.col("username")).alias("actor_name")), "actor_name", "left_semi"
    ).select("request_id")
    named = (
        requests.select("request_id", F.explode(_quoted(F.col("body"))).alias("name"))
        .join(names, "name", "left_semi")
        .select("request_id")
    )
    return sent.union(acted).union(named).distinct()


def mark_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with a column ``fate``: removed, cleared or null for rows of nobody deleted.

    The rows to clear still hold their data; :func:`erase` blanks them.
    """
    erased = tables["shop_users"].where(F.col("deleted_at").isNotNull()).select("id", "username", "email")
    users = erased.select(F.col("id").alias("user_id")).distinct()
    orders = tables["order_lines"].join(users, "user_id", "left_semi").select("order_id").distinct()

    def marked(name: str, keys: DataFrame, fate: str) -> DataFrame:
        return tables[name].join(keys.withColumn("fate", F.lit(fate)), keys.columns, "left").select(*tables[name].columns, "fate")

    result = {
        "shop_users": tables["shop_users"].withColumn("fate", F.when(F.col("deleted_at").isNotNull(), CLEARED)),
        "order_lines": marked("order_lines", users, CLEARED),
        "order_logs": marked("order_logs", orders, CLEARED),
        "order_records": marked("order_records", orders, CLEARED),
    }
    for name in ("user_addresses", "cart_lines", "support_tickets"):
        result[name] = marked(name, users, REMOVED)
    for name in ("api_requests", "session_requests"):
        result[name] = marked(name, requests_of(erased, tables[name]), REMOVED)
    return result


def erase(name: str, marked: DataFrame) -> DataFrame:
    """A marked table without the removed rows and with the cleared ones blanked."""
    blanks, types = BLANKS.get(name, {}), dict(marked.dtypes)
    kept = marked.where(~F.col("fate").eqNullSafe(REMOVED))
    return kept.select(
        *[
            F.when(F.col("fate") == CLEARED, F.expr(blanks[c]).cast(types[c])).otherwise(F.col(c)).alias(c) if c in blanks else F.col(c)
            for c in marked.columns
            if c != "fate"
        ]
    )


def erased_files(marked_records: DataFrame) -> DataFrame:
    """Stored files of the cleared side records, payment slips and attachments, each path once."""
    attached = F.coalesce(F.transform("attachments", lambda a: a["file_path"]), F.array().cast("array<string>"))
    return (
        marked_records.where(F.col("fate") == CLEARED)
        .select(F.explode(F.array_append(attached, F.col("file_path"))).alias("file_path"))
        .where(F.col("file_path").isNotNull())
        .distinct()
    )
