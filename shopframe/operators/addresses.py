"""Address-book requests: adds, sparse patches, default changes and deletions.

Requests that target an address name it by id and must come from its
owner while it exists. An id names the stored address with it or, where there is
none, the address added by the request with that id. An address lives from its
add until its owner's first delete, so every acceptance test is a comparison
with those two moments.
Fields take the value of the last accepted patch that sets them. The
default flag follows the user's last "becomes default" event (an add or
patch with ``isDefault`` true, or a default request): that address is the
only default unless a later patch clears it. Without such an event the
stored flags stay, minus those a patch cleared. Everything is a per-user or
per-address aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.ranking import assign_ids, max_id
from shopframe.sources.requests import ADDRESS_FIELDS, accepted, has, json_requests, to_bool, to_long

ADDRESS_KINDS = ["address_add", "address_patch", "address_default", "address_delete"]
COLUMNS = list(ADDRESS_FIELDS.values())


def _key() -> Column:
    return F.struct(F.col("ts").alias("ts"), F.col("request_id").alias("request_id"))


def address_decisions(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every address request with its target and ``reject_reason`` (null if applied)."""
    # An address belongs to a signed-in customer; adds without a user are refused.
    adds = accepted(requests, ["address_add"]).withColumn("target", F.col("request_id")).withColumn(
        "reject_reason", F.when(F.col("user_id").isNull(), F.lit("no_user"))
    )
    others = json_requests(requests, ["address_patch", "address_default", "address_delete"]).withColumn(
        "target", to_long(F.col("j.addressId"))
    )
    reqs = adds.unionByName(others.withColumn("reject_reason", F.lit(None).cast("string")), allowMissingColumns=True)
    reqs = reqs.withColumn("_key", _key())
    added = reqs.where((F.col("kind") == "address_add") & F.col("reject_reason").isNull())
    stored = addresses.select(
        F.col("id").alias("target"), F.lit(False).alias("is_new"), F.col("user_id").alias("_owner"),
        F.lit(None).cast(reqs.schema["_key"].dataType).alias("_born"),
    )
    owners = stored.unionByName(
        added.join(stored, "target", "left_anti").select(
            "target", F.lit(True).alias("is_new"), F.col("user_id").alias("_owner"), F.col("_key").alias("_born")
        )
    )
    targeted = reqs.where(F.col("kind") != "address_add").join(owners, "target", "left")
    present = F.coalesce(
        (F.col("_owner") == F.col("user_id")) & (F.col("_born").isNull() | (F.col("_born") < F.col("_key"))), F.lit(False)
    )
    first_delete = targeted.where(present & (F.col("kind") == "address_delete")).groupBy("target").agg(F.min("_key").alias("_dk"))
    t = targeted.join(first_delete, "target", "left")
    alive = present & (F.col("_dk").isNull() | (F.col("_key") <= F.col("_dk")))
    patch_fields = F.lit(False)
    for key in list(ADDRESS_FIELDS) + ["isDefault"]:
        patch_fields = patch_fields | has(key)
    reason = (
        F.when(~alive, F.lit("not_found"))
        .when((F.col("kind") == "address_delete") & (F.col("_key") != F.col("_dk")), F.lit("not_found"))
        .when((F.col("kind") != "address_delete") & (F.col("_key") == F.col("_dk")), F.lit("not_found"))
        .when((F.col("kind") == "address_patch") & ~patch_fields, F.lit("empty_patch"))
    )
    decided = t.withColumn("reject_reason", reason).drop("_owner", "_born", "_dk")
    return reqs.where(F.col("kind") == "address_add").withColumn("is_new", F.lit(True)).unionByName(decided)


def address_spans(decisions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every address that ever was, as first written, with ``since`` and ``until`` (null if open).

    The id of an added address is the request_id of its add.
    """
    ok = decisions.where(F.col("reject_reason").isNull())
    deleted = ok.where(F.col("kind") == "address_delete").groupBy(F.col("target").alias("id"), "is_new").agg(F.min("_key").alias("until"))
    stored = addresses.withColumn("is_new", F.lit(False)).withColumn("since", F.lit(None).cast(decisions.schema["_key"].dataType))
    added = ok.where(F.col("kind") == "address_add").join(addresses.select(F.col("id").alias("target")), "target", "left_anti").select(
        F.col("target").alias("id"), "user_id", *[F.col(f"j.{k}").alias(c) for k, c in ADDRESS_FIELDS.items()],
        F.lit(False).alias("is_default"), F.col("ts").alias("created_at"), F.lit(True).alias("is_new"), F.col("_key").alias("since"),
    )
    return stored.unionByName(added).join(deleted, ["id", "is_new"], "left").drop("is_new")


def apply_address_requests(requests: DataFrame, addresses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The address book after all requests, and the refused requests.

    The book has origin_id (stored id, or the request_id of the add), is_new,
    user_id, the address fields and is_default.
    """
    address = ["target", "is_new"]
    d = address_decisions(requests, addresses)
    ok = d.where(F.col("reject_reason").isNull())
    patches = ok.where(F.col("kind") == "address_patch")
    field_aggs = [
        F.max_by(F.struct(F.col(f"j.{key}").alias("v")), F.when(has(key), F.col("_key"))).alias(f"_p_{col}")
        for key, col in ADDRESS_FIELDS.items()
    ]
    patched = patches.groupBy(*address).agg(*field_aggs)
    cleared = patches.where(has("isDefault") & ~F.coalesce(to_bool(F.col("j.isDefault")), F.lit(False))).select(
        *address, F.col("_key").alias("_ck")
    )
    becomes = (
        ok.where(
            (F.col("kind") == "address_default")
            | (F.col("kind").isin("address_add", "address_patch") & F.coalesce(to_bool(F.col("j.isDefault")), F.lit(False)))
        )
        .select("user_id", F.struct(*address).alias("_address"), "_key")
    )
    last_default = becomes.groupBy("user_id").agg(F.max_by("_address", "_key").alias("_dt"), F.max("_key").alias("_dkey"))
    deleted = ok.where(F.col("kind") == "address_delete").select(*address)

    old = addresses.select(
        F.col("id").alias("target"), F.lit(False).alias("is_new"), "user_id",
        *[F.col(c).alias(f"_c_{c}") for c in COLUMNS], F.col("is_default").alias("_stored_default"),
    )
    new = ok.where((F.col("kind") == "address_add")).select(
        "target", F.lit(True).alias("is_new"), "user_id",
        *[F.col(f"j.{k}").alias(f"_c_{c}") for k, c in ADDRESS_FIELDS.items()],
        F.lit(False).alias("_stored_default"),
    )
    book = old.unionByName(new).join(deleted, address, "left_anti")
    book = book.join(patched, address, "left").join(last_default, "user_id", "left")
    last_clear = cleared.groupBy(*address).agg(F.max("_ck").alias("_last_clear"))
    book = book.join(last_clear, address, "left")
    is_default = (
        F.when(
            F.col("_dt").isNotNull(),
            (F.col("_dt") == F.struct(*address)) & (F.col("_last_clear").isNull() | (F.col("_last_clear") < F.col("_dkey"))),
        )
        .otherwise(F.coalesce(F.col("_stored_default"), F.lit(False)) & F.col("_last_clear").isNull())
    )
    out = book.select(
        F.col("target").alias("origin_id"),
        "is_new",
        "user_id",
        *[
            F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(f"_c_{c}")).alias(c)
            for c in COLUMNS
        ],
        is_default.alias("is_default"),
    )
    refused = d.where(F.col("reject_reason").isNotNull()).select("request_id", "kind", "user_id", "target", "reject_reason")
    return out, refused


def address_table(book: DataFrame, requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """The new address table: stored ids kept, added rows numbered above the current maximum."""
    added_at = accepted(requests, ["address_add"]).select(F.col("request_id").alias("origin_id"), F.col("ts").alias("created_at"))
    old = book.where(~F.col("is_new")).join(
        addresses.select(F.col("id").alias("origin_id"), "created_at"), "origin_id"
    ).withColumn("id", F.col("origin_id"))
    new = assign_ids(
        book.where(F.col("is_new")).join(added_at, "origin_id"), [F.col("created_at"), F.col("origin_id")],
        max_id(addresses), "id",
    )
    cols = ["id", "user_id", *COLUMNS, "is_default", "created_at"]
    return old.select(*cols).unionByName(new.select(*cols))
