"""Customer accounts: admin search, lookups, logins, tokens, mail and addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.columns import ceil_div, matches_any
from shopframe.functions.nesting import earliest
from shopframe.functions.ranking import take_page
from shopframe.functions.scan import keyed_position
from shopframe.sources.requests import json_requests, to_bool

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _with_total(page: DataFrame, n: DataFrame) -> DataFrame:
    """Attach one-row totals to every row of a page through a constant key."""
    return page.withColumn("_one", F.lit(1)).join(F.broadcast(n.withColumn("_one", F.lit(1))), "_one").drop("_one")


def search_users(users: DataFrame, search: str = "", page: int = 1, limit: int = 10) -> DataFrame:
    """One page of non-deleted users matching the text, newest first, with totals."""
    cols = [F.col(c) for c in ("username", "email", "name", "surname", "tel")]
    m = users.where(F.col("deleted_at").isNull() & matches_any(search, cols))
    order = [F.col("created_at").desc(), F.col("id").desc()]
    paged = take_page(m, order, page, limit)
    n = m.agg(F.count(F.lit(1)).alias("total")).select("total", ceil_div(F.col("total"), limit).alias("total_pages"))
    return _with_total(paged, n).select(
        "rank", "id", "username", "email", "name", "surname", "tel", "is_active", "is_verify",
        "created_at", "last_login", "total", "total_pages",
    )


def body_string(field: str) -> Column:
    """The body's field when it is a JSON string (null for numbers, objects, null)."""
    v = F.expr(f"variant_get(try_parse_json(body), '$.{field}', 'variant')")
    return F.when(F.schema_of_variant(v) == "STRING", F.expr(f"variant_get(try_parse_json(body), '$.{field}', 'string')"))


def lookup_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Accounts for usernames in login and sign-up requests (admin view)."""
    keys = (
        json_requests(requests, ["login", "signup"])
        .select(body_string("username").alias("username"))
        .where(F.col("username").isNotNull())
        .distinct()
    )
    return users.join(keys, "username", "left_semi").select(
        "username", "id", "email", "is_active", "is_verify", "deleted_at",
        F.coalesce(F.col("is_active"), F.lit(False)).alias("profile_visible"),
    )


def first_user_by(users: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` the lowest-id user holding it, with the account flags."""
    return users.where(F.col(key).isNotNull()).groupBy(key).agg(
        earliest(
            [F.col("id")],
            {
                "is_verify": F.col("is_verify"),
                "is_active": F.col("is_active"),
                "deleted_at": F.col("deleted_at"),
            },
        ).alias("_u")
    )


def classify_logins(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of every customer login attempt by the shop's check order."""
    logins = json_requests(requests, ["login"]).select(
        "request_id", "ts", F.col("j.username").alias("username"), F.col("j.passwordOk").alias("_pw")
    )
    all_logins = (
        requests.where(F.col("kind") == "login").dropDuplicates(["request_id"]).select("request_id", "ts")
    )
    parsed = all_logins.join(logins.drop("ts"), "request_id", "left")
    who = first_user_by(users, "username")
    j = parsed.join(who, "username", "left")
    outcome = (
        F.when(F.col("_u").isNull() | ~F.coalesce(to_bool(F.col("_pw")), F.lit(False)), F.lit("invalid_credentials"))
        .when(~F.col("_u.is_verify"), F.lit("user_not_verify"))
        .when(~F.col("_u.is_active"), F.lit("user_not_active"))
        .when(F.col("_u.deleted_at").isNotNull(), F.lit("user_deleted"))
        .otherwise(F.lit("SUCCESS"))
    )
    return j.select(
        "request_id", "ts", "username", F.col("_u._k0").alias("user_id"), outcome.alias("outcome")
    )


def check_tokens(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Label verification and reset token attempts as valid, expired or unknown."""
    attempts = requests.where(F.col("kind").isin("verify_email", "reset_check")).dropDuplicates(["request_id"])
    parsed = json_requests(attempts, ["verify_email", "reset_check"]).select(
        "request_id", F.col("j.token").alias("token")
    )
    tokens = users.select(
        F.lit("verify_email").alias("kind"), F.col("verification_token").alias("token"),
        "id", F.col("verification_expires_at").alias("expires_at"),
    ).unionByName(
        users.select(
            F.lit("reset_check").alias("kind"), F.col("reset_password_token").alias("token"),
            "id", F.col("reset_password_expires_at").alias("expires_at"),
        )
    ).where(F.col("token").isNotNull())
    holder = tokens.groupBy("kind", "token").agg(earliest([F.col("id")], {"expires_at": F.col("expires_at")}).alias("_t"))
    j = attempts.select("request_id", "kind", "ts").join(parsed, "request_id", "left").join(
        holder, ["kind", "token"], "left"
    )
    outcome = (
        F.when(F.col("_t").isNull(), F.lit("unknown"))
        .when(F.col("_t.expires_at").isNotNull() & (F.col("ts") <= F.col("_t.expires_at")), F.lit("valid"))
        .otherwise(F.lit("expired"))
    )
    return j.select("request_id", "kind", F.col("_t._k0").alias("user_id"), outcome.alias("outcome"))


def with_window_start(df: DataFrame, ts: str, seconds: int) -> DataFrame:
    """Add ``window_start``: ``ts`` rounded down to a multiple of ``seconds`` since the epoch."""
    size = seconds * 1_000_000
    return df.withColumn(
        "window_start",
        F.expr(
            f"timestampadd(MICROSECOND, floor(timestampdiff(MICROSECOND, {EPOCH}, {ts}) / {size}) * {size}, {EPOCH})"
        ),
    )


MAIL_KINDS = ["mail_resend", "mail_forgot"]


def throttle_mail_requests(requests: DataFrame, window_seconds: int = 60, max_per_window: int = 3) -> DataFrame:
    """Rank each client's mail requests within epoch-aligned windows; flag those past ``max``."""
    mail = requests.where(F.col("kind").isin(MAIL_KINDS)).dropDuplicates(["request_id"])
    mail = with_window_start(mail.select("request_id", "client_key", "ts"), "ts", window_seconds)
    # Ranked by a keyed scan on (client, window): a client bursting inside
    # one window is still numbered by several tasks.
    mail = mail.withColumn("_group", F.struct("client_key", "window_start"))
    ranked = keyed_position(mail, "_group", ["ts", "request_id"], "rank")
    return ranked.select(
        "request_id", "client_key", "window_start", "rank", (F.col("rank") > max_per_window).alias("throttled")
    )


def account_mail_outbox(
    requests: DataFrame, users: DataFrame, window_seconds: int = 60, max_per_window: int = 3
) -> DataFrame:
    """Verification and reset mails due from mail requests that pass the rate limit."""
    passed = throttle_mail_requests(requests, window_seconds, max_per_window).where(~F.col("throttled"))
    mail = json_requests(requests, MAIL_KINDS).join(passed.select("request_id"), "request_id", "left_semi")
    mail = mail.select("request_id", "kind", "ts", F.col("j.email").alias("email"))
    u = users.select(F.col("id").alias("user_id"), "email", "is_verify")
    j = mail.join(u, "email")
    due = j.where((F.col("kind") == "mail_forgot") | ((F.col("kind") == "mail_resend") & ~F.col("is_verify")))
    return due.select(
        "request_id",
        "user_id",
        "email",
        F.when(F.col("kind") == "mail_resend", F.lit("verification")).otherwise(F.lit("reset")).alias("mail"),
        F.when(F.col("kind") == "mail_resend", F.col("ts") + F.expr("INTERVAL 30 MINUTES"))
        .otherwise(F.col("ts") + F.expr("INTERVAL 60 MINUTES"))
        .alias("expires_at"),
    )


def address_book(addresses: DataFrame, user_ids: DataFrame | None = None) -> DataFrame:
    """Each user's addresses: defaults first, then newest first."""
    a = addresses
    if user_ids is not None:
        a = a.join(user_ids.select(F.col(user_ids.columns[0]).alias("user_id")).distinct(), "user_id", "left_semi")
    places = keyed_position(
        a.select("id", "user_id", "is_default", "created_at"),
        "user_id", [F.col("is_default").desc(), F.col("created_at").desc(), F.col("id").desc()],
    )
    return a.join(places.select("id", "position"), "id").select(
        "user_id", "id", "position",
        "recipient_name", "phone_number", "address_detail", "province", "district", "sub_district",
        "zip_code", "is_default",
    )
