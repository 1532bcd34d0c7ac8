"""Account changes from the request log: sign-ups and user-table updates.

Sign-ups are admitted in ``(ts, request_id)`` order unless the username,
then the email, is taken by an existing user or an earlier admitted
sign-up. A refused sign-up takes nothing, so admission runs in rounds like
checkout: a sign-up is decided once no earlier undecided sign-up shares its
username (and, for the email check, its email). Both tests are per-key
minimum aggregates joined back, so a popular username does not pin one task.

User updates are independent per user and per field, so they reduce to
"latest applied event" aggregates instead of a sequential replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.ranking import assign_ids, max_id
from shopframe.functions.scan import latest_before
from shopframe.operators.customers import account_mail_outbox, check_tokens, classify_logins, first_user_by
from shopframe.session import ensure_work_dir
from shopframe.sources.requests import json_requests, to_bool, to_long
from shopframe.sources.request_tables import typed

UNDECIDED, ADMITTED, REFUSED = "U", "A", "R"


def _key() -> Column:
    return F.struct(F.col("ts").alias("ts"), F.col("request_id").alias("request_id"))


def signup_requests(requests: DataFrame) -> DataFrame:
    """Sign-ups, one per request_id, with username and email as sent."""
    raw = requests.where(F.col("kind") == "signup").dropDuplicates(["request_id"])
    parsed = json_requests(raw, ["signup"]).select(
        "request_id", F.col("j.username").alias("username"), F.col("j.email").alias("email")
    )
    return raw.select("request_id", "ts").join(parsed, "request_id", "left").withColumn("_key", _key())


def _first_key(df: DataFrame, column: str, states: list[str], name: str) -> DataFrame:
    return (
        df.where(F.col("state").isin(states))
        .groupBy(column)
        .agg(F.min("_key").alias(name))
    )


def _earlier(column: str) -> Column:
    """True when the per-key first key in ``column`` precedes this request."""
    return F.coalesce(F.col(column) < F.col("_key"), F.lit(False))


def register_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Decide every sign-up: request_id, username, email, admitted, reject_reason."""
    spark = requests.sparkSession
    ensure_work_dir(spark)
    s = signup_requests(requests)
    bad_body = (
        F.col("username").isNull() | (F.col("username") == "") | F.col("email").isNull() | (F.col("email") == "")
    )
    taken_user = users.select("username").distinct().withColumn("_u_taken", F.lit(True))
    taken_email = users.select("email").distinct().withColumn("_e_taken", F.lit(True))
    state = (
        s.join(taken_user, "username", "left")
        .join(taken_email, "email", "left")
        .select(
            "request_id", "ts", "_key", "username", "email",
            F.coalesce(F.col("_e_taken"), F.lit(False)).alias("email_exists"),
            F.when(bad_body, F.lit(REFUSED)).when(F.col("_u_taken"), F.lit(REFUSED)).otherwise(F.lit(UNDECIDED)).alias("state"),
            F.when(bad_body, F.lit("invalid_body")).when(F.col("_u_taken"), F.lit("username_taken")).alias("reject_reason"),
        )
        .checkpoint(eager=True)
    )
    before = None
    while undecided := state.where(F.col("state") == UNDECIDED).count():
        if undecided == before:
            raise RuntimeError(f"{undecided} sign-ups cannot be decided")
        before = undecided
        u_adm = _first_key(state, "username", [ADMITTED], "_u_adm")
        u_any = _first_key(state, "username", [ADMITTED, UNDECIDED], "_u_any")
        e_adm = _first_key(state, "email", [ADMITTED], "_e_adm")
        e_any = _first_key(state, "email", [ADMITTED, UNDECIDED], "_e_any")
        j = state.join(u_adm, "username", "left").join(u_any, "username", "left").join(
            e_adm, "email", "left"
        ).join(e_any, "email", "left")
        und = F.col("state") == UNDECIDED
        new_state = (
            F.when(~und, F.col("state"))
            .when(_earlier("_u_adm"), F.lit(REFUSED))
            .when(_earlier("_u_any"), F.lit(UNDECIDED))
            .when(F.col("email_exists") | _earlier("_e_adm"), F.lit(REFUSED))
            .when(_earlier("_e_any"), F.lit(UNDECIDED))
            .otherwise(F.lit(ADMITTED))
        )
        why = (
            F.when(~und, F.col("reject_reason"))
            .when(_earlier("_u_adm"), F.lit("username_taken"))
            .when(_earlier("_u_any"), F.lit(None))
            .when(F.col("email_exists") | _earlier("_e_adm"), F.lit("email_taken"))
        )
        state = j.select(
            "request_id", "ts", "_key", "username", "email", "email_exists",
            new_state.alias("state"), why.cast("string").alias("reject_reason"),
        ).checkpoint(eager=True)
    return state.select(
        "request_id", "ts", "username", "email", (F.col("state") == ADMITTED).alias("admitted"), "reject_reason"
    )


def admitted_users(decisions: DataFrame, users: DataFrame) -> DataFrame:
    """New user rows for admitted sign-ups: new ids, verified and active."""
    ok = decisions.where("admitted")
    numbered = assign_ids(ok, [F.col("ts"), F.col("request_id")], max_id(users), "id")
    cols = {f.name: F.lit(None).cast(f.dataType) for f in users.schema.fields}
    cols.update(
        id=F.col("id"), username=F.col("username"), email=F.col("email"),
        is_active=F.lit(True), is_verify=F.lit(True), created_at=F.col("ts"), updated_at=F.col("ts"),
    )
    return numbered.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in users.schema.fields])


# ---------------------------------------------------------------- user table updates

USER_KINDS = ["profile_update", "user_status", "user_delete", "verify_email", "login"]
PROFILE_FIELDS = [("name", "string"), ("surname", "string"), ("tel", "string"), ("birthday", "date"), ("gender", "string")]


def _account_events(reqs: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Status changes of known users, and each user's first deletion (``_d``) and verification (``_v``)."""
    known = users.select(F.col("id").alias("uid"))
    status = reqs.where(F.col("kind") == "user_status").select(
        to_long(F.col("j.userId")).alias("uid"), "ts", "_key", to_bool(F.col("j.isActive")).alias("value")
    ).join(known, "uid", "left_semi")

    deletes = reqs.where(F.col("kind") == "user_delete").withColumnRenamed("user_id", "uid").join(
        users.where(F.col("deleted_at").isNull()).select(F.col("id").alias("uid")), "uid", "left_semi"
    )
    holders = users.where(F.col("verification_token").isNotNull()).groupBy(
        F.col("verification_token").alias("token")
    ).agg(F.min_by(F.struct(F.col("id").alias("uid"), F.col("verification_expires_at").alias("exp")), F.col("id")).alias("_h"))
    verify = reqs.where(F.col("kind") == "verify_email").select("ts", "_key", F.col("j.token").alias("token")).join(
        holders, "token"
    ).where(F.col("_h.exp").isNotNull() & (F.col("ts") <= F.col("_h.exp")))
    return (
        status, deletes.groupBy("uid").agg(F.min("_key").alias("_d")),
        verify.groupBy(F.col("_h.uid").alias("uid")).agg(F.min("_key").alias("_v")),
    )


def _activity(status: DataFrame, first_delete: DataFrame) -> DataFrame:
    """Every moment at which an account became active or inactive."""
    return status.select("uid", "_key", "value").unionByName(
        first_delete.select("uid", F.col("_d").alias("_key"), F.lit(False).alias("value"))
    )


def account_outcomes(requests: DataFrame, users: DataFrame, signups: DataFrame) -> DataFrame:
    """request_id, outcome and ``ok`` of every account request but sign-ups, each judged at its own moment.

    ``users`` are the stored accounts, ``signups`` the decisions on sign-ups; an admitted one is a
    verified, active account from then on. Logins see the verifications, bans and deletions before them; a
    verification token works once; changes need a stored user, and only the first deletion counts.
    """
    reqs = json_requests(requests, USER_KINDS).withColumn("_key", _key())
    status, first_delete, first_verify = _account_events(reqs, users)
    born = signups.where("admitted").select("username", "email", _key().alias("_born"))
    everyone = users.unionByName(admitted_users(signups, users))

    logins = reqs.where(F.col("kind") == "login").select(
        "request_id", "ts", "_key", F.col("j.username").alias("username"), F.coalesce(to_bool(F.col("j.passwordOk")), F.lit(False)).alias("_pw")
    )
    logins = logins.join(first_user_by(everyone, "username"), "username", "left").withColumn("uid", F.col("_u._k0"))
    active = _activity(status, first_delete).select("uid", "_key.*", F.struct("value").alias("active"))
    logins = latest_before(logins, active, "uid", "active").join(first_delete, "uid", "left").join(first_verify, "uid", "left")
    logins = logins.join(born.select("username", "_born"), "username", "left")
    unborn = F.col("_born").isNotNull() & (F.col("_born") > F.col("_key"))
    is_active = F.when(F.col("active").isNotNull(), F.col("active.value")).otherwise(F.col("_u.is_active"))
    outcome = (
        F.when(F.col("_u").isNull() | unborn | ~F.col("_pw"), F.lit("invalid_credentials"))
        .when(~F.col("_u.is_verify") & ~F.coalesce(F.col("_v") < F.col("_key"), F.lit(False)), F.lit("user_not_verify"))
        .when(~F.coalesce(is_active, F.lit(False)), F.lit("user_not_active"))
        .when(F.col("_u.deleted_at").isNotNull() | F.coalesce(F.col("_d") < F.col("_key"), F.lit(False)), F.lit("user_deleted"))
        .otherwise(F.lit("SUCCESS"))
    )
    logins = logins.select("request_id", outcome.alias("outcome"))

    tokens = check_tokens(requests, users).join(first_verify, F.col("user_id") == F.col("uid"), "left")
    used = (F.col("kind") == "verify_email") & (F.col("outcome") == "valid") & (F.col("_v.request_id") != F.col("request_id"))
    tokens = tokens.select("request_id", F.when(used, F.lit("unknown")).otherwise(F.col("outcome")).alias("outcome"))

    due = account_mail_outbox(requests, everyone).join(requests.select("request_id", "ts").distinct(), "request_id")
    due = due.join(first_verify, F.col("user_id") == F.col("uid"), "left").join(born.select("email", "_born"), "email", "left")
    verified = (F.col("mail") == "verification") & F.coalesce(F.col("_v") < _key(), F.lit(False))
    unborn = F.coalesce((F.col("_born") > _key()), F.lit(False))
    due = due.where(~verified & ~unborn).select("request_id").distinct().withColumn("_due", F.lit("due"))
    mails = requests.where(F.col("kind").isin("mail_resend", "mail_forgot")).select("request_id").distinct()
    mails = mails.join(due, "request_id", "left").select("request_id", F.coalesce("_due", F.lit("not_due")).alias("outcome"))

    changes = reqs.where(F.col("kind").isin("profile_update", "user_status", "user_delete"))
    target = F.when(F.col("kind") == "user_status", to_long(F.col("j.userId"))).otherwise(F.col("user_id"))
    changes = changes.select("request_id", "kind", target.alias("uid")).join(
        users.select(F.col("id").alias("uid"), F.lit(True).alias("_known")), "uid", "left"
    ).join(first_delete, "uid", "left")
    gone = (F.col("kind") == "user_delete") & ~F.col("_d.request_id").eqNullSafe(F.col("request_id"))
    changes = changes.select(
        "request_id",
        F.when(F.col("_known").isNull(), F.lit("unknown_user")).when(gone, F.lit("user_deleted")).otherwise(F.lit("applied")).alias("outcome"),
    )
    found = logins.unionByName(tokens).unionByName(mails).unionByName(changes)
    return found.withColumn("ok", F.col("outcome").isin("SUCCESS", "valid", "due", "applied"))


def apply_user_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """The user table after profile edits, bans, deletions, verifications and logins."""
    reqs = json_requests(requests, USER_KINDS).withColumn("_key", _key())
    known = users.select(F.col("id").alias("uid"))

    profile = reqs.where(F.col("kind") == "profile_update").withColumnRenamed("user_id", "uid").join(known, "uid", "left_semi")
    last_profile = profile.groupBy("uid").agg(
        F.max_by(
            F.struct(*[typed(F.col(f"j.{f}"), t).alias(f) for f, t in PROFILE_FIELDS], F.col("ts")),
            F.col("_key"),
        ).alias("_p")
    )

    status, first_delete, first_verify = _account_events(reqs, users)
    active_events = _activity(status, first_delete)
    last_active = active_events.groupBy("uid").agg(F.max_by(F.struct("value"), F.col("_key")).alias("_a"))

    logins = classify_logins(requests, users).where(F.col("outcome") == "SUCCESS")
    last_login = logins.groupBy(F.col("user_id").alias("uid")).agg(F.max("ts").alias("_login"))

    changes = (
        last_profile.select("uid", F.col("_p.ts").alias("ts"))
        .unionByName(status.groupBy("uid").agg(F.max("ts").alias("ts")))
        .unionByName(first_delete.select("uid", F.col("_d.ts").alias("ts")))
        .unionByName(first_verify.select("uid", F.col("_v.ts").alias("ts")))
    )
    last_change = changes.groupBy("uid").agg(F.max("ts").alias("_changed"))

    u = users.withColumnRenamed("id", "uid")
    for part in (last_profile, last_active, first_delete, first_verify, last_login, last_change):
        u = u.join(part, "uid", "left")
    def prof(f: str) -> Column:
        return F.when(F.col("_p").isNotNull(), F.col(f"_p.{f}")).otherwise(F.col(f))

    return u.select(
        F.col("uid").alias("id"),
        *("username", "email", "created_at", "verification_expires_at", "reset_password_token", "reset_password_expires_at"),
        prof("name").alias("name"),
        prof("surname").alias("surname"),
        prof("tel").alias("tel"),
        prof("birthday").alias("birthday"),
        prof("gender").alias("gender"),
        F.when(F.col("_a").isNotNull(), F.col("_a.value")).otherwise(F.col("is_active")).alias("is_active"),
        (F.col("is_verify") | F.col("_v").isNotNull()).alias("is_verify"),
        F.when(F.col("_v").isNotNull(), F.lit(None).cast("string")).otherwise(F.col("verification_token")).alias(
            "verification_token"
        ),
        F.greatest(F.col("last_login"), F.col("_login")).alias("last_login"),
        F.when(F.col("_d").isNotNull(), F.col("_d.ts")).otherwise(F.col("deleted_at")).alias("deleted_at"),
        F.coalesce(F.col("_changed"), F.col("updated_at")).alias("updated_at"),
    )

