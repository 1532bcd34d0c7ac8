"""Order lifecycle: command replay, state guards, side records and expiry.

Commands (pay, approve, reject, ship, receive, admin_receive, cancel,
admin_cancel) move an order through PENDING → INSPECTING → PACKING →
SHIPPING → COMPLETE, with CANCEL reachable from any open state. A command
that does not fit the order's state at its turn is refused and changes
nothing, so later commands see the state as if it never arrived.

Two refusals do not depend on the state (``not_found`` for an order with no
lines, ``not_owner`` when a customer command comes from another user); they
are decided by joins. Only ``wrong_status`` needs the sequence: each command
becomes a transition over the six states and the transitions are composed in
``(ts, request_id)`` order per order with a keyed scan, which splits an order
with very many commands across tasks instead of folding it in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.columns import total, ts_lit
from shopframe.functions.ranking import assign_ids
from shopframe.functions.scan import keyed_state_scan
from shopframe.operators.orders import clean_order_lines, order_status
from shopframe.sources.tables import ORDER_STATUSES
from shopframe.sources.requests import ORDER_COMMANDS, accepted, to_long

# (command, status before) -> status after. Any other pair is wrong_status.
TRANSITIONS: dict[tuple[str, str], str] = {
    ("pay", "PENDING"): "INSPECTING",
    ("approve", "INSPECTING"): "PACKING",
    ("reject", "INSPECTING"): "PENDING",
    ("ship", "PACKING"): "SHIPPING",
    ("receive", "SHIPPING"): "COMPLETE",
    ("admin_receive", "SHIPPING"): "COMPLETE",
    ("cancel", "SHIPPING"): "CANCEL",
    ("admin_cancel", "PENDING"): "CANCEL",
    ("admin_cancel", "INSPECTING"): "CANCEL",
    ("admin_cancel", "PACKING"): "CANCEL",
    ("admin_cancel", "SHIPPING"): "CANCEL",
}

# Commands a customer sends; they must come from the order's owner.
CUSTOMER_COMMANDS = ["pay", "receive", "cancel"]

# Audit action written for each accepted command.
COMMAND_ACTION = {
    "pay": "ORDER_PAID",
    "approve": "ORDER_APPROVE",
    "reject": "ORDER_REJECTED",
    "ship": "ORDER_SHIPPING",
    "receive": "ORDER_COMPLETE",
    "admin_receive": "ORDER_COMPLETE",
    "cancel": "ORDER_CANCEL",
    "admin_cancel": "ORDER_CANCEL",
}

AUTO_CANCEL_PROBLEM = "Auto cancel Payment not received within 24 hours."
AUTO_CANCEL_LOG = "Auto cancel: Unpaid > 24hr"
BOT_ACTOR = "SYSTEM_BOT"


def _transition_map() -> Column:
    pairs = []
    for (cmd, before), after in TRANSITIONS.items():
        pairs += [F.lit(f"{cmd}:{before}"), F.lit(after)]
    return F.create_map(*pairs)


def order_commands(requests: DataFrame) -> DataFrame:
    """Valid order commands, one per request_id, with their target order id."""
    cmds = accepted(requests, ORDER_COMMANDS)
    return cmds.withColumn("order_id", to_long(F.col("j.orderId")))


def command_outcomes(commands: DataFrame, lines: DataFrame) -> DataFrame:
    """Replay commands per order; one row per command with its outcome.

    Columns: request_id, order_id, kind, ts, user_id, actor_name, j,
    status_before, status_after, outcome, plus the order's owner and start status.
    """
    start = order_status(lines).select(
        "order_id", F.col("status").alias("start_status"), F.col("user_id").alias("owner_id")
    )
    c = commands.join(start, "order_id", "left")
    static = (
        F.when(F.col("start_status").isNull(), F.lit("not_found"))
        .when(F.col("kind").isin(CUSTOMER_COMMANDS) & ~F.col("user_id").eqNullSafe(F.col("owner_id")), F.lit("not_owner"))
    )
    c = c.withColumn("_static", static)
    found = c.where(F.col("start_status").isNotNull())
    # Each command as a transition over the six states; refused ones leave the state as is.
    moves = []
    for i, st in enumerate(ORDER_STATUSES):
        target = F.lit(i)
        for (cmd, before), after in TRANSITIONS.items():
            if before == st:
                target = F.when(F.col("kind") == cmd, F.lit(ORDER_STATUSES.index(after))).otherwise(target)
        moves.append(F.when(F.col("_static").isNotNull(), F.lit(i)).otherwise(target).cast("int"))
    steps = found.select(
        "order_id", "ts", "request_id",
        (F.array_position(F.array(*[F.lit(x) for x in ORDER_STATUSES]), F.col("start_status")) - 1).cast("int").alias("_start"),
        F.array(*moves).alias("_move"),
    )
    scanned = keyed_state_scan(steps, "order_id", ["ts", "request_id"], "_start", "_move", len(ORDER_STATUSES))
    replayed = scanned.select(
        "request_id",
        F.element_at(F.array(*[F.lit(x) for x in ORDER_STATUSES]), F.col("state_before") + 1).alias("status_before"),
    )
    out = c.join(replayed, "request_id", "left")
    moved = F.try_element_at(_transition_map(), F.concat(F.col("kind"), F.lit(":"), F.col("status_before")))
    outcome = F.coalesce(F.col("_static"), F.when(moved.isNull(), F.lit("wrong_status")), F.lit("accepted"))
    return out.withColumn("outcome", outcome).withColumn(
        "status_after", F.when(F.col("outcome") == "accepted", moved).otherwise(F.col("status_before"))
    )


def apply_order_commands(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Outcome of every order command: request_id, order_id, kind, status_before, status_after, outcome."""
    out = command_outcomes(order_commands(requests), lines)
    return out.select("request_id", "order_id", "kind", "status_before", "status_after", "outcome")


def replay_orders(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Final status of each commanded order, with accepted and refused counts."""
    out = command_outcomes(order_commands(requests), lines).where(F.col("start_status").isNotNull())
    return out.groupBy("order_id").agg(
        F.first("start_status").alias("status_before"),
        F.max_by("status_after", F.struct("ts", "request_id")).alias("final_status"),
        F.sum(F.when(F.col("outcome") == "accepted", 1).otherwise(0)).cast("int").alias("accepted"),
        F.sum(F.when(F.col("outcome") != "accepted", 1).otherwise(0)).cast("int").alias("refused"),
    )


def final_statuses(outcomes: DataFrame) -> DataFrame:
    """Per commanded order, the status after its last command."""
    return outcomes.where(F.col("start_status").isNotNull()).groupBy("order_id").agg(
        F.max_by("status_after", F.struct("ts", "request_id")).alias("new_status")
    )


def moved_lines(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Cleaned order lines with each order's status after the commands.

    Line ids, snapshots and ordered_at stay as they were.
    """
    cleaned = clean_order_lines(lines)
    new = final_statuses(outcomes)
    return cleaned.join(new, "order_id", "left").withColumn(
        "status", F.coalesce(F.col("new_status"), F.col("status"))
    ).select(*lines.columns)


def _admin_name() -> Column:
    return F.regexp_replace(F.col("actor_name"), "^ADMIN ", "")


def command_audit_rows(outcomes: DataFrame, lines: DataFrame) -> DataFrame:
    """One audit row per accepted command with the shop's fixed texts."""
    acc = outcomes.where(F.col("outcome") == "accepted")
    cleaned = clean_order_lines(lines)
    totals = cleaned.groupBy("order_id").agg(
        (F.sum(F.coalesce(F.col("net_total"), F.lit(0))) + F.min_by("shipping_cost", "id")).alias("_grand")
    )
    acc = acc.join(totals, "order_id", "left")
    kind = F.col("kind")
    action = F.try_element_at(F.create_map(*[x for k, v in COMMAND_ACTION.items() for x in (F.lit(k), F.lit(v))]), kind)
    grand = total(F.col("_grand")).cast("string")
    description = (
        F.when(kind == "pay", F.concat(F.lit("User pay via (Total: "), grand, F.lit(" THB)")))
        .when(kind == "approve", F.concat(F.lit("Admin "), _admin_name(), F.lit(" confirm payment waiting for packing order.")))
        .when(kind == "reject", F.concat(F.lit("Payment rejected, Reason: "), F.col("j.reason")))
        .when(
            kind == "ship",
            F.concat(
                F.lit("Order is shipping by "), F.col("j.shippingCarrier"), F.lit(",Parcel Number is "),
                F.col("j.parcelNumber"), F.lit("."),
            ),
        )
        .when(kind == "receive", F.lit("User comfirm received order."))
        .when(kind == "admin_receive", F.lit("Admin comfirm received order."))
        .when(kind == "cancel", F.concat(F.lit("User Cancelled. Reason: "), F.col("j.problemDescription")))
        .when(kind == "admin_cancel", F.concat(F.lit("Admin Force Cancel. Reason: "), F.col("j.reason")))
    )
    return acc.select(
        F.col("request_id").alias("source_request_id"),
        "order_id",
        action.alias("action_type"),
        F.col("actor_name"),
        description.alias("description"),
        F.col("ts").alias("created_at"),
    )


def command_side_records(outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """Order records after the commands: slips added on pay and removed on reject,
    rejections, parcels and problems (with attachments) appended.

    New records carry ``source_request_id``; kept ones have it null. A reject
    removes every slip the order holds at that moment, including slips paid
    earlier in the same log.
    """
    acc = outcomes.where(F.col("outcome") == "accepted")
    empty_att = F.array().cast("array<struct<id:bigint,file_url:string,file_path:string,media_type:string>>")
    base = {c: F.lit(None).cast(t) for c, t in records.dtypes}

    def rec(df: DataFrame, kind: str, **cols: Column) -> DataFrame:
        fields = dict(base)
        fields.update(
            kind=F.lit(kind), order_id=F.col("order_id"), created_at=F.col("ts"),
        )
        fields.update(cols)
        return df.select(
            *[fields[c].cast(t).alias(c) for c, t in records.dtypes],
            F.col("request_id").alias("source_request_id"),
            F.col("ts").alias("_ts"),
        )

    slips = rec(
        acc.where(F.col("kind") == "pay"), "slip",
        image_url=F.col("j.imageObj.imageUrl"), file_path=F.col("j.imageObj.filePath"),
        created_at=F.lit(None).cast("timestamp_ntz"),
    )
    rejections = rec(
        acc.where(F.col("kind") == "reject"), "rejection",
        reason=F.col("j.reason"), rejected_by=_admin_name(), user_id=F.col("owner_id"),
    )
    parcels = rec(
        acc.where(F.col("kind") == "ship"), "parcel",
        shipping_carrier=F.col("j.shippingCarrier"), parcel_number=F.col("j.parcelNumber"), user_id=F.col("owner_id"),
    )
    problems = rec(
        acc.where(F.col("kind") == "cancel"), "problem",
        problem_text=F.col("j.problemDescription"),
        attachments=F.coalesce(
            F.transform(
                F.col("j.attachments"),
                lambda a, i: F.struct(
                    (i + 1).cast("long").alias("id"), a["file_url"].alias("file_url"),
                    a["file_path"].alias("file_path"), a["media_type"].alias("media_type"),
                ),
            ),
            empty_att,
        ),
    )
    admin_problems = rec(
        acc.where(F.col("kind") == "admin_cancel"), "problem", problem_text=F.col("j.reason"), attachments=empty_att
    )
    # A slip is removed by the first accepted reject of its order that comes
    # after it (stored slips precede every request). One ordered window over
    # the order's slips and rejects finds it, without pairing the two.
    rejects = acc.where(F.col("kind") == "reject").select("order_id", F.struct("ts", "request_id").alias("_key"))
    old_slips = records.where(F.col("kind") == "slip").withColumn("source_request_id", F.lit(None).cast("long")).withColumn(
        "_key", F.struct(F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("long").alias("request_id"))
    )
    new_slips = slips.withColumn("_key", F.struct(F.col("_ts").alias("ts"), F.col("source_request_id").alias("request_id"))).drop("_ts")
    all_slips = old_slips.unionByName(new_slips)
    kept_slips = _not_followed_by(all_slips, rejects)
    others = records.where(F.col("kind") != "slip").withColumn("source_request_id", F.lit(None).cast("long"))
    appended = rejections.unionByName(parcels).unionByName(problems).unionByName(admin_problems).drop("_ts")
    return others.unionByName(kept_slips).unionByName(appended)


def number_records(rows: DataFrame, last_id: int) -> DataFrame:
    """Give the appended rows of ``command_side_records`` ids above ``last_id``."""
    new = assign_ids(rows.where(F.col("source_request_id").isNotNull()), [F.col("source_request_id")], last_id)
    return rows.where(F.col("source_request_id").isNull()).unionByName(new)


def _next_reject(slips: DataFrame, rejects: DataFrame) -> DataFrame:
    """Slips with ``_by``: the key of the first reject of their order after them (null if none)."""
    timeline = slips.withColumn("_t", F.lit(0)).unionByName(
        rejects.withColumn("_t", F.lit(1)), allowMissingColumns=True
    )
    after = Window.partitionBy("order_id").orderBy(F.col("_key").asc_nulls_first(), "_t").rowsBetween(
        1, Window.unboundedFollowing
    )
    return timeline.withColumn("_by", F.min(F.when(F.col("_t") == 1, F.col("_key"))).over(after)).where(
        F.col("_t") == 0
    ).drop("_t")


def _not_followed_by(slips: DataFrame, rejects: DataFrame) -> DataFrame:
    """Slips that no later reject of their order removes."""
    return _next_reject(slips, rejects).where(F.col("_by").isNull()).drop("_by", "_key")


def freed_slip_paths(outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """File paths of slips removed by accepted rejects, with the freeing request."""
    acc = outcomes.where(F.col("outcome") == "accepted")
    rejects = acc.where(F.col("kind") == "reject").select(
        "order_id", F.col("request_id").alias("freed_by"), F.struct("ts", "request_id").alias("_rk")
    )
    old = records.where(F.col("kind") == "slip").select(
        "order_id", "file_path", F.lit(None).cast("timestamp_ntz").alias("_ts"), F.lit(None).cast("long").alias("_rid")
    )
    paid = acc.where(F.col("kind") == "pay").select(
        "order_id", F.col("j.imageObj.filePath").alias("file_path"), F.col("ts").alias("_ts"), F.col("request_id").alias("_rid")
    )
    slips = old.unionByName(paid).where(F.col("file_path").isNotNull()).select(
        "order_id", "file_path", F.struct(F.col("_ts").alias("ts"), F.col("_rid").alias("request_id")).alias("_key")
    )
    removed = _next_reject(slips, rejects.select("order_id", F.col("_rk").alias("_key"))).where(F.col("_by").isNotNull())
    # The first reject after a slip removes it; a path freed twice keeps its earliest freeing.
    return removed.groupBy("file_path").agg(F.min("_by").alias("_first")).select(
        "file_path", F.lit("slip").alias("source"), F.col("_first.ts").alias("ts"), F.col("_first.request_id").alias("request_id")
    )


# ---------------------------------------------------------------- expiry


def expire_unpaid_orders(lines: DataFrame, as_of: str = "2026-07-01 00:00:00", hours: int = 24) -> DataFrame:
    """Orders still PENDING whose ordered_at is strictly before as_of - hours."""
    cutoff = ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    st = order_status(lines)
    return st.where((F.col("status") == "PENDING") & (F.col("ordered_at") < cutoff)).select(
        "order_id", "user_id", "ordered_at"
    )


def auto_cancel(
    lines: DataFrame, as_of: str = "2026-07-01 00:00:00", hours: int = 24
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Cancel expired orders: (expired, new lines, problem rows, audit rows).

    Lines of expired orders move to CANCEL with their ids kept; every expired
    order gets the bot's problem and one SYSTEM_BOT audit row stamped ``as_of``.
    Running it again on the new lines expires nothing.
    """
    expired = expire_unpaid_orders(lines, as_of, hours)
    cleaned = clean_order_lines(lines)
    flagged = cleaned.join(expired.select("order_id", F.lit(True).alias("_exp")), "order_id", "left")
    new_lines = flagged.withColumn(
        "status", F.when(F.col("_exp"), F.lit("CANCEL")).otherwise(F.col("status"))
    ).select(*lines.columns)
    return expired, new_lines, *auto_cancel_rows(expired, ts_lit(as_of))


def auto_cancel_rows(expired: DataFrame, stamp: Column) -> tuple[DataFrame, DataFrame]:
    """The bot's problem record and audit row for every expired order, dated ``stamp``."""
    problems = expired.select(
        "order_id", F.lit("problem").alias("kind"), F.lit(AUTO_CANCEL_PROBLEM).alias("problem_text"),
        F.array().cast("array<struct<id:bigint,file_url:string,file_path:string,media_type:string>>").alias("attachments"),
        stamp.alias("created_at"),
    )
    audit = expired.select(
        "order_id", F.lit("ORDER_CANCEL").alias("action_type"), F.lit(BOT_ACTOR).alias("actor_name"),
        F.lit(AUTO_CANCEL_LOG).alias("description"), stamp.alias("created_at"),
    )
    return problems, audit
