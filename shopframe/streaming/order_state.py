"""Order status as a stream: buffered, event-time ordered command replay.

Input is the union of two file streams: *commands* (valid order commands
from the request log), each joined to a static table of its order's starting
status, owner and ordered_at; and *seeds*, one per PENDING order, so that
orders without any command can still expire. All seeds are read in the first batch.
State is kept per order with ``applyInPandasWithState``:

* commands are buffered and applied in ``(ts, request_id)`` order once the
  watermark (largest event time seen minus the delay) passes them; a
  command that arrives already behind the watermark is dropped and counted.
  Spark drops such rows unseen, so a command travels without an event time,
  beside a *tick* that carries it and moves the watermark;
* a request_id that the order's state still holds counts once;
* refusals (``not_found``, ``not_owner``, ``wrong_status``) change nothing;
* with expiry on, an order still PENDING at ``ordered_at + hours`` is
  cancelled at that instant, or at the first later command that returns it
  to PENDING (a payment rejection re-arms the deadline);
* an event-time timeout wakes the order when the watermark passes its next
  buffered command or its deadline. Ended and unknown orders leave the state a
  retention period after their last command or expiry. What a much later command
  starts anew for such an order never replaces its first result.

Every invocation emits the order's current view (committed state plus the
buffered commands applied tentatively) with a version number; the final
answer is the latest version of the order's first stay in the state. With expiry
on, an order is emitted only when it expires or had late commands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopframe.operators.lifecycle import CUSTOMER_COMMANDS, TRANSITIONS
from shopframe.sources.requests import ORDER_COMMANDS, parse_bodies, reject_reason, to_long
from shopframe.streaming.requests import file_stream
from shopframe.sources.tables import SCHEMAS

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
TERMINAL = ("COMPLETE", "CANCEL")
ALL_FILES = 2**31 - 1

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("owner", T.LongType()),
        T.StructField("ordered_us", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

COMMAND = "struct<ts_us:bigint,request_id:bigint,kind:string,user_id:bigint>"
STATE_SCHEMA = (
    "status string, owner bigint, deadline_us bigint, expired_us bigint, last_us bigint, newest_us bigint, "
    f"born_us bigint, seen bigint, version bigint, buffer array<{COMMAND}>, applied array<{COMMAND}>"
)
OUTPUT_SCHEMA = (
    "order_id bigint, status string, last_us bigint, owner bigint, expired_us bigint, "
    "seen bigint, late bigint, born_us bigint, version bigint"
)


FIELDS = ["status", "owner", "deadline_us", "expired_us", "last_us", "newest_us", "born_us", "seen", "version"]
COMMAND_FIELDS = ["ts_us", "request_id", "kind", "user_id"]
EVENT_FIELDS = ["event", *COMMAND_FIELDS, "status", "owner", "ordered_us"]


def _whole(value) -> int | None:
    return None if pd.isna(value) else int(value)


def _values(command: dict) -> tuple:
    return tuple(command[f] for f in COMMAND_FIELDS)


def _step(status, owner, cmd) -> str | None:
    """Status after one command, or None when it is refused."""
    if status is None:
        return None
    if cmd["kind"] in CUSTOMER_COMMANDS and (cmd["user_id"] is None or cmd["user_id"] != owner):
        return None
    return TRANSITIONS.get((cmd["kind"], status))


def _replay(st: dict, commands: list[dict], expire: bool, horizon_us: int | None) -> None:
    """Apply sorted commands to ``st`` in place; expire at the deadline when asked.

    ``horizon_us`` bounds how far the deadline may be applied without a
    command (the watermark); None means no deadline check beyond commands.
    """
    for cmd in commands:
        if expire and st["expired_us"] is None and st["deadline_us"] is not None:
            if st["status"] == "PENDING" and cmd["ts_us"] > st["deadline_us"]:
                st["status"], st["expired_us"] = "CANCEL", st["deadline_us"]
        new = _step(st["status"], st["owner"], cmd)
        if new is not None:
            st["status"], st["last_us"] = new, cmd["ts_us"]
            if expire and st["expired_us"] is None and st["deadline_us"] is not None:
                if new == "PENDING" and cmd["ts_us"] >= st["deadline_us"]:
                    st["status"], st["expired_us"] = "CANCEL", cmd["ts_us"]
    if expire and horizon_us is not None and st["expired_us"] is None and st["deadline_us"] is not None:
        if st["status"] == "PENDING" and st["deadline_us"] <= horizon_us:
            st["status"], st["expired_us"] = "CANCEL", st["deadline_us"]


def make_state_function(expire: bool, hours: int, retention_hours: int):
    """Build the per-order state function for ``applyInPandasWithState``."""
    hours_us = hours * 3_600_000_000
    retention_us = retention_hours * 3_600_000_000

    def fresh(status: str | None, owner: float, ordered_us: float, watermark_us: int) -> dict:
        """State of an order that has none: its starting status, which all its events carry."""
        st = dict(status=status, owner=_whole(owner), deadline_us=None, expired_us=None, last_us=None,
                  newest_us=0, born_us=watermark_us, seen=0, version=0)
        if pd.notna(ordered_us):
            st["deadline_us"] = int(ordered_us) + hours_us
        if expire and watermark_us > 0 and st["status"] == "PENDING":
            # Every PENDING order had a state from the first batch on, so this one has ended and left.
            st.update(status="CANCEL", expired_us=st["deadline_us"])
        return st

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (order_id,) = key
        watermark_ms = state.getCurrentWatermarkMs()
        watermark_us = watermark_ms * 1000
        events = [e for pdf in batches for e in zip(*(pdf[c].tolist() for c in EVENT_FIELDS)) if e[0] != "tick"]
        st, buffer, applied = None, [], []
        if state.exists:
            *fields, buffer, applied = state.get
            st = dict(zip(FIELDS, fields))
            buffer, applied = [c.asDict() for c in buffer], [c.asDict() for c in applied]
        elif events:
            st = fresh(*events[0][-3:], watermark_us)
        else:
            return
        expired_before, late = st["expired_us"] is not None, 0
        known = {c["request_id"] for c in buffer} | {c["request_id"] for c in applied}
        for event, ts_us, request_id, kind, user_id, *_ in events:
            if event == "seed":
                continue
            cmd = dict(ts_us=int(ts_us), request_id=int(request_id), kind=kind, user_id=_whole(user_id))
            if cmd["request_id"] in known:
                continue
            known.add(cmd["request_id"])
            if cmd["ts_us"] < watermark_us:
                late += 1
                continue
            buffer.append(cmd)
            st["seen"] += 1
            st["newest_us"] = max(st["newest_us"], cmd["ts_us"])
        only_late = late > 0 and not state.exists and not buffer
        buffer.sort(key=lambda c: (c["ts_us"], c["request_id"]))
        due = [c for c in buffer if c["ts_us"] <= watermark_us]
        buffer = buffer[len(due):]
        _replay(st, due, expire, watermark_us if watermark_us > 0 else None)
        applied = [c for c in applied + due if c["ts_us"] + retention_us > watermark_us]
        view = dict(st)
        _replay(view, buffer, expire, None)
        st["version"] += 1
        leaves = max(st["newest_us"], st["expired_us"] or 0) + retention_us
        ended = not buffer and (st["status"] is None or st["status"] in TERMINAL)
        if only_late or (ended and leaves <= watermark_us):
            if state.exists:
                state.remove()
        else:
            state.update((*[st[f] for f in FIELDS], [_values(c) for c in buffer], [_values(c) for c in applied]))
            wake = [buffer[0]["ts_us"]] if buffer else []
            if expire and st["expired_us"] is None and st["status"] == "PENDING" and st["deadline_us"] is not None:
                wake.append(st["deadline_us"])
            if ended:
                wake.append(leaves)
            wake = [w for w in wake if w // 1000 >= watermark_ms]
            if wake:
                state.setTimeoutTimestamp(min(wake) // 1000 + 1)
        expired = st["expired_us"] if expire and not expired_before else None
        if expire and expired is None and not late:
            return
        yield pd.DataFrame({
            "order_id": [order_id], "status": [view["status"]], "last_us": [view["last_us"]], "owner": [st["owner"]],
            "expired_us": [expired], "seen": [st["seen"]], "late": [late], "born_us": [st["born_us"]],
            "version": [st["version"]],
        })

    return update


def _micros(col: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, {col})")


def start_info(order_status: DataFrame) -> DataFrame:
    """Each order's starting status, owner and ordered_at (microseconds)."""
    return order_status.select(
        "order_id", "status", F.col("user_id").alias("owner"), _micros("ordered_at").alias("ordered_us"), "ordered_at"
    )


def seed_rows(order_status: DataFrame) -> DataFrame:
    """Seed events for orders that can expire without any command (PENDING ones)."""
    info = start_info(order_status).where(F.col("status") == "PENDING")
    return info.select(
        "order_id", F.lit("seed").alias("event"), F.lit(None).cast("long").alias("request_id"),
        F.col("ordered_us").alias("ts_us"), F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("long").alias("user_id"), "status", "owner", "ordered_us",
        F.lit(None).cast("timestamp").alias("event_time"),
    )


def command_events(requests: DataFrame, starts: DataFrame) -> DataFrame:
    """Valid order commands of a request stream and their ticks, each with its order's starting state.

    ``starts`` is a static table (order_id, status, owner, ordered_us); the
    stream-static join gives every command what its order started from.
    """
    cmds = parse_bodies(requests.where(F.col("kind").isin(ORDER_COMMANDS))).withColumn(
        "reject_reason", reject_reason(ORDER_COMMANDS)
    )
    command = F.struct(F.lit("command").alias("event"), F.lit(None).cast("timestamp").alias("event_time"))
    tick = F.struct(F.lit("tick").alias("event"), F.col("ts").cast("timestamp").alias("event_time"))
    valid = cmds.where(F.col("reject_reason").isNull()).select(
        to_long(F.col("j.orderId")).alias("order_id"), "request_id", _micros("ts").alias("ts_us"), "kind", "user_id",
        F.inline(F.array(command, tick)),
    )
    return valid.join(starts.select("order_id", "status", "owner", "ordered_us"), "order_id", "left")


def order_state_stream(
    spark: SparkSession,
    requests_path: str,
    seeds_path: str,
    starts: DataFrame,
    delay: str = "48 hours",
    expire: bool = False,
    hours: int = 24,
    retention_hours: int = 24 * 30,
    files_per_trigger: int = 1000,
) -> DataFrame:
    """The streaming query plan: per-order state rows in update mode."""
    reqs = file_stream(spark, requests_path, SCHEMAS["api_requests"], files_per_trigger)
    commands = command_events(reqs, starts)
    seeds = file_stream(spark, seeds_path, EVENT_SCHEMA, ALL_FILES)
    events = (
        commands.unionByName(seeds)
        .where(F.col("order_id").isNotNull())
        .withWatermark("event_time", delay)
    )
    return events.groupBy("order_id").applyInPandasWithState(
        make_state_function(expire, hours, retention_hours),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )


def run_order_state(
    spark: SparkSession,
    requests_path: str,
    seeds_path: str,
    starts: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    derive: Callable[[DataFrame, int], dict[str, DataFrame]] | None = None,
    **options,
) -> None:
    """Process everything available and stop; restarts resume from the checkpoint.

    Each batch is written to ``out_dir``/views; ``derive`` may name further tables made
    from a written batch and its number. A repeated batch replaces its own folders.
    """
    rows = order_state_stream(spark, requests_path, seeds_path, starts, **options)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        views = f"{out_dir}/views/epoch={epoch_id}"
        batch.write.mode("overwrite").parquet(views)
        if derive:
            for name, table in derive(spark.read.parquet(views), epoch_id).items():
                table.write.mode("overwrite").parquet(f"{out_dir}/{name}/epoch={epoch_id}")

    q = rows.writeStream.foreachBatch(sink).outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    ).trigger(availableNow=True).start()
    q.awaitTermination()


def latest_views(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest view of every order with commands in time, from its first stay in the state."""
    rows = spark.read.parquet(out_dir).where(F.col("seen") > 0)
    view = F.struct(*[c for c in rows.columns if c != "epoch"])
    return rows.groupBy("order_id").agg(F.max_by(view, F.struct(-F.col("born_us"), "version")).alias("v")).select("v.*")


def late_commands(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders with commands dropped for being late, and how many."""
    rows = spark.read.parquet(out_dir).where(F.col("late") > 0)
    return rows.groupBy("order_id").agg(F.sum("late").alias("late"))


def micros_to_ts(col: str) -> F.Column:
    return F.expr(f"timestampadd(MICROSECOND, {col}, {EPOCH})")
