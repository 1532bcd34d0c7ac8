"""Ordered scans per key that stay parallel when one key holds most rows.

A running total (or a running composition of state transitions) per key is
sequential within the key. Partitioning by key would put a hot key in one
task, so instead rows are range-partitioned on ``(key, order)``: a hot key's
rows spread over several partitions, each a contiguous slice in order. Each
slice computes its local prefixes, and then starts from the combined effect
of its key's slices in earlier partitions. A key that spans partitions can
only be the last key of one and the first of the next, so the per-slice
summaries that matter stay small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe.session import ensure_work_dir


def _nullable(schema: T.StructType) -> list[T.StructField]:
    """The frame's fields, all nullable (summary rows leave most of them empty)."""
    return [T.StructField(f.name, f.dataType, True) for f in schema.fields]


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sorted_slices(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    cols = [key, *order]
    return df.repartitionByRange(_partitions(df), *cols).sortWithinPartitions(*cols)


def keyed_running_sum(df: DataFrame, key: str, order: list, values: list[str]) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over earlier rows of the same key.

    ``order`` (column names or sort expressions) must make the order within a
    key total. Null values count as 0.
    Runs on the JVM: after the range shuffle, running sums are windows over
    (partition, key) slices, and each slice adds the totals of its key's
    slices in earlier partitions (a table of at most one row per slice).
    """
    cols = [F.col(key), *[F.col(c) if isinstance(c, str) else c for c in order]]
    order = cols[1:]
    # Range bounds come from a sample, so the stamped slices are materialised
    # once and both branches below read the same assignment.
    ensure_work_dir(df.sparkSession)
    tagged = df.repartitionByRange(_partitions(df), *cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    w_local = Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select(
        *df.columns, "_pid",
        *[F.coalesce(F.sum(F.coalesce(F.col(v), F.lit(0))).over(w_local), F.lit(0)).cast("long").alias(f"_l_{v}") for v in values],
    )
    totals = tagged.groupBy(key, "_pid").agg(
        *[F.sum(F.coalesce(F.col(v), F.lit(0))).cast("long").alias(f"_t_{v}") for v in values]
    )
    w_off = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, "_pid", *[F.coalesce(F.sum(f"_t_{v}").over(w_off), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    joined = local.join(offsets, [key, "_pid"], "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_l_{v}") + F.coalesce(F.col(f"_o_{v}"), F.lit(0))).alias(f"{v}_before") for v in values],
    )


def _compose_per_key(keys: np.ndarray, steps: np.ndarray, carried: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows, the combined transitions of their key's earlier rows, and those with the row's own.

    ``carried`` is what the first key's rows in earlier batches did. Every pass joins each row's
    span with the equally long span before it, so n rows of a key take log2(n) passes.
    """
    n = len(keys)
    row = np.arange(n)
    starts = np.r_[True, keys[1:] != keys[:-1]]
    place = row - np.maximum.accumulate(np.where(starts, row, 0))
    through = steps.astype(np.int64)
    span, rest = 1, np.flatnonzero(place >= 1)
    while len(rest):
        through[rest] = np.take_along_axis(through[rest], through[rest - span], axis=1)
        span *= 2
        rest = rest[place[rest] >= span]
    before = np.tile(np.arange(steps.shape[1]), (n, 1))
    if carried is not None:
        first = place == row
        through[first] = through[first][:, carried]
        before[0] = carried
    before[~starts] = through[:-1][~starts[1:]]
    return before, through


def _with_marks(batch: pa.RecordBatch, pid: int, edge: str | None, effects: np.ndarray) -> pa.RecordBatch:
    """A batch with its partition, its edge and one list of states per row."""
    n, states = effects.shape
    lists = pa.ListArray.from_arrays(
        pa.array(np.arange(n + 1) * states, pa.int32()), pa.array(effects.ravel(), pa.int32())
    )
    marks = [pa.array(np.full(n, pid), pa.int32()), pa.array([edge], pa.string()).take(pa.array(np.zeros(n, np.int64))), lists]
    return pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, "_pid", "_edge", "_prefix"])


def keyed_state_scan(
    df: DataFrame, key: str, order: list[str], start: str, transition: str, n_states: int
) -> DataFrame:
    """Add ``state_before``: the state each row sees, folding transitions per key.

    ``start`` is the key's start state (an int in ``0..n_states-1``, equal on
    all rows of a key) and ``transition`` an ``array<int>`` of length
    ``n_states`` giving the next state for each current state. Transitions
    compose associatively, so slices of a key are folded independently and
    joined by composing their whole-slice transitions in order.
    """
    row_schema = T.StructType(
        _nullable(df.schema)
        + [
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_edge", T.StringType()),
            T.StructField("_prefix", T.ArrayType(T.IntegerType())),
        ]
    )
    identity = list(range(n_states))

    def local(batches):
        pid = TaskContext.get().partitionId()
        last_key, last_fn = None, None  # the key being read and the effect of its rows so far
        first_key, first_fn = None, None  # the slice's first key, once all its rows are read
        schema = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            schema = batch.schema
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            steps = batch.column(transition).flatten().to_numpy(zero_copy_only=False).reshape(-1, n_states)
            if last_fn is None:
                first_key = last_key = keys[0]
                last_fn = np.arange(n_states)
            before, ends = _compose_per_key(keys, steps, last_fn if keys[0] == last_key else None)
            if first_fn is None and (keys[0] != last_key or keys[-1] != keys[0]):
                run = int(np.argmax(keys != keys[0])) if keys[0] == last_key else 0
                first_fn = ends[run - 1] if run else last_fn
            last_key, last_fn = keys[-1], ends[-1]
            yield _with_marks(batch, pid, None, before)
        if last_fn is None:
            return
        for edge, name, effect in (
            ("first", first_key, last_fn if first_fn is None else first_fn), ("last", last_key, last_fn)
        ):
            row = [pa.array([name], f.type) if f.name == key else pa.nulls(1, f.type) for f in schema]
            yield _with_marks(pa.RecordBatch.from_arrays(row, schema.names), pid, edge, effect[None, :])

    ensure_work_dir(df.sparkSession)
    scanned = _sorted_slices(df, key, order).mapInArrow(local, row_schema).checkpoint(eager=True)
    rows = scanned.where(F.col("_edge").isNull()).drop("_edge")
    edges = scanned.where(F.col("_edge").isNotNull()).select(key, "_pid", F.col("_prefix").alias("_fn")).dropDuplicates(
        [key, "_pid"]
    )
    # Compose the whole-slice transitions of earlier partitions: entry map of each slice.
    chains = edges.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_pid", "_fn"))).alias("_c"))
    ident = F.array(*[F.lit(i) for i in identity])

    def compose(acc, x):
        last = F.element_at(acc, -1)["fn"]
        nxt = F.transform(last, lambda s: F.element_at(x["_fn"], s + 1))
        return F.array_append(acc, F.struct(x["_pid"].alias("pid"), nxt.alias("fn")))

    init = F.array(F.struct(F.lit(-1).alias("pid"), ident.alias("fn")))
    entry = chains.select(key, F.aggregate("_c", init, compose).alias("_acc"), "_c").select(
        key,
        F.explode(F.arrays_zip(F.col("_c").alias("c"), F.slice("_acc", 1, F.size("_c")).alias("entry"))).alias("_z"),
    ).select(key, F.col("_z.c._pid").alias("_pid"), F.col("_z.entry.fn").alias("_entry"))
    joined = rows.join(F.broadcast(entry), [key, "_pid"], "left")
    entry_fn = F.coalesce(F.col("_entry"), ident)
    state_in = F.element_at(entry_fn, F.col(start) + 1)
    return joined.select(*df.columns, F.element_at(F.col("_prefix"), state_in + 1).alias("state_before"))



def keyed_position(df: DataFrame, key: str, order: list, name: str = "position") -> DataFrame:
    """Add a 1-based position within each key by ``order``, split like the scans above."""
    counted = keyed_running_sum(df.withColumn("_one", F.lit(1)), key, order, ["_one"])
    return counted.withColumn(name, (F.col("_one_before") + 1).cast("int")).drop("_one", "_one_before")


def latest_before(rows: DataFrame, events: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with ``value`` and ``<value>_count``: the last event of their key before them, and how many there were.

    Both frames have ``key``, ts and request_id, by which they are ordered; ``events`` has ``value``,
    which is null in the result for rows without an earlier event. Events are numbered per key
    by a running sum, so a key with most of the rows is split over many tasks.
    """
    count, order = f"{value}_count", ["ts", "request_id"]
    marks = events.select(key, *order, F.lit(1).alias(count), value).unionByName(
        rows.select(key, *order).distinct().withColumn(count, F.lit(0)), allowMissingColumns=True
    )
    placed = keyed_running_sum(marks, key, [*order, count], [count])
    numbered = placed.where(F.col(count) == 1).select(key, value, (F.col(f"{count}_before") + 1).alias(count))
    seen = placed.where(F.col(count) == 0).select(key, *order, F.col(f"{count}_before").alias(count))
    return rows.join(seen.join(numbered, [key, count], "left"), [key, *order], "left").withColumn(
        count, F.coalesce(count, F.lit(0).cast("long"))
    )
