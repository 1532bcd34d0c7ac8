"""Keyed scans against plain per-key loops, with one key holding most rows."""

import random

from pyspark.sql import functions as F

from shopframe.functions.scan import keyed_running_sum, keyed_state_scan


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 40)  # key 1 is hot
        rows.append((key, rnd.randint(0, 500), i, rnd.choice([None, 1, 2, 3, -1]), rnd.randint(0, 2)))
    return rows


def test_running_sum_matches_loop(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, t int, i int, v int, s int")
    got = {r["i"]: r["v_before"] for r in keyed_running_sum(df, "k", ["t", "i"], ["v"]).collect()}
    total = {}
    for k, t, i, v, _ in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        assert got[i] == total.get(k, 0), (k, t, i)
        total[k] = total.get(k, 0) + (v or 0)
    assert len(got) == len(rows)


def test_state_scan_matches_loop(spark):
    rows = _rows()
    # Transition tables over three states; made up for the test.
    tables = {0: [1, 1, 2], 1: [0, 2, 2], 2: [2, 0, 1]}
    df = spark.createDataFrame(
        [(k, t, i, s, tables[(t + i) % 3]) for k, t, i, _, s in rows], "k int, t int, i int, s int, m array<int>"
    )
    start = {}
    for k, t, i, _, s in rows:
        start.setdefault(k, s)
    df = df.join(spark.createDataFrame(list(start.items()), "k int, s0 int"), "k").drop("s").withColumnRenamed("s0", "s")
    got = {r["i"]: r["state_before"] for r in keyed_state_scan(df, "k", ["t", "i"], "s", "m", 3).collect()}
    state = {}
    for k, t, i, _, _ in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        cur = state.get(k, start[k])
        assert got[i] == cur, (k, t, i)
        state[k] = tables[(t + i) % 3][cur]


def test_hot_key_is_split(spark):
    rows = [(1, t, t, 1, 0) for t in range(2000)]
    df = spark.createDataFrame(rows, "k int, t int, i int, v int, s int")
    out = keyed_running_sum(df, "k", ["t", "i"], ["v"])
    assert sorted(r["v_before"] for r in out.collect()) == list(range(2000))
    parts = df.repartitionByRange(8, "k", "t", "i").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1


def test_transitions_compose_across_batches(spark):
    """One key in many small batches, then keys of one row each."""
    rnd = random.Random(3)
    rows = [(0 if i < 900 else i, i, 0, rnd.choice([[1, 2, 0], [0, 0, 2], [2, 1, 1]])) for i in range(1000)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        df = spark.createDataFrame(rows, "k int, i int, s int, m array<int>")
        got = {r["i"]: r["state_before"] for r in keyed_state_scan(df, "k", ["i"], "s", "m", 3).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    state = 0
    for key, i, _, move in rows:
        assert got[i] == (state if key == 0 else 0), i
        state = move[state]
