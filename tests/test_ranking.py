"""Positions and ids over more rows than one task sorts, and request values out of range."""

from pyspark.sql import functions as F

from shopframe.functions.ranking import assign_ids, global_rank
from shopframe.sources.requests import MOST_UNITS, to_int, to_long, to_quantity, validated_requests


def test_ranks_are_one_to_n(spark):
    n = 200_000
    rows = spark.range(n).withColumn("key", F.xxhash64("id"))
    ranked = global_rank(rows, [F.col("key").desc(), F.col("id")])
    facts = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count("*")).first()
    assert tuple(facts) == (n, 1, n, n)
    # Each row's key is at most that of the row before it.
    after = ranked.select((F.col("rank") + 1).alias("rank"), F.col("key").alias("before"))
    assert ranked.join(after, "rank").where("key > before").isEmpty()


def test_tables_derived_from_numbered_rows_share_ids(spark):
    rows = spark.range(100_000).select("id", F.xxhash64("id").alias("key")).withColumnRenamed("id", "row")
    numbered = assign_ids(rows, [F.col("key"), F.col("row")], 5_000_000_000)
    again = numbered.select("row", F.col("id").alias("other"))
    assert numbered.join(again, "row").where("id != other").isEmpty()
    assert numbered.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()[:] == (
        5_000_000_001, 5_000_100_000, 100_000,
    )


def test_numbers_out_of_range_do_not_end_the_job(spark):
    texts = ["7", "-3", "2.5", "3000000000", "99999999999999999999", "1e300", "x", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(to_int(F.col("t")), to_long(F.col("t")), to_quantity(F.col("t"))).collect()
    assert [r[0] for r in got] == [7, -3, None, None, None, None, None, None, None]
    assert [r[1] for r in got] == [7, -3, None, 3_000_000_000, None, None, None, None, None]
    assert [r[2] for r in got] == [7, -3, 3, 3_000_000_000, MOST_UNITS, MOST_UNITS, None, None, None]


def test_blank_text_of_tabs_and_line_ends_is_refused(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/api_requests.parquet").where("kind = 'reject'").limit(1)
    # A reason made up for the test.
    blank = requests.withColumn("body", F.lit('{"orderId": 1, "reason": "\\\\t\\\\n"}'.replace("\\\\", "\\")))
    assert validated_requests(blank).first()["reject_reason"] == "bad_value"
