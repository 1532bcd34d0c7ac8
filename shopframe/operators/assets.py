"""Manifest of stored files that nothing references any more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphaned_assets(freed: DataFrame, still_referenced: list[DataFrame]) -> DataFrame:
    """One row per freed file path with its source and earliest freeing request.

    ``freed`` has file_path, source, ts and request_id; a path that is still
    referenced by any frame in ``still_referenced`` (a ``file_path`` column)
    is left out, so removing the listed files never breaks a live row.
    """
    refs = reduce(lambda a, b: a.unionByName(b), [r.select("file_path") for r in still_referenced])
    live = refs.where(F.col("file_path").isNotNull()).distinct()
    first = freed.where(F.col("file_path").isNotNull()).groupBy("file_path").agg(
        F.min(F.struct("ts", "request_id", "source")).alias("_f")
    )
    return first.join(live, "file_path", "left_anti").select(
        "file_path", F.col("_f.source").alias("source"), F.col("_f.request_id").alias("request_id")
    )
