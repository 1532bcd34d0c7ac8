"""Joins of many rows with one row per group, safe for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.session import fresh_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to the shared folder and read again, so that they are computed once and their size is known."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def group_key(column: str) -> F.Column:
    """A group's name as a string that is never null; sorted, null comes first, then the values' bytes."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, salts: int = 16) -> DataFrame:
    """``rows`` with the columns of their group (one row per ``key``, never null).

    The rows of a group are dealt over ``salts`` parts and meet a copy of the group's row
    in each, so a group that holds a third of all rows doesn't land in one task.
    """
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int")
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", salt).join(copies, [key, "_salt"]).drop("_salt")
