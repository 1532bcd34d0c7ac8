"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from shopframe.sources.tables import SHOP_TABLES, table_path


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        return ("num", str(decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"))))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("int", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return ("struct", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("str", str(v))


def spark_rows(df) -> list:
    table = df.toArrow()
    return sorted(repr(tuple(_norm(v) for v in row.values())) for row in table.to_pylist())


def duckdb_rows(sql: str, root: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    table = con.execute(sql).to_arrow_table()
    if hasattr(table, "read_all"):
        table = table.read_all()
    return sorted(repr(tuple(_norm(v) for v in row.values())) for row in table.to_pylist())


def assert_matches_sql(df, sql: str, root: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(sql, root)
    missing = [r for r in want if r not in set(got)]
    extra = [r for r in got if r not in set(want)]
    assert not missing and not extra and len(got) == len(want), (
        f"rows: spark {len(got)} sql {len(want)}\nmissing {missing[:3]}\nextra {extra[:3]}"
    )
