"""Column expressions shared by the operators."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopframe.sources.tables import ORDER_STATUSES


def ts_lit(value: str | datetime) -> Column:
    """A zone-less timestamp literal (the shop's timestamps carry no zone)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def status_rank(status: Column | str) -> Column:
    """Position of a status in the lifecycle sequence (1-based, 0 if unknown)."""
    seq = F.array(*[F.lit(s) for s in ORDER_STATUSES])
    return F.array_position(seq, F.col(status) if isinstance(status, str) else status)


def status_of_rank(rank: Column | str) -> Column:
    """Inverse of :func:`status_rank`; null for 0."""
    seq = F.array(*[F.lit(s) for s in ORDER_STATUSES])
    r = F.col(rank) if isinstance(rank, str) else rank
    return F.when(r > 0, F.element_at(seq, r.cast("int")))


def actor_label(actor_name: Column | str) -> Column:
    """ADMIN, SYSTEM or USER by substring of the upper-cased actor name.

    The test is a plain substring, so a user called ``badminton`` is ADMIN.
    """
    up = F.upper(F.col(actor_name) if isinstance(actor_name, str) else actor_name)
    return (
        F.when(up.contains("ADMIN"), F.lit("ADMIN"))
        .when(up.contains("SYSTEM"), F.lit("SYSTEM"))
        .otherwise(F.lit("USER"))
    )


def like_pattern(search: str) -> str:
    """Substring LIKE pattern for a user search term.

    ``%`` and ``_`` keep their wildcard meaning. A backslash escapes ``%``,
    ``_`` or another backslash; before any other character it only makes that
    character literal, so it is dropped (Spark refuses such an escape).
    """
    out = []
    i = 0
    while i < len(search):
        ch = search[i]
        if ch == "\\":
            nxt = search[i + 1] if i + 1 < len(search) else None
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            if nxt is None:
                out.append("\\\\")
                i += 1
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def matches_any(search: str | None, columns: list[Column]) -> Column:
    """Case-insensitive substring match of ``search`` against any column.

    An empty or missing search matches everything; a null column never matches.
    """
    if search is None or search == "":
        return F.lit(True)
    pattern = like_pattern(search)
    cond = None
    for c in columns:
        term = F.coalesce(c.ilike(pattern), F.lit(False))
        cond = term if cond is None else (cond | term)
    return cond


def money(c: Column) -> Column:
    return c.cast("decimal(12,2)")


def total(c: Column) -> Column:
    return c.cast("decimal(18,2)")


def ceil_div(num: Column, den: int) -> Column:
    """Integer ceiling of num / den for a positive page size."""
    return ((num + F.lit(den - 1)) / F.lit(den)).cast("long") if den > 0 else F.lit(0)
