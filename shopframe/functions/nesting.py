"""Ordered nesting of child rows into arrays of structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_list(sort_keys: list[Column], fields: dict[str, Column]) -> Column:
    """Aggregate expression: collect ``fields`` as structs sorted by ``sort_keys``.

    The keys travel inside the struct so the sort happens per group on the
    executors; they are projected away afterwards.
    """
    packed = F.struct(
        *[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)],
        *[c.alias(n) for n, c in fields.items()],
    )
    return F.transform(
        F.array_sort(F.collect_list(packed)),
        lambda x: F.struct(*[x[n].alias(n) for n in fields]),
    )


def latest(order_keys: list[Column], fields: dict[str, Column]) -> Column:
    """Aggregate expression: the fields of the row with the greatest keys.

    Null keys rank lowest. Partial aggregation keeps it skew-safe.
    """
    packed = F.struct(
        *[k.alias(f"_k{i}") for i, k in enumerate(order_keys)],
        *[c.alias(n) for n, c in fields.items()],
    )
    return F.max(packed)


def earliest(order_keys: list[Column], fields: dict[str, Column]) -> Column:
    """Aggregate expression: the fields of the row with the smallest keys."""
    packed = F.struct(
        *[k.alias(f"_k{i}") for i, k in enumerate(order_keys)],
        *[c.alias(n) for n, c in fields.items()],
    )
    return F.min(packed)
