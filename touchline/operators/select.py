"""Choosing one row per key by an explicit order.

`pick_one` is an aggregate (min over a sort-key struct), not a window: each
task pre-aggregates its rows before the shuffle, so a key that holds a large
share of all rows costs one row per task, never one huge window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(c: str | Column, nulls_last: bool = True) -> list[Column]:
    """Sort-key parts for ascending order (NULLs last unless asked otherwise)."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def desc(c: str | Column, nulls_last: bool = True) -> list[Column]:
    """Sort-key parts for descending order of a numeric column."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull() if nulls_last else c.isNotNull(), -c]


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per `keys`: the row whose `order` struct is smallest.

    `order` is a list of sort-key columns compared left to right (build them
    with `asc`/`desc`-style expressions); remaining ties are broken by all
    other columns, so the choice is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(c) for c in others])
    picked = (
        df.groupBy(*keys)
        .agg(F.min(F.struct(sort_key.alias("k"), payload.alias("v"))).alias("_p"))
    )
    return picked.select(*keys, *[F.col(f"_p.v.{c}").alias(c) for c in others])


def pick_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per `keys`: the row whose `order` struct is greatest.

    NULL is lowest in every part of `order`; remaining ties are broken by the
    other columns, greatest first.
    """
    others = [c for c in df.columns if c not in keys]
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    sort_key = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(cols)])
    payload = F.struct(*[F.col(c) for c in others])
    picked = (
        df.groupBy(*keys)
        .agg(F.max(F.struct(sort_key.alias("k"), payload.alias("v"))).alias("_p"))
    )
    return picked.select(*keys, *[F.col(f"_p.v.{c}").alias(c) for c in others])
