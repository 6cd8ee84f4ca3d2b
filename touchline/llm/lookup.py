"""Joins to a table of unique keys, some of which may be very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT = 1_000


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], times: str, total: int) -> DataFrame:
    """Inner join of `rows` with `table`, whose `keys` are unique and not NULL; its column
    `times` bounds how many rows have the key, and these bounds add up to `total` at most.

    Keys of more than a thousandth of `total` are broadcast: there can't be more
    than a thousand of them. All others are joined by a shuffle, which they can't skew.
    """
    hot = F.col(times) * HOT > total
    frequent, rare = table.filter(hot).drop(times), table.filter(~hot).drop(times)
    others = rows.join(F.broadcast(frequent.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(frequent), keys).unionByName(others.join(rare, keys))
