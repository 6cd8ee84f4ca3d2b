"""Runs in a form string such as 'WWDLLW'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def longest_run(form: str | Column, letter: str) -> Column:
    """Length of the longest run of `letter` anywhere in the string; 0 if none."""
    form = F.col(form) if isinstance(form, str) else form
    runs = F.regexp_extract_all(form, F.lit(f"{letter}+"), 0)
    return F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)).cast("int")
