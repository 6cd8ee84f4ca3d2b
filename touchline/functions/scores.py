"""Score parsing and outcome labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^\s*[0-9]+\s*$"


def parse_score(result: str | Column) -> tuple[Column, Column]:
    """Home and away goals from a result text such as '2-1' or ' 2 - 1'.

    The text must split at '-' into exactly two parts that are digits after
    trimming white space; anything else ('postponed', '3', '1-1-0', '', NULL)
    gives NULL for both.
    """
    result = F.col(result) if isinstance(result, str) else result
    parts = F.split(result, "-", -1)
    valid = (F.size(parts) == 2) & F.get(parts, 0).rlike(_DIGITS) & F.get(parts, 1).rlike(_DIGITS)
    # try_cast keeps very long digit strings from failing the job.
    home = F.when(valid, F.trim(F.get(parts, 0)).try_cast("int"))
    away = F.when(valid, F.trim(F.get(parts, 1)).try_cast("int"))
    both = home.isNotNull() & away.isNotNull()
    return F.when(both, home), F.when(both, away)


def outcome_sign(home: str | Column, away: str | Column) -> Column:
    """1 home win, 0 draw, -1 home loss; NULL when a score is missing."""
    home = F.col(home) if isinstance(home, str) else home
    away = F.col(away) if isinstance(away, str) else away
    return F.signum(home - away).cast("int")
