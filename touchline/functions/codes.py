"""Numeric codes for pitch surfaces and stadium countries."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch descriptions (trimmed, lower case) and their surface codes:
# 1 natural grass, 2 artificial turf, 3 hybrid fibre. Anything else is 0.
PITCH_CODES = {
    "natural": 1,
    "grass": 1,
    "césped": 1,
    "cesped real": 1,
    "césped natural": 1,
    "cesped natural": 1,
    "césped artificial": 2,
    "airfibr": 3,
}

# Country names (trimmed, lower case) and their codes. Anything else is 0.
COUNTRY_CODES = {
    "germany": 1,
    "netherlands": 2,
    "france": 3,
    "england": 4,
    "portugal": 5,
    "spain": 6,
    "italy": 7,
}


def _lookup(c: str | Column, table: dict[str, int]) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in table.items()))
    key = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.coalesce(F.try_element_at(mapping, key), F.lit(0)).cast("int")


def pitch_code(c: str | Column) -> Column:
    """Surface code of a pitch description; case and surrounding space do not matter."""
    return _lookup(c, PITCH_CODES)


def country_code(c: str | Column) -> Column:
    """Code of a country name; case and surrounding space do not matter."""
    return _lookup(c, COUNTRY_CODES)
