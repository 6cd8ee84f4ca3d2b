"""Text cleaning: white space, referee labels, stadium capacities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, including tabs, CR and LF."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_referee(c: str | Column) -> Column:
    """'\\r\\nReferee: Name\\r\\n' -> 'Name'.

    Trims white space, then removes one leading 'Referee:' label and the white
    space after it. Only that prefix goes, so a name ending in letters of the
    label keeps them; a bare label gives ''.
    """
    return F.regexp_replace(trim_ws(c), r"^Referee:\s*", "")


# '.' that groups thousands: followed by exactly three digits that end the text
# or precede another such group, as in '12.000' or '1.234.567'.
_THOUSANDS_DOT = r"\.(?=[0-9]{3}(\.[0-9]{3})*$)"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def clean_capacity(c: str | Column) -> Column:
    """Seats as an int from texts such as '41,500', '8200.0', '8200', '12.000'.

    Commas and thousands dots are removed, then the integer part is taken;
    'nan', empty, NULL or non-numeric text gives NULL.
    """
    text = F.regexp_replace(F.regexp_replace(trim_ws(c), ",", ""), _THOUSANDS_DOT, "")
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(number.isNotNull() & ~F.isnan(number), number.try_cast("int"))
