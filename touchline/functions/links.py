"""Match keys from a match page link.

A link looks like `<scheme>://<host>/match/<home slug>/<away slug>/<season><id>`,
sometimes relative (`/match/...`). The path from `/match/` on identifies a match
whatever the scheme and host; its last three segments give the home slug, the
away slug and a tail whose first four digits are the season.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "/match/"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_path(link: str | Column) -> Column:
    """Link from the first '/match/' on; NULL when the link has no such part."""
    link = _col(link)
    pos = F.instr(link, MARKER)
    return F.when(pos > 0, link.substr(pos, F.length(link)))


def path_segments(link: str | Column) -> Column:
    """The '/'-separated segments after '/match/' (NULL when the link has no such part)."""
    link = _col(link)
    pos = F.instr(link, MARKER)
    return F.split(F.when(pos > 0, link.substr(pos + len(MARKER), F.length(link))), "/", -1)


def keys_from_segments(segs: str | Column) -> dict[str, Column]:
    """HT_Link, AT_Link and Season from precomputed `path_segments`."""
    segs = _col(segs)
    ok = segs.isNotNull() & (F.size(segs) >= 3)
    tail = F.element_at(segs, -1)
    return {
        "HT_Link": F.when(ok, F.element_at(segs, -3)),
        "AT_Link": F.when(ok, F.element_at(segs, -2)),
        "Season": F.when(ok & tail.rlike("^[0-9]{4}"), tail.substr(1, 4).cast("int")),
    }


def link_keys(link: str | Column) -> dict[str, Column]:
    """HT_Link, AT_Link and Season from the last three segments after '/match/'.

    Fewer than three segments after 'match' (or no 'match' part) give NULL keys;
    Season is also NULL unless the tail starts with four digits.
    """
    link = _col(link)
    pos = F.instr(link, MARKER)
    rest = F.when(pos > 0, link.substr(pos + len(MARKER), F.length(link)))
    segs = F.split(rest, "/", -1)
    ok = rest.isNotNull() & (F.size(segs) >= 3)
    tail = F.element_at(segs, -1)
    season = F.when(ok & tail.rlike("^[0-9]{4}"), tail.substr(1, 4).cast("int"))
    return {
        "HT_Link": F.when(ok, F.element_at(segs, -3)),
        "AT_Link": F.when(ok, F.element_at(segs, -2)),
        "Season": season,
    }
