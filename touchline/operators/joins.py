"""Joins of match details (cards, referee) with ratings, and the one-row lookups
that feed the feature tables.

All joins are equi-joins on (HT_Link, AT_Link, Season) or the two slugs. NULL
keys never match. Lookups are reduced to one row per key with an aggregate
before joining, so a repeated key can never multiply match rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.loads import seasons_after
from touchline.operators.select import asc, pick_one

KEYS = ["HT_Link", "AT_Link", "Season"]


def usable_ratings(ratings_loaded: DataFrame, after: int | None = 2012) -> DataFrame:
    """Rating rows with both ratings present (and, by default, seasons after 2012)."""
    rows = ratings_loaded.filter(F.col("Elo_home").isNotNull() & F.col("Elo_away").isNotNull())
    return seasons_after(rows, after) if after is not None else rows


def match_details(match_info_loaded: DataFrame, ratings_loaded: DataFrame, wide: bool = False) -> DataFrame:
    """Card rows left-joined to every rating row with equal key, seasons after 2012.

    A key repeated on both sides multiplies rows; unmatched card rows get NULL
    ratings. With `wide`, the card row's Link, Referee and four counts are kept too.
    """
    cards = seasons_after(match_info_loaded)
    ratings = usable_ratings(ratings_loaded).select(*KEYS, "Elo_home", "Elo_away")
    joined = cards.join(ratings, KEYS, "left")
    cols = [*KEYS, "HT_Game_Penalty_Cards", "AT_Game_Penalty_Cards", "Elo_home", "Elo_away"]
    if wide:
        cols += ["Link", "Referee", "Home_Yellow", "Away_Yellow", "Home_Red", "Away_Red"]
    return joined.select(*cols)


def join_ratings_by_pair(match_info_loaded: DataFrame, ratings_loaded: DataFrame) -> DataFrame:
    """Every card row with every rating of the same home/away pairing, any season."""
    ratings = ratings_loaded.select(
        "HT_Link", "AT_Link", F.col("Season").alias("Rating_Season"), "Elo_home", "Elo_away",
    )
    joined = match_info_loaded.join(ratings, ["HT_Link", "AT_Link"], "left")
    return joined.select("Link", "HT_Link", "AT_Link", "Season", "Rating_Season", "Elo_home", "Elo_away")


def card_lookup(match_info_loaded: DataFrame, after: int | None = 2012) -> DataFrame:
    """One card row per key, by default for seasons after 2012: smallest Link, then smallest totals."""
    cards = seasons_after(match_info_loaded, after) if after is not None else match_info_loaded
    cards = cards.filter(F.col("HT_Link").isNotNull())
    cards = cards.select(*KEYS, "Link", "HT_Game_Penalty_Cards", "AT_Game_Penalty_Cards")
    order = [*asc("Link"), *asc("HT_Game_Penalty_Cards"), *asc("AT_Game_Penalty_Cards")]
    return pick_one(cards, KEYS, order).drop("Link")


def rating_lookup(ratings_loaded: DataFrame, after: int | None = 2012) -> DataFrame:
    """One complete rating row per key, by default for seasons after 2012: smallest Link, then smallest ratings."""
    ratings = usable_ratings(ratings_loaded, after).select(*KEYS, "Link", "Elo_home", "Elo_away")
    order = [*asc("Link"), *asc("Elo_home"), *asc("Elo_away")]
    return pick_one(ratings, KEYS, order).drop("Link")


def details_lookup(match_info_loaded: DataFrame, ratings_loaded: DataFrame) -> DataFrame:
    """One wide match-details row per key: smallest card Link, then smallest values."""
    wide = match_details(match_info_loaded, ratings_loaded, wide=True).filter(F.col("HT_Link").isNotNull())
    order = [*asc("Link")]
    for c in ("Referee", "Home_Yellow", "Away_Yellow", "Home_Red", "Away_Red", "Elo_home", "Elo_away"):
        order += asc(c)
    return pick_one(wide, KEYS, order)
