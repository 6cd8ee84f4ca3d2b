"""Data-quality checks on the raw inputs: repeats, superseded scrapes,
unparseable values, missing values, orphans, repeated join keys and how much of
each league season survives into the feature table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import clean_capacity, country_code, pitch_code
from touchline.operators.joins import KEYS, card_lookup, rating_lookup
from touchline.operators.loads import (
    latest_results, match_info_load, parsed_results, ratings_load, rating_entries,
)


def _checks(source: str, row: DataFrame, names: list[str]) -> DataFrame:
    """One-row frame of counts -> (Source, Check, Rows) rows."""
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(source).alias("Source"), F.lit(n).alias("Check"), F.col(n).cast("long").alias("Rows"))
        for n in names
    ])))


def data_quality_report(results: DataFrame, match_info: DataFrame, elo_dumps: DataFrame,
                        team_info: DataFrame, pages_with_ratings: DataFrame) -> DataFrame:
    """Validation counts per raw table and check (0 when none)."""
    res_counts = results.agg(F.count(F.lit(1)).alias("rows")).crossJoin(
        results.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    ).crossJoin(
        parsed_results(results).agg(
            F.count(F.lit(1)).alias("current"),
            F.count_if(F.col("Home_Score").isNull() | F.col("Away_Score").isNull()).alias("bad_result"),
            F.count_if(F.col("HT_Link").isNull() | F.col("AT_Link").isNull() | F.col("Season").isNull()).alias("bad_link"),
        )
    ).select(
        "rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("current")).alias("superseded"), "bad_result", "bad_link",
    )
    mi = match_info_load(match_info)
    mi_counts = match_info.agg(F.count(F.lit(1)).alias("rows")).crossJoin(
        match_info.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    ).crossJoin(
        mi.agg(
            F.count_if(
                F.col("Home_Yellow").isNull() | F.col("Away_Yellow").isNull()
                | F.col("Home_Red").isNull() | F.col("Away_Red").isNull()
            ).alias("missing_cards"),
            F.count_if(F.col("Referee").isNull() | (F.col("Referee") == "")).alias("missing_referee"),
        )
    ).crossJoin(
        match_info.distinct().groupBy("Link").count().agg(F.count_if(F.col("count") > 1).alias("conflicting_links"))
    ).select(
        "rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"), "conflicting_links",
        "missing_cards", "missing_referee",
    )
    elo_counts = rating_entries(elo_dumps).agg(F.count(F.lit(1)).alias("entries")).crossJoin(
        ratings_load(elo_dumps).agg(
            F.count_if(F.col("Elo_home").isNull() | F.col("Elo_away").isNull()).alias("missing_rating")
        )
    )
    team_counts = team_info.agg(
        F.count_if(clean_capacity("Capacity").isNull()).alias("bad_capacity"),
        F.count_if(pitch_code("Pitch") == 0).alias("unknown_pitch"),
        F.count_if(country_code("Country") == 0).alias("unknown_country"),
    )
    page_counts = pages_with_ratings.agg(
        F.count_if(
            F.col("Home_ELO").isNull() | F.col("Away_ELO").isNull()
            | (F.col("Home_ELO") == "") | (F.col("Away_ELO") == "")
        ).alias("no_rating")
    )
    parts = [
        _checks("results", res_counts, ["rows", "exact_repeats", "superseded", "bad_result", "bad_link"]),
        _checks("match_info", mi_counts, ["rows", "exact_repeats", "conflicting_links", "missing_cards", "missing_referee"]),
        _checks("elo_dumps", elo_counts, ["entries", "missing_rating"]),
        _checks("team_info", team_counts, ["bad_capacity", "unknown_pitch", "unknown_country"]),
        _checks("rating_pages", page_counts, ["no_rating"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_fixture_keys(results_loaded: DataFrame, match_info_loaded: DataFrame, ratings_loaded: DataFrame) -> DataFrame:
    """Match keys held by more than one row of results, match details or ratings."""
    def repeated(source: str, df: DataFrame, link: str) -> DataFrame:
        return (
            df.filter(F.col("HT_Link").isNotNull() & F.col("AT_Link").isNotNull() & F.col("Season").isNotNull())
            .groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("Rows"), F.count_distinct(link).alias("Links"))
            .filter(F.col("Rows") > 1)
            .select(F.lit(source).alias("Source"), *KEYS, "Rows", "Links")
        )

    return reduce(DataFrame.unionByName, [
        repeated("results", results_loaded, "Match_Path"),
        repeated("match_info", match_info_loaded, "Link"),
        repeated("ratings", ratings_loaded, "Link"),
    ])


def source_coverage(results_loaded: DataFrame, match_info_loaded: DataFrame, ratings_loaded: DataFrame,
                    stadiums: DataFrame) -> DataFrame:
    """Per league season: matches, how many have cards, ratings and stadium data, and how many the feature table keeps.

    The feature table starts after 2012, so earlier seasons have no complete matches.
    """
    cards = card_lookup(match_info_loaded, after=None).select(
        *KEYS,
        (F.col("HT_Game_Penalty_Cards").isNotNull() & F.col("AT_Game_Penalty_Cards").isNotNull()).alias("_cards"),
    )
    ratings = rating_lookup(ratings_loaded, after=None).select(*KEYS, F.lit(True).alias("_rating"))
    teams = stadiums.select(F.col("Team").alias("_team"), F.lit(True).alias("_stadium"))
    joined = (
        results_loaded.join(cards, KEYS, "left").join(ratings, KEYS, "left")
        .join(teams, F.col("Home_Team") == F.col("_team"), "left")
    )
    has_cards = F.coalesce("_cards", F.lit(False))
    has_rating = F.coalesce("_rating", F.lit(False))
    recent = (F.col("File_Season") > 2012) & (F.col("Season") > 2012)
    return joined.groupBy("League", "Season").agg(
        F.count(F.lit(1)).alias("Matches"),
        F.count_if(has_cards).alias("With_Cards"),
        F.count_if(has_rating).alias("With_Rating"),
        F.count_if(F.coalesce("_stadium", F.lit(False))).alias("With_Stadium"),
        F.count_if(has_cards & has_rating & recent).alias("Complete"),
    )
