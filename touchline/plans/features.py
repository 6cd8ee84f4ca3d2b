"""The pre-match feature table: one row per match with outcome, stadium, ratings
and each team's season form before kickoff.

Plan: typed results (seasons after 2012) join one card row and one rating row
per match key; incomplete matches are dropped *before* history is built, so they
count nowhere. Team rows carry the match attributes on the home side through a
single season window, then a group-by on the link path folds them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.form import sides_to_matches, team_rows, with_prior_form
from touchline.operators.joins import KEYS, card_lookup, rating_lookup
from touchline.operators.loads import (
    match_info_load, parsed_results, ratings_load, results_load, seasons_after, team_info_load,
)

HISTORY = [
    "Cum_Cards", "Cum_Scores", "Cum_Wins", "Cum_Draws", "Cum_Losses", "Cum_Streak",
    "Longest_Win_Streak", "Longest_Loss_Streak",
]

MATCH_FEATURE_COLUMNS = [
    "Outcome", "Home_Team", "Away_Team", "Season", "Round", "Capacity", "Pitch", "Country",
    "Elo_home", "Elo_away",
    *[f"HT_{c}" for c in HISTORY], *[f"AT_{c}" for c in HISTORY],
    "League", "Link",
]

FEATURES = [
    "Round", "Capacity", "Pitch", "Country", "Elo_home", "Elo_away",
    *[f"{side}_{c}" for side in ("HT", "AT") for c in (
        "Cum_Cards", "Cum_Scores", "Cum_Wins", "Cum_Draws", "Cum_Losses",
        "Longest_Win_Streak", "Longest_Loss_Streak",
    )],
]


def complete_matches(results_loaded: DataFrame, match_info_loaded: DataFrame, ratings_loaded: DataFrame) -> DataFrame:
    """Matches after 2012 with both card totals and both ratings."""
    matches = seasons_after(results_loaded, 2012, "File_Season", "Season")
    joined = matches.join(card_lookup(match_info_loaded), KEYS, "inner").join(rating_lookup(ratings_loaded), KEYS, "inner")
    return joined.filter(
        F.col("HT_Game_Penalty_Cards").isNotNull() & F.col("AT_Game_Penalty_Cards").isNotNull()
    )


def build_match_features(results_loaded: DataFrame, match_info_loaded: DataFrame, ratings_loaded: DataFrame,
                         stadiums: DataFrame) -> DataFrame:
    """Feature rows from already-cleaned inputs (see `match_features`)."""
    kept = complete_matches(results_loaded, match_info_loaded, ratings_loaded)
    return with_history(kept, stadiums).select(*MATCH_FEATURE_COLUMNS)


def with_history(kept: DataFrame, stadiums: DataFrame) -> DataFrame:
    """The columns of the feature table and the link path, for matches with keys, cards and ratings.

    Matches without a score get their features too, and add nothing to any history.
    """
    stadium = stadiums.select(
        F.col("Team").alias("_team"), F.col("Capacity").alias("Capacity"),
        F.col("Pitch_Code").alias("Pitch"), F.col("Country_Code").alias("Country"),
    )
    with_stadium = kept.join(stadium, kept["Home_Team"] == stadium["_team"], "left").select(
        *kept.columns,
        "Capacity",
        F.coalesce("Pitch", F.lit(0)).alias("Pitch"),
        F.coalesce("Country", F.lit(0)).alias("Country"),
    )
    attrs = F.struct(
        F.signum(F.col("Home_Score") - F.col("Away_Score")).cast("int").alias("Outcome"),
        F.col("Home_Team"), F.col("Away_Team"), F.col("Capacity"), F.col("Pitch"), F.col("Country"),
        F.col("Elo_home"), F.col("Elo_away"), F.col("Link"),
    ).alias("_match")
    rows = team_rows(
        with_stadium.withColumn("_match", attrs),
        keep=["_match"],
        extra={"Cards": ("HT_Game_Penalty_Cards", "AT_Game_Penalty_Cards")},
    )
    rows = rows.withColumn("_match", F.when(F.col("Home"), F.col("_match")))
    history = with_prior_form(rows, {"Cum_Cards": "Cards"})
    side_cols = ["League", "Season", "Round", *HISTORY]
    wide = sides_to_matches(history, side_cols, carry="_match")
    return wide.select(
        "Match_Path", "Outcome", "Home_Team", "Away_Team",
        F.col("HT_Season").alias("Season"), F.col("HT_Round").alias("Round"),
        "Capacity", "Pitch", "Country", "Elo_home", "Elo_away",
        *[f"HT_{c}" for c in HISTORY], *[f"AT_{c}" for c in HISTORY],
        F.col("HT_League").alias("League"), "Link",
    )


def unplayed_features(results: DataFrame, match_info: DataFrame, elo_dumps: DataFrame,
                      team_info: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Features of matches after 2012 that have no valid score yet, formed as if each came next.

    They pass the same window as the played matches, so that each sees the history up to
    its place in the season; their own cards aren't needed, and ratings may be missing.
    """
    ratings = ratings_load(elo_dumps)
    played = complete_matches(results_load(results), match_info_load(match_info), ratings)
    keyed = parsed_results(results).filter("Reason = 'bad_result' and Home_Score is null and Away_Score is null")
    coming = seasons_after(keyed, 2012, "File_Season", "Season").join(rating_lookup(ratings), KEYS, "left")
    coming = coming.select(*[F.col(c) if c in coming.columns else F.lit(None).cast(played.schema[c].dataType).alias(c) for c in played.columns])
    return with_history(played.unionByName(coming), team_info_load(team_info, team_aliases)).filter("Outcome is null")


def match_features(results: DataFrame, match_info: DataFrame, elo_dumps: DataFrame,
                   team_info: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """The flagship per-match feature table, from the raw tables."""
    return build_match_features(
        results_load(results), match_info_load(match_info), ratings_load(elo_dumps),
        team_info_load(team_info, team_aliases),
    )
