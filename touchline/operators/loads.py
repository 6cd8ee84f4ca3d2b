"""Loading and cleaning of the raw inputs.

* results: keep each match's current scrape, parse keys and scores, quarantine the rest;
* match_info: one row per distinct row, keys, referee name, typed cards, card totals;
* elo_dumps: rating batches flattened to one rating row per link, latest batch wins;
* team_info / team_aliases: one stadium row per club, names resolved, capacity and codes parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import (
    clean_capacity, clean_referee, country_code, match_path, pitch_code, trim_ws,
)
from touchline.functions.links import keys_from_segments, path_segments

_SCORE_DIGITS = r"^\s*[0-9]+\s*$"
from touchline.operators.select import asc, desc, pick_latest, pick_one

RESULT_COLUMNS = [
    "Link", "Match_Path", "HT_Link", "AT_Link", "Season", "File_Season", "Round", "League",
    "Home_Team", "Away_Team", "Home_Score", "Away_Score", "scraped_at",
]

RAW_RESULT_COLUMNS = [
    "Match_Path", "Link", "Home_Team", "Away_Team", "Result", "Season", "Round", "League", "scraped_at",
]


# ----------------------------------------------------------------------------- results

def latest_results(results: DataFrame) -> DataFrame:
    """One raw row per link path: the latest scrape, ties by greatest Link, then Result.

    The link path (Link from '/match/' on) identifies a match whatever the
    scheme and host. NULL Result is lowest. Nothing is parsed or dropped.
    """
    with_path = results.select(
        F.coalesce(match_path("Link"), F.col("Link")).alias("Match_Path"),
        "Link", "Home_Team", "Away_Team", "Result", "Season", "Round", "League", "scraped_at",
    )
    return pick_latest(with_path, ["Match_Path"], ["scraped_at", "Link", "Result"]).select(*RAW_RESULT_COLUMNS)


def _typed_results(results: DataFrame) -> DataFrame:
    """Current rows with keys and scores parsed.

    The link segments and result parts are computed once into helper columns
    (their own projection), and keys and scores read those, so no parsing
    expression is repeated.
    """
    current = latest_results(results).select(
        "*", path_segments("Link").alias("_segs"), F.split("Result", "-", -1).alias("_parts"),
    )
    keys = keys_from_segments("_segs")
    parts = F.col("_parts")
    valid = (F.size(parts) == 2) & F.get(parts, 0).rlike(_SCORE_DIGITS) & F.get(parts, 1).rlike(_SCORE_DIGITS)
    return current.select(
        "Link", "Match_Path",
        keys["HT_Link"].alias("HT_Link"), keys["AT_Link"].alias("AT_Link"), keys["Season"].alias("Season"),
        F.col("Season").alias("File_Season"), "Round", "League",
        F.trim("Home_Team").alias("Home_Team"), F.trim("Away_Team").alias("Away_Team"),
        F.when(valid, F.trim(F.get(parts, 0)).try_cast("int")).alias("Home_Score"),
        F.when(valid, F.trim(F.get(parts, 1)).try_cast("int")).alias("Away_Score"),
        "scraped_at", "Result",
    )


def _bad_link() -> Column:
    return F.col("HT_Link").isNull() | F.col("AT_Link").isNull() | F.col("Season").isNull()


def _bad_score() -> Column:
    return F.col("Home_Score").isNull() | F.col("Away_Score").isNull()


def parsed_results(results: DataFrame) -> DataFrame:
    """Current rows with keys, scores and a rejection reason (NULL when clean)."""
    reason = F.concat_ws(",", F.when(_bad_link(), F.lit("bad_link")), F.when(_bad_score(), F.lit("bad_result")))
    return _typed_results(results).withColumn("Reason", F.nullif(reason, F.lit("")))


def clean_results(results: DataFrame) -> DataFrame:
    """Accepted current rows, keeping the raw Result text next to the typed columns."""
    return _typed_results(results).filter(~_bad_link() & ~_bad_score())


def results_load(results: DataFrame) -> DataFrame:
    """Typed, validated results: one row per match (link path) with keys and scores."""
    return clean_results(results).select(*RESULT_COLUMNS)


def results_quarantine(results: DataFrame) -> DataFrame:
    """Current rows whose keys or scores do not parse, with the reason."""
    return parsed_results(results).filter(F.col("Reason").isNotNull())


def seasons_after(df: DataFrame, year: int = 2012, *cols: str) -> DataFrame:
    """Keep rows whose season columns are all greater than `year`."""
    cond = None
    for c in cols or ("Season",):
        term = F.col(c) > F.lit(year)
        cond = term if cond is None else cond & term
    return df.filter(cond)


# ----------------------------------------------------------------------------- match info

MATCH_INFO_COLUMNS = [
    "Link", "HT_Link", "AT_Link", "Season", "Referee", "Home_Yellow", "Away_Yellow", "Home_Red",
    "Away_Red", "HT_Game_Penalty_Cards", "AT_Game_Penalty_Cards",
]


def card_count(c: str) -> Column:
    """Whole-number double -> int; NULL and NaN stay missing."""
    x = F.col(c)
    return F.when(~F.isnan(x), x.try_cast("int"))


def match_info_load(match_info: DataFrame) -> DataFrame:
    """Cleaned match details: keys, referee name, int cards and card totals per side.

    Exact repeats count once; rows that differ for one Link all stay.
    """
    keys = keys_from_segments("_segs")
    return (
        match_info.distinct()
        .select("*", path_segments("Link").alias("_segs"))
        .select(
            "Link", keys["HT_Link"].alias("HT_Link"), keys["AT_Link"].alias("AT_Link"),
            keys["Season"].alias("Season"), clean_referee("Referee").alias("Referee"),
            card_count("Home_Yellow").alias("Home_Yellow"), card_count("Away_Yellow").alias("Away_Yellow"),
            card_count("Home_Red").alias("Home_Red"), card_count("Away_Red").alias("Away_Red"),
        )
        .withColumns({
            "HT_Game_Penalty_Cards": F.col("Home_Yellow") + F.col("Home_Red"),
            "AT_Game_Penalty_Cards": F.col("Away_Yellow") + F.col("Away_Red"),
        })
        .select(*MATCH_INFO_COLUMNS)
    )


# ----------------------------------------------------------------------------- ratings

RATING_COLUMNS = ["Link", "HT_Link", "AT_Link", "Season", "Elo_home", "Elo_away", "dump_id", "fetched_at"]

_NUMERIC_VARIANT = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _rating(field: str) -> Column:
    kind = F.expr(f"schema_of_variant(variant_get(value, '$.{field}'))")
    return F.when(kind.rlike(_NUMERIC_VARIANT), F.expr(f"try_variant_get(value, '$.{field}', 'int')"))


def rating_entries(elo_dumps: DataFrame) -> DataFrame:
    """Every (batch, link) entry of every payload with its two ratings.

    A payload is a JSON object mapping a match link to {"Elo_home", "Elo_away"};
    numbers are truncated toward zero, anything else is NULL. A payload that is
    not a JSON object contributes nothing; a link repeated within one payload
    gives an entry each time.
    """
    as_map = F.from_json("payload", "map<string, variant>")
    entries = elo_dumps.select("dump_id", "fetched_at", F.explode(as_map).alias("key", "value"))
    return entries.select(
        F.col("key").alias("Link"), "dump_id", "fetched_at",
        _rating("Elo_home").alias("Elo_home"), _rating("Elo_away").alias("Elo_away"),
    )


def ratings_load(elo_dumps: DataFrame) -> DataFrame:
    """One rating row per link, from the batch with the latest fetched_at (ties: greatest dump_id)."""
    latest = pick_latest(rating_entries(elo_dumps), ["Link"], ["fetched_at", "dump_id"])
    keys = keys_from_segments("_segs")
    return latest.select("*", path_segments("Link").alias("_segs")).select(
        "Link", keys["HT_Link"].alias("HT_Link"), keys["AT_Link"].alias("AT_Link"),
        keys["Season"].alias("Season"), "Elo_home", "Elo_away", "dump_id", "fetched_at",
    )


# ----------------------------------------------------------------------------- stadiums

def alias_map(team_aliases: DataFrame) -> DataFrame:
    """Trimmed Alias -> Team, for aliases that name exactly one distinct Team."""
    pairs = team_aliases.select(trim_ws("Alias").alias("Alias"), trim_ws("Team").alias("Alias_Team"))
    return (
        pairs.groupBy("Alias")
        .agg(F.min("Alias_Team").alias("Alias_Team"), F.max("Alias_Team").alias("_last"))
        .filter(F.col("Alias_Team") == F.col("_last"))
        .drop("_last")
    )


def alias_teams(team_info: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Team names of stadium rows resolved through the alias table, one row per input row."""
    aliases = alias_map(team_aliases)
    named = team_info.select(F.col("Team").alias("Team_Raw"), trim_ws("Team").alias("_trimmed"))
    joined = named.join(aliases, named["_trimmed"] == aliases["Alias"], "left")
    return joined.select(
        "Team_Raw",
        F.coalesce("Alias_Team", "_trimmed").alias("Team"),
        F.col("Alias").isNotNull().alias("Aliased"),
    )


def _stadium_order() -> list[Column]:
    """Greatest capacity, then smallest Stadium, Pitch, Country, City; NULLs last."""
    return [
        *desc("Capacity_Value"),
        *asc("Stadium"), *asc("Pitch"), *asc("Country"), *asc("City"),
    ]


def _trimmed_stadiums(team_info: DataFrame) -> DataFrame:
    return team_info.select(
        trim_ws("Team").alias("Team"), trim_ws("City").alias("City"), trim_ws("Country").alias("Country"),
        trim_ws("Stadium").alias("Stadium"), trim_ws("Capacity").alias("Capacity_Text"),
        trim_ws("Pitch").alias("Pitch"), clean_capacity("Capacity").alias("Capacity_Value"),
    )


def team_info_load(team_info: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """One clean stadium row per club, names resolved through aliases."""
    aliases = alias_map(team_aliases)
    rows = _trimmed_stadiums(team_info)
    resolved = (
        rows.join(aliases, rows["Team"] == aliases["Alias"], "left")
        .withColumn("Team", F.coalesce("Alias_Team", "Team"))
        .drop("Alias", "Alias_Team")
    )
    one = pick_one(resolved, ["Team"], _stadium_order())
    return one.select(
        "Team", "City", "Country", "Stadium", F.col("Capacity_Value").alias("Capacity"), "Pitch",
        pitch_code("Pitch").alias("Pitch_Code"), country_code("Country").alias("Country_Code"),
    )


def stadium_text_by_team(team_info: DataFrame) -> DataFrame:
    """One stadium row per trimmed team name, no aliases, values kept as trimmed text.

    Chosen by the same rule as `team_info_load`; Pitch is lower-cased.
    """
    one = pick_one(_trimmed_stadiums(team_info), ["Team"], _stadium_order())
    return one.select(
        "Team", "Stadium", F.col("Capacity_Text").alias("Capacity"), F.lower("Pitch").alias("Pitch"),
        "Country", "City",
    )
