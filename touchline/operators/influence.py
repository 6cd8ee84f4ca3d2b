"""What may influence a result: rest before the match, the referee, and the factors of
playing at home, in the home country, before many seats, or aggressively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import link_keys, match_path
from touchline.functions.text import trim_ws
from touchline.operators.select import asc, pick_one

MATCH_KEY = ["HT_Link", "AT_Link", "Season"]
CARDS = ["Home_Yellow", "Away_Yellow", "Home_Red", "Away_Red"]

# Kick-off texts: the part that holds the date, and how it is written.
DATE_FORMS = [
    (r"^[A-Za-z]+, ([0-9]{2} [A-Za-z]+ [0-9]{4})$", "dd MMMM yyyy"),
    (r"^([0-9]{2}/[0-9]{2}/[0-9]{4})$", "dd/MM/yyyy"),
    (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$", "yyyy-MM-dd"),
    (r"^([0-9]{2}\.[0-9]{2}\.[0-9]{2}) [0-9]{2}:[0-9]{2}$", "dd.MM.yy"),
]


def kickoff_date(text: str) -> Column:
    """Date of a kick-off text in any of the known forms; NULL for other text and impossible dates."""
    parts = [(F.regexp_extract(trim_ws(text), pattern, 1), form) for pattern, form in DATE_FORMS]
    return F.coalesce(*(F.try_to_timestamp(part, F.lit(form)).cast("date") for part, form in parts))


def rest_days(match_info: DataFrame) -> DataFrame:
    """Days since each club's latest match on an earlier date, at home or away, cup ties included.

    One row per match that has a date; the latest holds if its rows differ.
    """
    keys = link_keys("Link")
    matches = (
        match_info.select(match_path("Link").alias("Match_Path"), keys["HT_Link"].alias("HT_Link"),
                          keys["AT_Link"].alias("AT_Link"), kickoff_date("Date_New").alias("Kickoff"))
        .filter("Kickoff IS NOT NULL AND HT_Link IS NOT NULL AND AT_Link IS NOT NULL")
        .groupBy("Match_Path", "HT_Link", "AT_Link").agg(F.max("Kickoff").alias("Kickoff"))
    )
    sides = matches.select("*", F.explode(F.array(
        F.struct(F.lit(True).alias("Home"), F.col("HT_Link").alias("Club")),
        F.struct(F.lit(False).alias("Home"), F.col("AT_Link").alias("Club")))).alias("side")).select("*", "side.*")
    earlier = Window.partitionBy("Club").orderBy(F.unix_date("Kickoff")).rangeBetween(Window.unboundedPreceding, -1)
    rested = sides.withColumn("Rest", F.date_diff("Kickoff", F.max("Kickoff").over(earlier)))
    return rested.groupBy("Match_Path", "HT_Link", "AT_Link", "Kickoff").agg(
        F.max(F.when(F.col("Home"), F.col("Rest"))).alias("Home_Rest_Days"),
        F.max(F.when(~F.col("Home"), F.col("Rest"))).alias("Away_Rest_Days"),
    )


def referee_home_bias(results: DataFrame, match_info: DataFrame) -> DataFrame:
    """Home wins and card difference (home minus away) per referee, next to what the leagues
    officiated average, weighted by the referee's matches there.

    Takes clean results and clean match details. Matches without a named referee count nowhere.
    """
    details = pick_one(match_info.select(*MATCH_KEY, "Link", "Referee", *CARDS), MATCH_KEY,
                       [part for c in ("Link", "Referee", *CARDS) for part in asc(c)]).drop("Link")
    difference = F.col("Home_Yellow") + F.col("Home_Red") - F.col("Away_Yellow") - F.col("Away_Red")
    counts = ["Matches", "Wins", "Carded", "Difference"]
    per_league = results.join(details.filter("Referee <> ''"), MATCH_KEY).groupBy("Referee", "League").agg(
        F.count("*").alias("Matches"), F.count_if(F.col("Home_Score") > F.col("Away_Score")).alias("Wins"),
        F.count(difference).alias("Carded"), F.coalesce(F.sum(difference), F.lit(0)).alias("Difference"))
    leagues = per_league.groupBy("League").agg(*(F.sum(c).alias(f"League_{c}") for c in counts))
    usual_wins = F.col("Matches") * F.col("League_Wins") / F.col("League_Matches")
    usual_difference = F.when(F.col("Carded") > 0, F.col("Carded") * F.col("League_Difference") / F.col("League_Carded"))
    totals = per_league.join(leagues, "League").groupBy("Referee").agg(
        *(F.sum(c).alias(c) for c in counts), F.sum(usual_wins).alias("Usual_Wins"), F.sum(usual_difference).alias("Usual_Difference"))
    carded = F.when(F.col("Carded") > 0, F.col("Carded"))
    return totals.select(
        "Referee", "Matches", (F.col("Wins") / F.col("Matches")).alias("Home_Win_Share"),
        (F.col("Usual_Wins") / F.col("Matches")).alias("League_Home_Win_Share"), F.col("Carded").alias("Carded_Matches"),
        (F.col("Difference") / carded).alias("Card_Difference"), (F.col("Usual_Difference") / carded).alias("League_Card_Difference"),
    )


def win_factors(results: DataFrame, match_info: DataFrame, stadiums: DataFrame) -> DataFrame:
    """How often sides win, by factor and level.

    `home`: 1 at home, 0 away. `home_country`: 1 if the side's country is the home team's.
    `capacity`: seats of the home stadium in whole ten thousands, home sides only. `cards`: the
    side's own cards. Takes clean results, match details and stadiums; a side counts in every
    factor whose level is known.
    """
    cards = pick_one(match_info.select(*MATCH_KEY, "Link", *CARDS), MATCH_KEY,
                     [part for c in ("Link", *CARDS) for part in asc(c)]).drop("Link")
    country = F.when(F.col("Country_Code") != 0, F.col("Country_Code"))
    home = stadiums.select(F.col("Team").alias("Home_Team"), country.alias("Home_Country"), "Capacity")
    away = stadiums.select(F.col("Team").alias("Away_Team"), country.alias("Away_Country"))
    matches = results.join(cards, MATCH_KEY, "left").join(home, "Home_Team", "left").join(away, "Away_Team", "left")
    home_won, away_won = F.col("Home_Score") > F.col("Away_Score"), F.col("Home_Score") < F.col("Away_Score")
    levels = [
        ("home", F.lit(1), home_won), ("home", F.lit(0), away_won),
        ("home_country", (F.col("Home_Country") == F.col("Home_Country")), home_won),
        ("home_country", (F.col("Home_Country") == F.col("Away_Country")), away_won),
        ("capacity", F.floor(F.col("Capacity") / 10000), home_won),
        ("cards", F.col("Home_Yellow") + F.col("Home_Red"), home_won),
        ("cards", F.col("Away_Yellow") + F.col("Away_Red"), away_won),
    ]
    sides = F.array(*(F.struct(F.lit(factor).alias("Factor"), level.cast("int").alias("Level"), won.alias("Won"))
                      for factor, level, won in levels))
    return (
        matches.select(F.inline(sides)).filter("Level IS NOT NULL").groupBy("Factor", "Level")
        .agg(F.count("*").alias("Sides"), F.count_if("Won").alias("Wins"))
        .withColumn("Win_Share", F.col("Wins") / F.col("Sides"))
    )
