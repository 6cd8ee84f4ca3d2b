"""League, season, team, referee and pitch statistics.

Each statistic is one `groupBy().agg()` with conditional counts (`count_if`),
so the input is read once and every aggregate is combined map-side before the
shuffle; hot keys therefore cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OUTCOMES = (-1, 0, 1)


def matches_per_league(results_loaded: DataFrame) -> DataFrame:
    """Number of clean matches per league."""
    return results_loaded.groupBy("League").agg(F.count(F.lit(1)).alias("Matches"))


def teams_per_league(results_loaded: DataFrame) -> DataFrame:
    """Exact distinct home and away team counts per league, side by side."""
    return results_loaded.groupBy("League").agg(
        F.count_distinct(F.trim("Home_Team")).alias("Home_Teams"),
        F.count_distinct(F.trim("Away_Team")).alias("Away_Teams"),
    )


def approx_teams_per_league(results_loaded: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Distinct home and away team counts per league from HyperLogLog sketches.

    One pass; sketches merge map-side, so the shuffle carries one per task and
    league. 2^14 buckets keep the relative error near 1%.
    """
    def distinct(name: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.trim(name), log_buckets)), F.lit(0)).cast("long")

    return results_loaded.groupBy("League").agg(distinct("Home_Team").alias("Home_Teams"), distinct("Away_Team").alias("Away_Teams"))


def season_trend(results_loaded: DataFrame) -> DataFrame:
    """Matches per season and how many ended in a home win, home loss or draw."""
    h, a = F.col("Home_Score"), F.col("Away_Score")
    return results_loaded.groupBy("Season").agg(
        F.count(F.lit(1)).alias("Total"),
        F.count_if(h > a).alias("Wins"),
        F.count_if(h < a).alias("Losses"),
        F.count_if(h == a).alias("Draws"),
    )


def team_venue_totals(team_match_rows: DataFrame) -> DataFrame:
    """Per team and venue: matches, goals and net wins."""
    return team_match_rows.groupBy("Team", "Home").agg(
        F.count(F.lit(1)).alias("Matches"),
        F.sum(F.col("Goals").cast("long")).alias("Goals"),
        F.sum(F.col("Outcome").cast("long")).alias("Net_Outcome"),
    )


def team_record(team_match_rows: DataFrame) -> DataFrame:
    """Per team: matches with wins, losses and draws from its own point of view."""
    return team_match_rows.groupBy("Team").agg(
        F.count(F.lit(1)).alias("Matches"),
        F.count_if(F.col("Outcome") == 1).alias("Wins"),
        F.count_if(F.col("Outcome") == -1).alias("Losses"),
        F.count_if(F.col("Outcome") == 0).alias("Draws"),
    )


def team_totals(team_match_rows: DataFrame) -> DataFrame:
    """Per team: total goals, net wins and number of home matches."""
    return team_match_rows.groupBy("Team").agg(
        F.sum(F.col("Goals").cast("long")).alias("Total_Goals"),
        F.sum(F.col("Outcome").cast("long")).alias("Net_Wins"),
        F.count_if(F.col("Home")).alias("Home_Matches"),
    )


def top_scoring_teams(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k teams with the most goals, ranked (ties by name).

    A global top-k: Spark plans `orderBy().limit(k)` as TakeOrderedAndProject,
    keeping k rows per task before one small merge.
    """
    top = totals.orderBy(F.desc("Total_Goals"), F.asc("Team")).limit(k)
    w = Window.orderBy(F.desc("Total_Goals"), F.asc("Team"))
    return top.select(
        F.row_number().over(w).cast("int").alias("Rank"), "Team", "Total_Goals", "Net_Wins", "Home_Matches",
    )


def outcome_counts(features: DataFrame) -> DataFrame:
    """Class balance of the outcome per league and over all leagues ('All').

    Every scope gets all three outcomes, with 0 for a class that never occurs.
    """
    per = features.groupBy("League").agg(
        *[F.count_if(F.col("Outcome") == o).alias(f"n{i}") for i, o in enumerate(OUTCOMES)]
    )
    overall = per.agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(3)]).select(F.lit("All").alias("League"), "*")
    scopes = per.unionByName(overall)
    total = sum(F.col(f"n{i}") for i in range(3))
    long = scopes.select(
        F.col("League").alias("Scope"), total.alias("_total"),
        F.inline(F.array(*[
            F.struct(F.lit(o).cast("int").alias("Outcome"), F.col(f"n{i}").cast("long").alias("Matches"))
            for i, o in enumerate(OUTCOMES)
        ])),
    )
    return long.select("Scope", "Outcome", "Matches", (F.col("Matches") / F.col("_total")).alias("Share"))


def league_season_summary(results_loaded: DataFrame) -> DataFrame:
    """One row per league season: matches, teams, rounds, goals and result split."""
    h, a = F.col("Home_Score"), F.col("Away_Score")
    teams = F.array(F.trim("Home_Team"), F.trim("Away_Team"))
    agg = results_loaded.groupBy("League", "Season").agg(
        F.count(F.lit(1)).alias("Matches"),
        F.max("Round").alias("Rounds"),
        F.sum((h + a).cast("long")).alias("Goals"),
        F.count_if(h > a).alias("Home_Wins"),
        F.count_if(h == a).alias("Draws"),
        F.count_if(h < a).alias("Away_Wins"),
    )
    # Distinct teams on either side: explode both names, then count distinct per group.
    sides = results_loaded.select("League", "Season", F.explode(teams).alias("Team"))
    distinct_teams = sides.groupBy("League", "Season").agg(F.count_distinct("Team").alias("Teams"))
    return agg.join(distinct_teams, ["League", "Season"]).select(
        "League", "Season", "Matches", "Teams", "Rounds", "Goals", "Home_Wins", "Draws", "Away_Wins",
        (F.col("Home_Wins") / F.col("Matches")).alias("Home_Win_Share"),
    )


def referee_card_summary(match_info_loaded: DataFrame) -> DataFrame:
    """Per referee: matches, fully carded matches, yellow and red cards, average per match."""
    carded = (
        F.col("Home_Yellow").isNotNull() & F.col("Away_Yellow").isNotNull()
        & F.col("Home_Red").isNotNull() & F.col("Away_Red").isNotNull()
    )
    rows = match_info_loaded.filter(F.col("Referee").isNotNull() & (F.col("Referee") != ""))
    agg = rows.groupBy("Referee").agg(
        F.count(F.lit(1)).alias("Matches"),
        F.count_if(carded).alias("Carded_Matches"),
        F.sum(F.when(carded, F.col("Home_Yellow") + F.col("Away_Yellow")).cast("long")).alias("Yellow"),
        F.sum(F.when(carded, F.col("Home_Red") + F.col("Away_Red")).cast("long")).alias("Red"),
    ).fillna(0, ["Yellow", "Red"])
    return agg.withColumn(
        "Avg_Cards",
        F.when(F.col("Carded_Matches") > 0, (F.col("Yellow") + F.col("Red")) / F.col("Carded_Matches")),
    )


def outcome_by_pitch(features: DataFrame) -> DataFrame:
    """Home results per pitch surface code of the home stadium."""
    agg = features.groupBy("Pitch").agg(
        F.count(F.lit(1)).alias("Matches"),
        F.count_if(F.col("Outcome") == 1).alias("Home_Wins"),
        F.count_if(F.col("Outcome") == 0).alias("Draws"),
        F.count_if(F.col("Outcome") == -1).alias("Away_Wins"),
        F.avg("Capacity").alias("Avg_Capacity"),
    )
    return agg.select(
        "Pitch", "Matches", "Home_Wins", "Draws", "Away_Wins",
        (F.col("Home_Wins") / F.col("Matches")).alias("Home_Win_Share"), "Avg_Capacity",
    )


def league_table(team_match_rows: DataFrame) -> DataFrame:
    """Final standings per league season: points (3 a win, 1 a draw), goal
    difference and position.

    Positions order teams by points, then goal difference, then goals scored,
    then name; the window is per league season, so its size is bounded by the
    number of clubs in that league.
    """
    per_team = team_match_rows.groupBy("League", "Season", "Team").agg(
        F.count(F.lit(1)).alias("Played"),
        F.count_if(F.col("Letter") == "W").alias("Won"),
        F.count_if(F.col("Letter") == "D").alias("Drawn"),
        F.count_if(F.col("Letter") == "L").alias("Lost"),
        F.sum(F.col("Goals").cast("long")).alias("Goals_For"),
        F.sum(F.col("Conceded").cast("long")).alias("Goals_Against"),
    ).withColumns({
        "Goal_Difference": F.col("Goals_For") - F.col("Goals_Against"),
        "Points": 3 * F.col("Won") + F.col("Drawn"),
    })
    w = Window.partitionBy("League", "Season").orderBy(
        F.desc("Points"), F.desc("Goal_Difference"), F.desc("Goals_For"), F.asc("Team"))
    return per_team.select(
        "League", "Season", F.row_number().over(w).cast("int").alias("Position"), "Team", "Played", "Won",
        "Drawn", "Lost", "Goals_For", "Goals_Against", "Goal_Difference", "Points",
    )


def standings_by_round(team_match_rows: DataFrame) -> DataFrame:
    """The table of every league season after each of its rounds, all its teams included.

    A team that did not play in a round keeps its figures. Teams equal in points, goal
    difference and goals share a position.
    """
    season, total = ["League", "Season"], lambda c: F.sum(F.col(c).cast("long"))
    scored = team_match_rows.groupBy(*season, "Round", "Team").agg(
        F.count(F.lit(1)).alias("Matches"), total("Win").alias("Wins"), total("Draw").alias("Draws"), total("Loss").alias("Losses"),
        total("Goals").alias("Goals"), total("Conceded").alias("Conceded"))
    rounds = scored.groupBy(*season).agg(F.collect_set("Round").alias("_rounds"))
    grid = scored.select(*season, "Team").distinct().join(rounds, season).select(*season, F.explode("_rounds").alias("Round"), "Team")
    so_far = Window.partitionBy(*season, "Team").orderBy("Round").rowsBetween(Window.unboundedPreceding, 0)
    figures = ["Matches", "Wins", "Draws", "Losses", "Goals", "Conceded"]
    table = grid.join(scored, [*season, "Round", "Team"], "left").select(
        *season, "Round", "Team", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in figures])
    table = table.withColumns({"Goal_Difference": F.col("Goals") - F.col("Conceded"), "Points": 3 * F.col("Wins") + F.col("Draws")})
    place = Window.partitionBy(*season, "Round").orderBy(F.desc("Points"), F.desc("Goal_Difference"), F.desc("Goals"))
    return table.withColumn("Position", F.rank().over(place).cast("int"))


def head_to_head(team_match_rows: DataFrame) -> DataFrame:
    """All-time record of every team against every opponent it has met, from
    the team's point of view (each pairing appears once per direction)."""
    return team_match_rows.groupBy("Team", "Opponent").agg(
        F.count(F.lit(1)).alias("Matches"),
        F.count_if(F.col("Letter") == "W").alias("Wins"),
        F.count_if(F.col("Letter") == "D").alias("Draws"),
        F.count_if(F.col("Letter") == "L").alias("Losses"),
        F.sum(F.col("Goals").cast("long")).alias("Goals_For"),
        F.sum(F.col("Conceded").cast("long")).alias("Goals_Against"),
    )
