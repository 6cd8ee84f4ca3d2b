"""Team-side rows and season form.

A match becomes two team rows (`team_matches`) with no shuffle. Form before a
match is a running aggregate over one window spec, partitioned by league, season
and team and ordered by round then link path, so all history columns share one
shuffle and one sort. Team rows go back to one row per match with a group-by on
the link path (exactly two rows per group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import longest_run

TEAM_MATCH_COLUMNS = [
    "Match_Path", "Home", "League", "Season", "Round", "Team", "Opponent", "Goals", "Conceded",
    "Win", "Draw", "Loss", "Letter", "Outcome",
]

FORM_COLUMNS = [
    "Match_Path", "Home", "League", "Season", "Round", "Team", "Cum_Scores", "Cum_Wins", "Cum_Draws",
    "Cum_Losses", "Cum_Streak", "Longest_Win_Streak", "Longest_Loss_Streak",
]

SEASON_WINDOW = ("League", "Season", "Team")
SEASON_ORDER = ("Round", "Match_Path")


def _side(home: bool, extra: dict[str, tuple[str, str]]) -> Column:
    me, them = ("Home", "Away") if home else ("Away", "Home")
    goals, conceded = F.col(f"{me}_Score"), F.col(f"{them}_Score")
    fields = [
        F.lit(home).alias("Home"),
        F.trim(F.col(f"{me}_Team")).alias("Team"),
        F.trim(F.col(f"{them}_Team")).alias("Opponent"),
        goals.alias("Goals"),
        conceded.alias("Conceded"),
        (goals > conceded).cast("int").alias("Win"),
        (goals == conceded).cast("int").alias("Draw"),
        (goals < conceded).cast("int").alias("Loss"),
        F.when(goals > conceded, "W").when(goals == conceded, "D").when(goals < conceded, "L").alias("Letter"),
        F.signum(goals - conceded).cast("int").alias("Outcome"),
    ]
    fields += [F.col(home_col if home else away_col).alias(name) for name, (home_col, away_col) in extra.items()]
    return F.struct(*fields)


def team_rows(matches: DataFrame, keep: Sequence[str] = (), extra: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Two rows per match, one from each team's side (no shuffle).

    `keep` lists match columns copied to both rows; `extra` maps an output name
    to the (home column, away column) pair it takes its value from.
    """
    extra = extra or {}
    base = ["Match_Path", "League", "Season", "Round", *[k for k in keep if k not in ("Match_Path", "League", "Season", "Round")]]
    sides = F.inline(F.array(_side(True, extra), _side(False, extra)))
    return matches.select(*base, sides)


def team_matches(results_loaded: DataFrame) -> DataFrame:
    """One row per team per match from that team's side, all seasons."""
    return team_rows(results_loaded).select(*TEAM_MATCH_COLUMNS)


def season_window(frame_end: int = -1):
    """Rows of the same league season and team, ordered by round then link path,
    from the season's first match up to `frame_end` (-1 before this match, 0 including it)."""
    return (
        Window.partitionBy(*SEASON_WINDOW)
        .orderBy(*SEASON_ORDER)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def with_prior_form(rows: DataFrame, sums: dict[str, str] | None = None) -> DataFrame:
    """History of each team row from its earlier matches that season.

    Cum_Scores, Cum_Wins, Cum_Draws, Cum_Losses (0 for the first match),
    Cum_Streak (result letters oldest first, '' if none) and the longest runs
    of W and L in it. `sums` adds more prior sums, output name -> column.
    """
    w = season_window(-1)
    totals = {
        "Cum_Scores": "Goals", "Cum_Wins": "Win", "Cum_Draws": "Draw", "Cum_Losses": "Loss", **(sums or {}),
    }
    cols = {name: F.coalesce(F.sum(F.col(src).cast("long")).over(w), F.lit(0).cast("long")) for name, src in totals.items()}
    cols["Cum_Streak"] = F.array_join(F.collect_list("Letter").over(w), "")
    out = rows.withColumns(cols)
    return out.withColumns({
        "Longest_Win_Streak": longest_run("Cum_Streak", "W"),
        "Longest_Loss_Streak": longest_run("Cum_Streak", "L"),
    })


def team_form(results_loaded: DataFrame) -> DataFrame:
    """Each team's form going into every match of seasons after 2012."""
    recent = results_loaded.filter((F.col("File_Season") > 2012) & (F.col("Season") > 2012))
    return with_prior_form(team_rows(recent)).select(*FORM_COLUMNS)


def season_end_form(team_match_rows: DataFrame) -> DataFrame:
    """Each team's full record and form string at the end of every league season."""
    ordered = F.array_sort(F.collect_list(F.struct(*SEASON_ORDER, "Letter")))
    agg = team_match_rows.groupBy("League", "Season", "Team").agg(
        F.count(F.lit(1)).alias("Matches"),
        F.sum(F.col("Goals").cast("long")).alias("Goals"),
        F.sum(F.col("Conceded").cast("long")).alias("Conceded"),
        F.count_if(F.col("Letter") == "W").alias("Wins"),
        F.count_if(F.col("Letter") == "D").alias("Draws"),
        F.count_if(F.col("Letter") == "L").alias("Losses"),
        F.array_join(F.transform(ordered, lambda s: s["Letter"]), "").alias("Form"),
        F.max("Round").alias("Last_Round"),
    )
    return agg.select(
        "League", "Season", "Team", "Matches", "Goals", "Conceded", "Wins", "Draws", "Losses", "Form",
        longest_run("Form", "W").alias("Longest_Win_Streak"),
        longest_run("Form", "L").alias("Longest_Loss_Streak"),
        "Last_Round",
    )


def sides_to_matches(rows: DataFrame, side_cols: Sequence[str], carry: str | None = None) -> DataFrame:
    """Two team rows per link path back to one row with HT_ and AT_ columns.

    `carry` names a struct column present on home rows only (the match's own
    attributes); its fields are expanded into the result.
    """
    home = F.struct(*[F.col(c) for c in side_cols])
    aggs = [
        F.max(F.when(F.col("Home"), home)).alias("_h"),
        F.max(F.when(~F.col("Home"), home)).alias("_a"),
    ]
    if carry:
        aggs.append(F.max(F.when(F.col("Home"), F.col(carry))).alias("_m"))
    grouped = rows.groupBy("Match_Path").agg(*aggs)
    cols = [F.col("Match_Path")]
    if carry:
        cols.append(F.col("_m.*"))
    cols += [F.col(f"_h.{c}").alias(f"HT_{c}") for c in side_cols]
    cols += [F.col(f"_a.{c}").alias(f"AT_{c}") for c in side_cols]
    return grouped.select(*cols)
