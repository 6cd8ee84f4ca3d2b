"""Team ratings from results alone."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ship_package

START, STEP, SPREAD = 1500.0, 20.0, 400.0
COLUMNS = "Match_Path string, League string, Season int, Round int, Home_Team string, Away_Team string, Home_Rating double, Away_Rating double"


def ratings_from_results(results_loaded: DataFrame) -> DataFrame:
    """Both teams' ratings before the round of every match; each league is rated apart.

    The rows of a league pass one task in order of season and round; the task keeps only
    the league's current ratings and the moves of the round at hand.
    """
    ship_package(results_loaded.sparkSession)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        league = when = None
        ratings, moves = defaultdict(lambda: START), defaultdict(float)
        for batch in batches:
            home, away = [], []
            for row in batch.itertuples(index=False):
                if (row.League, row.Season, row.Round) != (league, when and when[0], when and when[1]):
                    for team, move in moves.items():
                        ratings[team] += move
                    moves.clear()
                    if row.League != league:
                        ratings.clear()
                    league, when = row.League, (row.Season, row.Round)
                h, a = ratings[row.Home_Team], ratings[row.Away_Team]
                won = 1.0 if row.Home_Score > row.Away_Score else 0.5 if row.Home_Score == row.Away_Score else 0.0
                move = STEP * (won - 1 / (1 + 10 ** ((a - h) / SPREAD)))
                moves[row.Home_Team] += move
                moves[row.Away_Team] -= move
                home.append(h)
                away.append(a)
            yield batch.drop(columns=["Home_Score", "Away_Score"]).assign(Home_Rating=home, Away_Rating=away)

    rows = results_loaded.select(
        "Match_Path", "League", "Season", "Round", F.trim("Home_Team").alias("Home_Team"), F.trim("Away_Team").alias("Away_Team"), "Home_Score", "Away_Score")
    return rows.repartition("League").sortWithinPartitions("League", "Season", "Round", "Match_Path").mapInPandas(rate, COLUMNS)
