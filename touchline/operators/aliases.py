"""Proposals for stadium rows whose club name matches no team."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import trim_ws
from touchline.session import ship_package


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Lower-case letters and digits without accents, other characters as single spaces."""
    def plain(name: str) -> str:
        bare = (c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
        return " ".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in bare).split())

    return names.map(plain)


def pieces(name: Column) -> Column:
    """The distinct substrings of three characters; a shorter name is one piece, an empty one has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.when(name == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.transform(starts, lambda i: F.substr(name, i, F.lit(3)))))


def alias_candidates(results: DataFrame, team_info: DataFrame) -> DataFrame:
    """Per club without a team the most similar home team without stadium data.

    Similarity is the number of shared pieces over the smaller number of pieces; ties go
    to more shared pieces, then to the first name. Names meet only where they share a
    piece, through an index from pieces to names. A club that shares none gets NULL and 0.
    """
    ship_package(results.sparkSession)
    names = lambda df, column, out: df.select(trim_ws(column).alias(out)).filter(F.col(out).isNotNull()).distinct()
    teams = names(results, "Home_Team", "Team").union(names(results, "Away_Team", "Team"))
    listed = names(team_info, "Team", "Club")
    clubs = listed.join(teams, F.col("Club") == F.col("Team"), "left_anti")
    open_teams = names(results, "Home_Team", "Team").join(listed, F.col("Club") == F.col("Team"), "left_anti")

    def index(df: DataFrame, name: str, count: str) -> DataFrame:
        found = df.withColumn("_plain", plain_name(name)).select(name, pieces(F.col("_plain")).alias("_pieces"))
        return found.select(name, F.size("_pieces").alias(count), F.explode("_pieces").alias("_piece"))

    shared = index(clubs, "Club", "_a").join(index(open_teams, "Team", "_b"), "_piece").groupBy("Club", "Team").agg(
        F.count(F.lit(1)).alias("_shared"), F.least(F.max("_a"), F.max("_b")).alias("_most"))
    ranked = F.struct((-F.col("_shared") / F.col("_most")).alias("s"), (-F.col("_shared")).alias("n"), F.col("Team"))
    best = shared.groupBy("Club").agg(F.min(ranked).alias("_best"))
    return clubs.join(best, "Club", "left").select("Club", F.col("_best.Team").alias("Team"), F.coalesce(-F.col("_best.s"), F.lit(0.0)).alias("Similarity"))
