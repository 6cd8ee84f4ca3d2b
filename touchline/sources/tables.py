"""Declared schemas of the raw inputs and a reader that applies them.

Reading with a declared schema (never inference) keeps every scan pruned to the
columns a job uses and lets Parquet filters reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESULTS = T.StructType([
    T.StructField("Link", T.StringType()),
    T.StructField("Home_Team", T.StringType()),
    T.StructField("Away_Team", T.StringType()),
    T.StructField("Result", T.StringType()),
    T.StructField("Season", T.IntegerType()),
    T.StructField("Round", T.IntegerType()),
    T.StructField("League", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_index", T.LongType()),
])

MATCH_INFO = T.StructType([
    T.StructField("Link", T.StringType()),
    T.StructField("Date_New", T.StringType()),
    T.StructField("Referee", T.StringType()),
    T.StructField("Home_Yellow", T.DoubleType()),
    T.StructField("Away_Yellow", T.DoubleType()),
    T.StructField("Home_Red", T.DoubleType()),
    T.StructField("Away_Red", T.DoubleType()),
])

ELO_DUMPS = T.StructType([
    T.StructField("dump_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TEAM_INFO = T.StructType([
    T.StructField("Team", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Stadium", T.StringType()),
    T.StructField("Capacity", T.StringType()),
    T.StructField("Pitch", T.StringType()),
])

TEAM_ALIASES = T.StructType([
    T.StructField("Alias", T.StringType()),
    T.StructField("Team", T.StringType()),
])

RATING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS = {
    "results": RESULTS,
    "match_info": MATCH_INFO,
    "elo_dumps": ELO_DUMPS,
    "team_info": TEAM_INFO,
    "team_aliases": TEAM_ALIASES,
    "rating_pages": RATING_PAGES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table from `<base_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The raw tables of one data folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
