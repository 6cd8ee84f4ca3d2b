"""Odd inputs: repeated links in a payload, folders with spaces, constant columns."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.loads import rating_entries
from touchline.operators.profile import correlation_matrix
from touchline.operators.stats import approx_teams_per_league
from touchline.sources.tables import RESULTS
from touchline.streaming.results import ResultsIngest


def test_payload_with_a_repeated_link_keeps_every_link(spark):
    one = '{"Elo_home": 1, "Elo_away": 2}'
    rows = [(1, f'{{"a": {one}, "b": {one}, "a": {one}}}'), (2, '{"a": {"Elo'), (3, "[1, 2]"), (4, "text"), (5, "")]
    dumps = spark.createDataFrame(rows, "dump_id long, payload string").withColumn("fetched_at", F.lit("2020-01-01").cast("timestamp"))
    found = rating_entries(dumps).collect()
    assert {(r.dump_id, r.Link, r.Elo_home, r.Elo_away) for r in found} == {(1, "a", 1, 2), (1, "b", 1, 2)}


def test_a_rerun_batch_keeps_its_log_of_form_changes(spark, tmp_path):
    link = "https://h.test/match/a/b/2014"
    batch = spark.createDataFrame([(link, "A", "B", "2-0", 2014, 1, "l", datetime(2020, 5, 1), "f", None)], RESULTS)
    ingest = ResultsIngest(spark, str(tmp_path), form=True)
    ingest(batch, 0)
    ingest(batch, 0)
    assert spark.read.parquet(str(tmp_path / "form_changes")).count() == 2


def test_constant_column_has_no_correlation(spark):
    df = spark.range(0, 147, 1, 3).select(F.lit(0.1).alias("c"), F.col("id").cast("double").alias("x"))
    found = {(r.Column_A, r.Column_B): r.Corr for r in correlation_matrix(df, ["c", "x"]).collect()}
    assert found[("c", "x")] is None and found[("c", "c")] is None and found[("x", "x")] == 1.0


def test_sketched_team_counts(spark):
    df = spark.range(50_000).selectExpr("'l' as League", "string(id) as Home_Team", "string(id % 99) as Away_Team")
    row = approx_teams_per_league(df).first()
    assert abs(row.Home_Teams - 50_000) < 2_500 and row.Away_Teams == 99
