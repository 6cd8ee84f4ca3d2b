"""Streams and upserts give the batch answer however the input is cut, ordered,
repeated or restarted."""

import os
import tempfile

from pyspark.sql import functions as F

from touchline.operators import form, loads, stats
from touchline.sources.tables import ELO_DUMPS, RESULTS
from touchline.streaming import ratings as sr
from touchline.streaming import results as rs


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def split_files(df, folder, parts, seed=0):
    """Write `df` as `parts` separate Parquet files (a random cut of the rows)."""
    pieces = df.randomSplit([1.0] * parts, seed)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}"))
    return [os.path.join(folder, f"part{i:02d}") for i in range(parts)]


def same(a, b):
    a = a.select(*b.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_stream_in_micro_batches_with_restart(spark, odd_dir):
    raw = spark.read.schema(RESULTS).parquet(os.path.join(odd_dir, "results.parquet"))
    staging, source, root = fresh("stage"), fresh("src"), fresh("root")
    folders = split_files(raw, staging, 5)
    # First run sees three files, one per micro-batch; the second run, after a "restart", sees the rest.
    for f in folders[:3]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    glob = os.path.join(source, "*", "*.parquet")
    rs.stream_results(spark, glob, root, max_files_per_trigger=1, trend=True, form=True)
    for f in folders[3:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    rs.stream_results(spark, glob, root, max_files_per_trigger=1, trend=True, form=True)
    same(rs.read_current_results(spark, f"{root}/current"), loads.latest_results(raw))
    same(rs.read_trend(spark, root), stats.season_trend(loads.results_load(raw)))
    same(rs.read_form(spark, root), form.team_form(loads.results_load(raw)))


def test_upsert_any_order_and_twice(spark, odd_dir):
    raw = spark.read.schema(RESULTS).parquet(os.path.join(odd_dir, "results.parquet"))
    batches = raw.randomSplit([1.0, 1.0, 1.0], 7)
    root = fresh("upsert")
    for b in [batches[2], batches[0], batches[2], batches[1]]:
        rs.upsert_results(spark, f"{root}/current", b)
    same(rs.read_current_results(spark, f"{root}/current"), loads.latest_results(raw))


def test_older_row_never_replaces_newer(spark):
    from datetime import datetime

    new = [("https://h.test/match/a/b/2014", "A", "B", "2-0", 2014, 1, "l", datetime(2020, 5, 1), "f", None)]
    old = [("http://h.test/match/a/b/2014", "A", "B", "postponed", 2014, 1, "l", datetime(2020, 1, 1), "f", None)]
    root = fresh("order")
    rs.upsert_results(spark, f"{root}/current", spark.createDataFrame(new, RESULTS))
    rs.upsert_results(spark, f"{root}/current", spark.createDataFrame(old, RESULTS))
    rows = rs.read_current_results(spark, f"{root}/current").collect()
    assert [(r["Result"], r["Link"]) for r in rows] == [("2-0", "https://h.test/match/a/b/2014")]


def test_ratings_stream_batches_out_of_order(spark, odd_dir):
    dumps = spark.read.schema(ELO_DUMPS).parquet(os.path.join(odd_dir, "elo_dumps.parquet"))
    ids = sorted(r[0] for r in dumps.select("dump_id").collect())
    source, root = fresh("rsrc"), fresh("rroot")
    # Newest batch first, then the rest.
    order = [ids[-1]] + ids[:-1]
    for i, dump_id in enumerate(order):
        dumps.filter(F.col("dump_id") == dump_id).coalesce(1).write.parquet(os.path.join(source, f"b{i:02d}"))
    sr.stream_ratings(spark, os.path.join(source, "*", "*.parquet"), root, max_files_per_trigger=1)
    got = spark.read.parquet(f"{root}/current").select(*sr.COLUMNS)
    same(got, loads.ratings_load(dumps).select(*sr.COLUMNS))
