"""Result scrapes as a stream, upserted into the current-results table, with
season counts and team form kept current.

The current-results table has one row per link path (the latest scrape, ties
by greatest Link then Result) and is partitioned by the season in the link
path and a hash bucket of the path. Both depend only on the key, so a later
scrape of a match always lands in the partition of the earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import link_keys, match_path
from touchline.operators.form import FORM_COLUMNS, team_form
from touchline.operators.loads import RAW_RESULT_COLUMNS, results_load
from touchline.operators.stats import season_trend
from touchline.sources.tables import RESULTS
from touchline.streaming.tables import KeyedTable, materialize, read_table, single_file_glob

# Hash buckets per season partition of the current-results table. An upsert
# rewrites only the (season, bucket) partitions its keys fall in, so size this
# for about a gigabyte per partition at the table's full size.
BUCKETS = 16
ORDER = ["scraped_at", "Link", "Result"]
PARTITIONS = ["Key_Season", "Bucket"]


def keyed_results(raw: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Raw result rows with their link path and partition columns."""
    path = F.coalesce(match_path("Link"), F.col("Link"))
    rows = raw.select(
        path.alias("Match_Path"), "Link", "Home_Team", "Away_Team", "Result", "Season", "Round", "League",
        "scraped_at",
    )
    return rows.withColumns({
        # -1 holds links without a season, so partition values are never NULL.
        "Key_Season": F.coalesce(link_keys(F.col("Match_Path"))["Season"], F.lit(-1)),
        "Bucket": F.pmod(F.xxhash64("Match_Path"), F.lit(buckets)).cast("int"),
    })


def results_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "Match_Path", ORDER, PARTITIONS)


def upsert_results(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merge one batch of raw result rows; the latest scrape of each match wins."""
    results_table(spark, table_path).upsert(keyed_results(batch))


def read_current_results(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-results table with the raw columns and the link path."""
    return spark.read.parquet(table_path).select(*RAW_RESULT_COLUMNS)


def _new_run_dir(spark: SparkSession, root: str | None, purpose: str) -> str:
    if root:
        return root
    from touchline.session import scratch_dir
    return scratch_dir(spark, purpose)


class ResultsIngest:
    """foreachBatch handler: upsert the batch, then refresh the derived tables.

    Derived outputs of batch `b` are written before the results table, under
    names that carry `b`, so a rerun of `b` (after a failure) finds them
    complete and the merge itself is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, trend: bool = False, form: bool = False):
        self.spark, self.root = spark, root.rstrip("/")
        self.table = results_table(spark, f"{self.root}/current")
        self.trend, self.form = trend, form

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before, after, content, touched = self.table.plan_merge(keyed_results(batch))
        if self.trend:
            self._update_trend(before, after, batch_id)
        if self.form:
            self._update_form(before, after, content, touched, batch_id)
        self.table.write(content)

    # -- season counts: previous snapshot + (after - before) of the changed keys
    def _trend_path(self, batch_id: int) -> str:
        return f"{self.root}/trend/batch={batch_id}"

    def _update_trend(self, before: DataFrame, after: DataFrame, batch_id: int) -> None:
        if read_table(self.spark, self._trend_path(batch_id)) is not None:
            return
        delta = season_trend(results_load(after)).unionByName(
            season_trend(results_load(before)).select(
                "Season", *[(-F.col(c)).alias(c) for c in ("Total", "Wins", "Losses", "Draws")]
            )
        )
        previous = read_table(self.spark, f"{self.root}/trend")
        if previous is not None:
            prior = previous.filter(F.col("batch") < batch_id)
            last = prior.agg(F.max("batch")).first()[0]
            if last is not None:
                delta = delta.unionByName(prior.filter(F.col("batch") == last).drop("batch"))
        snapshot = delta.groupBy("Season").agg(*[F.sum(c).alias(c) for c in ("Total", "Wins", "Losses", "Draws")])
        snapshot.filter(F.col("Total") != 0).coalesce(1).write.mode("overwrite").parquet(self._trend_path(batch_id))

    # -- team form: recompute the league seasons touched by the batch
    def _update_form(self, before, after, content, touched, batch_id: int) -> None:
        groups = before.unionByName(after).select("League", "Key_Season").distinct()
        groups = materialize(groups.filter(F.col("Key_Season") > 0))
        seasons = groups.select("Key_Season").distinct()
        current = self.table.read()
        if current is not None:
            # Merged state of those seasons: stored rows outside the rewritten
            # partitions, plus the partitions' new content.
            stored = current.select(*content.columns).join(seasons, "Key_Season", "left_semi")
            stored = stored.join(touched, PARTITIONS, "left_anti")
            state = stored.unionByName(content.join(seasons, "Key_Season", "left_semi"))
        else:
            state = content
        state = state.join(groups, ["League", "Key_Season"], "left_semi")
        fresh = team_form(results_load(state.drop("Key_Season", "Bucket")))
        fresh = materialize(fresh.withColumn("Key_Season", F.col("Season")))
        form_path = f"{self.root}/form"
        old = read_table(self.spark, form_path)
        if old is not None:
            old_rows = old.join(groups, ["League", "Key_Season"], "left_semi")
            changed = fresh.select(*FORM_COLUMNS).exceptAll(old_rows.select(*FORM_COLUMNS))
        else:
            changed = fresh.select(*FORM_COLUMNS)
        log = f"{self.root}/form_changes/batch={batch_id}"
        if read_table(self.spark, log) is None:  # a rerun finds nothing new, so the first log stays
            changed.write.mode("overwrite").parquet(log)
        (
            fresh.repartition("League", "Key_Season").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("League", "Key_Season").parquet(form_path)
        )
        if old is not None:
            # League seasons left with no clean match must not keep stale rows:
            # those few partitions are replaced by empty ones.
            gone = groups.join(fresh.select("League", "Key_Season").distinct(), ["League", "Key_Season"], "left_anti")
            for g in gone.collect():
                target = f"{form_path}/League={g['League']}/Key_Season={g['Key_Season']}"
                self.spark.createDataFrame([], fresh.drop("League", "Key_Season").schema).write.mode(
                    "overwrite").parquet(target)


def stream_results(spark: SparkSession, source: str, root: str, checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None, trend: bool = False, form: bool = False) -> None:
    """Process every result file available under `source` (a folder or glob) and stop.

    Progress is kept in `checkpoint` (default: under `root`), so calling this
    again later processes only files that arrived since.
    """
    reader = spark.readStream.schema(RESULTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(ResultsIngest(spark, root, trend, form))
        .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_trend(spark: SparkSession, root: str) -> DataFrame:
    """Season counts after the latest processed batch."""
    snapshots = spark.read.parquet(f"{root.rstrip('/')}/trend")
    last = snapshots.agg(F.max("batch").alias("batch"))
    return snapshots.join(last, "batch").select(
        F.col("Season").cast("int").alias("Season"),
        *[F.col(c).cast("long").alias(c) for c in ("Total", "Wins", "Losses", "Draws")],
    )


def read_form(spark: SparkSession, root: str) -> DataFrame:
    """The maintained team-form table."""
    return spark.read.parquet(f"{root.rstrip('/')}/form").select(*FORM_COLUMNS)


def results_stream(spark: SparkSession, base_dir: str, root: str | None = None, **kw) -> DataFrame:
    """Stream the results table of `base_dir` into a current-results table and return it."""
    root = _new_run_dir(spark, root, "results-stream")
    stream_results(spark, single_file_glob(os.path.join(base_dir, "results.parquet")), root, **kw)
    return read_current_results(spark, f"{root}/current")


def season_trend_stream(spark: SparkSession, base_dir: str, root: str | None = None, **kw) -> DataFrame:
    """Stream results and return the maintained per-season counts."""
    root = _new_run_dir(spark, root, "trend-stream")
    stream_results(spark, single_file_glob(os.path.join(base_dir, "results.parquet")), root, trend=True, **kw)
    return read_trend(spark, root)


def team_form_stream(spark: SparkSession, base_dir: str, root: str | None = None, **kw) -> DataFrame:
    """Stream results and return the maintained team-form table."""
    root = _new_run_dir(spark, root, "form-stream")
    stream_results(spark, single_file_glob(os.path.join(base_dir, "results.parquet")), root, form=True, **kw)
    return read_form(spark, root)


def results_upsert(spark: SparkSession, base_dir: str, root: str | None = None, batches: int = 1) -> DataFrame:
    """Upsert the results table of `base_dir` into a keyed table in `batches`
    hash-split batches and return the table."""
    root = _new_run_dir(spark, root, "results-upsert")
    raw = spark.read.schema(RESULTS).parquet(os.path.join(base_dir, "results.parquet"))
    for b in range(batches):
        part = raw.filter(F.pmod(F.xxhash64("Link", "scraped_at"), F.lit(batches)) == b) if batches > 1 else raw
        upsert_results(spark, f"{root}/current", part)
    return read_current_results(spark, f"{root}/current")

