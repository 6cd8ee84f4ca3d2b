"""Rating batches as a stream, upserted by match link: the batch with the latest
fetched_at (ties: greatest dump_id) wins for each link, whatever the arrival order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.loads import rating_entries
from touchline.sources.tables import ELO_DUMPS
from touchline.streaming.tables import KeyedTable, single_file_glob

BUCKETS = 16
COLUMNS = ["Link", "Elo_home", "Elo_away", "dump_id", "fetched_at"]


def ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "Link", ["fetched_at", "dump_id"], ["Bucket"])


def keyed_ratings(dumps: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Entries of rating batches with the link's hash bucket."""
    entries = rating_entries(dumps).select(*COLUMNS)
    return entries.withColumn("Bucket", F.pmod(F.xxhash64("Link"), F.lit(buckets)).cast("int"))


def stream_ratings(spark: SparkSession, source: str, root: str, checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None) -> None:
    """Upsert every rating batch available under `source` into `<root>/current`, then stop."""
    table = ratings_table(spark, f"{root.rstrip('/')}/current")
    reader = spark.readStream.schema(ELO_DUMPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).writeStream
        .foreachBatch(lambda batch, _id: table.upsert(keyed_ratings(batch)))
        .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ratings_stream(spark: SparkSession, base_dir: str, root: str | None = None, **kw) -> DataFrame:
    """Stream the rating batches of `base_dir` and return the per-link table."""
    if root is None:
        from touchline.session import scratch_dir
        root = scratch_dir(spark, "ratings-stream")
    stream_ratings(spark, single_file_glob(os.path.join(base_dir, "elo_dumps.parquet")), root, **kw)
    return spark.read.parquet(f"{root.rstrip('/')}/current").select(*COLUMNS)
