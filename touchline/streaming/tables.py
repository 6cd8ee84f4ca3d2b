"""Keyed tables on Parquet, partitioned so that an upsert rewrites only the
partitions its keys fall in.

The merge is "latest wins" by an explicit order, which is idempotent and
order-independent: applying a batch twice, or batches in any order, gives the
same table. Rows read from a partition are checkpointed before that partition
is overwritten, so a write never reads its own output.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from touchline.operators.select import pick_latest
from touchline.session import checkpoint_root


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, for a file stream source (which watches folders)."""
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at `path`, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing to the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class KeyedTable:
    """A Parquet table with one row per `key`, partitioned by `partitions`.

    `order` decides which of two rows for a key is kept: the greatest, NULL lowest.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str], partitions: Sequence[str]):
        self.spark, self.path, self.key = spark, path, key
        self.order, self.partitions = list(order), list(partitions)

    def read(self) -> DataFrame | None:
        return read_table(self.spark, self.path)

    def plan_merge(self, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """(before, after, partitions' new content, touched partition values) for a batch.

        `before` holds the stored rows of the batch's keys, `after` the winning
        row per key; both derive from checkpointed inputs (the batch's latest
        rows and the touched partitions), so they stay fixed while the table is
        rewritten.
        """
        incoming = materialize(pick_latest(batch, [self.key], self.order))
        touched = incoming.select(*self.partitions).distinct()
        keys = incoming.select(self.key)
        current = self.read()
        if current is None:
            empty = self.spark.createDataFrame([], incoming.schema)
            return empty, incoming, incoming, touched
        # A semi-join on the partition columns lets Spark prune the scan to
        # the touched partitions (dynamic partition pruning).
        in_parts = materialize(current.select(*incoming.columns).join(touched, self.partitions, "left_semi"))
        # Both inputs are materialized, so these stay fixed while the table is rewritten.
        before = in_parts.join(keys, self.key, "left_semi")
        after = pick_latest(before.unionByName(incoming), [self.key], self.order)
        content = in_parts.join(keys, self.key, "left_anti").unionByName(after)
        return before, after, content, touched

    def write(self, content: DataFrame) -> None:
        """Replace the partitions present in `content` (dynamic partition overwrite).

        Rows are first clustered by the partition columns, so each table
        partition is written by one task as one file instead of one file per
        task and partition.
        """
        (
            content.repartition(*self.partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partitions).parquet(self.path)
        )

    def upsert(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge a batch; returns the (before, after) rows of its keys."""
        before, after, content, _ = self.plan_merge(batch)
        self.write(content)
        return before, after
