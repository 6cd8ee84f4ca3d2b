"""Fixity audit of web archives (WARC) with hash trees over offset ranges.

Every record is hashed with its place; ranges of offsets, each level 32 times as
wide, hash what lies in them. Two replicas with equal roots are equal. Otherwise
only the differing branches are followed, down to the damaged records.

NULL contents count as empty. Records repeated at one offset are hashed together in
sorted order and give one finding. An empty replica differs in every offset of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpoint_root

RANGE = 1 << 16  # bytes that a node of the lowest level covers
FANOUT = 32
LEVELS = 4


def warc_records(pages: DataFrame, per_archive: int = 500) -> DataFrame:
    """(archive, offset, content): one response record per page (page_id, url, html)."""
    body = F.coalesce("html", F.lit(""))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: response"), F.concat(F.lit("WARC-Target-URI: "), F.coalesce("url", F.lit(""))),
        F.lit("Content-Type: text/html"), F.concat(F.lit("Content-Length: "), F.octet_length(body)), F.lit("\r\n"))
    rows = pages.select("page_id", F.floor(F.col("page_id") / per_archive).alias("archive"), F.concat(head, body, F.lit("\r\n\r\n")).alias("content"))
    before = Window.partitionBy("archive").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("content").cast("long")).over(before), F.lit(0))
    return rows.select("archive", offset.cast("long").alias("offset"), "content", "page_id")


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Nodes (archive, node, digest) from the records up to the widest ranges.

    The records are read and hashed once; all levels build on the stored digests.
    """
    checkpoint_root(records.sparkSession)
    content = F.coalesce("content", F.lit(""))
    # Digests are shuffled, not contents; several records at one offset have one digest together.
    hashed = records.select("archive", F.col("offset").alias("node"), F.sha2(content, 256).alias("digest"))
    together = F.array_join(F.array_sort(F.collect_list("digest")), ",")
    levels = [hashed.groupBy("archive", "node").agg(F.sha2(together, 256).alias("digest")).checkpoint()]
    for level in range(LEVELS):
        parent = F.floor(F.col("node") / (RANGE if level == 0 else FANOUT))
        children = F.transform(F.array_sort(F.collect_list(F.struct("node", "digest"))), lambda c: F.concat_ws(":", c["node"], c["digest"]))
        levels.append(levels[-1].groupBy("archive", parent.alias("parent")).agg(F.sha2(F.concat_ws(",", children), 256).alias("digest"))
                      .withColumnRenamed("parent", "node"))
    return levels


def audit(one: DataFrame, other: DataFrame) -> DataFrame:
    """(archive, offset, finding): records that are changed in `other`, missing there or only there."""
    found = None
    for level, (a, b) in reversed(list(enumerate(zip(hash_tree(one), hash_tree(other))))):
        if found is not None:
            up = F.floor(F.col("node") / (RANGE if level == 0 else FANOUT))
            branch = found.select("archive", F.col("node").alias("up")).distinct()
            a, b = (x.withColumn("up", up).join(branch, ["archive", "up"], "left_semi").drop("up") for x in (a, b))
        both = a.withColumnRenamed("digest", "x").join(b.withColumnRenamed("digest", "y"), ["archive", "node"], "full")
        found = both.filter(~F.col("x").eqNullSafe(F.col("y"))).checkpoint()
    finding = F.when(F.col("y").isNull(), "missing").when(F.col("x").isNull(), "added").otherwise("changed")
    return found.select("archive", F.col("node").alias("offset"), finding.alias("finding"))
