"""Mixing text sources to target weights in blocks of equally many words.

Targets share out the total number of words by weight; no source gives more than
`repeats` times its own words, and what it can't give goes to the others by weight.
Sainte-Laguë apportionment (each next block to the highest quotient target / (2 q + 1)
of its q blocks so far) turns the targets into whole blocks per source, and these into
blocks per shard of a source. In a shard the documents lie in seeded order on a circle;
its blocks are taken one after another from a seeded start, round and round, so that no
document is taken more than `repeats` times and at most two per shard are taken in part.

There are about as many shards as words in a shard, at any size of the input. NULL and
empty texts have no words; NULL is a source of its own. Rows with equal ids each count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import scratch_dir, ship_package

_WORD = r"[^\x20\x09-\x0D]+"
PARTS = 100  # blocks in the smallest target and in a shard, at least


def targets(sizes: dict, weights: dict, repeats: int = 3) -> dict:
    """Words wanted from each source: shares of all words by weight, up to `repeats` times its size."""
    wanted, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > repeats * sizes[s]}
        if not full:
            return wanted | {s: share * weights[s] for s in open_}
        wanted |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(wanted[s] for s in full)
        open_ -= full
    return wanted


def apportion(shares: np.ndarray, blocks: int, most: np.ndarray) -> np.ndarray:
    """Blocks by highest quotients shares / (2 q + 1), none above `most`; ties go to the first."""
    shares, most = np.asarray(shares, float), np.where(np.asarray(shares) > 0, most, 0).astype(np.int64)
    blocks = min(int(blocks), int(most.sum()))
    if not blocks:
        return np.zeros(len(shares), np.int64)
    # Quotients above a limit give their blocks; halving finds the limit that gives just too few.
    above = lambda limit: np.minimum(np.floor((shares / limit + 1) / 2), most).astype(np.int64)
    low, high = shares[shares > 0].min() / (2 * most.max() + 2), 2 * shares.max()
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if above(middle).sum() > blocks else (low, middle)
    given = above(high)
    while (left := blocks - int(given.sum())) > 0:
        quotients = np.where(given < most, shares / (2 * given + 1), -1)
        given[np.argsort(-quotients, kind="stable")[: min(left, int((given < most).sum()))]] += 1
    return given


def _overlap(low: Column, high: Column, start: Column, end: Column) -> Column:
    """The part of the words start..end that lies in low..high, counted from `start`."""
    a, b = F.greatest(low, start), F.least(high, end)
    return F.when(b > a, F.struct((a - start).alias("start"), (b - start).alias("end")))


def mix(docs: DataFrame, weigh: Callable[[list], dict], repeats: int = 3, seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target, copies, spans and taken of every row of `docs`.

    `weigh` gives the weight of each source from their list, which the driver holds.
    A document is taken `copies` times as a whole, and once more the words in each of `spans`.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    docs.select("doc_id", "source", size.alias("size")).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    sizes = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("size")).orderBy("source").collect()}
    wanted = targets(sizes, weigh(list(sizes)), repeats)
    total = sum(sizes.values())
    shard_words = math.isqrt(total) + 1
    block = max(1, int(min([shard_words, *filter(None, wanted.values())]) / PARTS))
    names = list(sizes)
    given = apportion([wanted[s] for s in names], round(total / block), [-(-repeats * sizes[s] // block) for s in names])
    blocks = dict(enumerate(map(int, given)))
    known = spark.createDataFrame(
        [(i, s, sizes[s], wanted[s], sizes[s] // shard_words + 1) for i, s in enumerate(names)],
        "number int, source string, source_size long, target double, shards long")
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = rows.join(F.broadcast(known), rows["source"].eqNullSafe(known["source"])).select(
        "doc_id", "size", "source_size", "target", "number", F.pmod(place, "shards").alias("shard"), place.alias("place"))

    def share_out(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        words = shards["words"].to_numpy()
        return shards.assign(blocks=apportion(words, blocks[int(shards["number"].iloc[0])], -(-repeats * words // block)))

    quotas = placed.groupBy("number", "shard").agg(F.sum("size").alias("words")).groupBy("number").applyInPandas(
        share_out, "number int, shard long, words long, blocks long")
    order = Window.partitionBy("number", "shard").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    laid = placed.withColumn("end", F.sum("size").over(order)).join(quotas, ["number", "shard"])
    length = F.least(F.col("blocks") * block, F.col("words") * repeats)
    start = F.pmod(F.xxhash64(F.lit(seed), "number", "shard"), F.ceil((F.col("words") + 1) / block)) * block % F.greatest("words", F.lit(1))
    laid = laid.select("*", (F.col("end") - F.col("size")).alias("begin"), length.alias("length"), start.alias("first"))
    rest = F.when(F.col("words") > 0, F.col("length") % F.col("words")).otherwise(0)
    laid = laid.withColumns({"copies": F.when(F.col("words") > 0, F.expr("length div words")).otherwise(0), "last": F.col("first") + rest})
    spans = F.array_compact(F.array(
        _overlap(F.col("first"), F.col("last"), F.col("begin"), F.col("end")),
        _overlap(F.lit(0), F.col("last") - F.col("words"), F.col("begin"), F.col("end"))))
    taken = F.col("copies") * F.col("size") + F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return laid.withColumn("spans", spans).select("doc_id", "size", "source_size", "target", "copies", "spans", taken.alias("taken"))


def mixed_texts(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """The texts that a mixture takes, a row for each time; `doc_id` must be unique."""
    @F.pandas_udf("string")
    def cut(text: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
        found = ([m.span() for m in re.finditer(_WORD, t)] for t in text)
        return pd.Series([t[w[a][0] : w[b - 1][1]] for t, w, a, b in zip(text, found, start, end)], dtype=object)

    parts = mixture.select("doc_id", F.explode(F.concat(
        F.array_repeat(F.struct(F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("end")), F.col("copies").cast("int")), "spans")).alias("part"))
    rows = docs.join(parts, "doc_id").filter("text is not null")
    whole, pieces = rows.filter("part.start is null"), rows.filter("part.start is not null")
    return whole.drop("part").unionByName(pieces.withColumn("text", cut("text", "part.start", "part.end")).drop("part"))
