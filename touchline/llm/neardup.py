"""Near-duplicate documents by fast similarity sketching.

A document is its set of distinct 5-word shingles (all words as one shingle if
it has fewer). Sketching places every shingle into hashed bins, round after
round, until each bin holds its first arrival; later rounds aim at one bin each,
so every coordinate fills. Bands of coordinates give candidates, which are then
confirmed on the full sets.

Equal sets are one class before candidates are sought. In a bucket of candidates
everyone is compared with one pivot, the member that shares most buckets with others, so
large groups of copies never pair up in full. Where this leaves a bucket in several
components, its members are joined on the rarest shingles in which they differ from the
pivot, which finds every link that is left. Each set also has a bitmap of its hashes: two
bitmaps never differ in more bits than their sets do in shingles, which rules out most
pivots just below the threshold before full sets are fetched.

Documents without words link with nothing. Every input row gives one output row;
columns other than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import scratch_dir, ship_package

SHINGLE = 5
BINS = 128
BAND = 4  # coordinates a band; a pair at the threshold shares none of 32 bands once in 200,000 times
PER_CENT = 75
BITMAP = 16  # 64-bit words; tells sets of up to some 600 shingles apart, larger ones rarely
SLOTS = 1 << 16  # counters that tell frequent shingles from rare ones
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_TURNS = _mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * _ODD)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of the whole text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = _mix(out * _ODD + hashed[k : len(words) - size + 1 + k])
    return np.unique(out)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row for each set, one value for each bin: the first arrival over the rounds.

    All sets go through a round together; those whose bins are full drop out.
    """
    owner = np.repeat(np.arange(len(sets)), [len(items) for items in sets])
    items = np.concatenate([np.zeros(0, np.uint64), *sets])
    out = np.full(len(sets) * BINS, ~np.uint64(0))
    empty = np.ones(len(sets) * BINS, bool)
    for turn in range(2 * BINS):
        if not len(items):
            break
        placed = _mix(items ^ _TURNS[turn])
        at = owner * BINS + ((placed >> np.uint64(57)).astype(np.int64) if turn < BINS else turn - BINS)
        new = empty[at]
        np.minimum.at(out, at[new], placed[new])
        empty[at] = False
        short = empty.reshape(-1, BINS).any(axis=1)[owner]
        items, owner = items[short], owner[short]
    return out.reshape(-1, BINS)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    rows = sketch(sets).reshape(len(sets), -1, BAND)
    key = np.arange(rows.shape[1], dtype=np.uint64)
    for k in range(BAND):
        key = _mix(key * _ODD + rows[:, :, k])
    return key.view(np.int64)


def _bitmap(items: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * BITMAP, np.uint8)
    bits[items % np.uint64(64 * BITMAP)] = 1
    return np.packbits(bits).view(np.int64)


def _may_link() -> Column:
    """False only if the sizes or bitmaps of a member and a pivot exclude a link."""
    sizes = F.least("n", "size") * 100 >= F.greatest("n", "size") * PER_CENT
    apart = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("marks")[i])) for i in range(BITMAP)), F.lit(0))
    return sizes & (apart * (100 + PER_CENT) <= (F.col("n") + F.col("size")) * (100 - PER_CENT))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            sets = [shingles(text) for text in part["text"]]
            yield pd.DataFrame({
                "doc_id": part["doc_id"].array, "n_shingles": [len(items) for items in sets],
                "same": [xxhash.xxh3_128_digest(items.tobytes()) for items in sets],
                "bands": list(_bands(sets)), "bits": [_bitmap(items) for items in sets],
            })


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            yield pd.DataFrame({"id": part["doc_id"], "items": [shingles(t).view(np.int64) for t in part["text"]]})


def _kept(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Written to shared storage and read back, which cuts the lineage."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def components(links: DataFrame, folder: str, name: str) -> DataFrame:
    """(id, component) of every id in `links` (a, b): alternating stars around
    each id's smallest neighbour until nothing changes."""
    edges, before, turn = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.unionByName(least.filter("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _kept(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), folder, f"{name}-{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before, turn = state, turn + 1


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets link."""
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b")
        .filter(common * 100 >= (F.size("x") + F.size("y") - common) * PER_CENT)
        .select("a", "b")
    )


def _rarest_first(sets: DataFrame, counted: DataFrame) -> DataFrame:
    """`sets` with the items of each in one order for all: by how often their slot occurs in `counted`."""
    often = np.zeros(SLOTS, np.int64)
    for row in counted.select(F.explode("items").alias("item")).groupBy(F.pmod("item", F.lit(SLOTS)).alias("slot")).count().collect():
        often[row["slot"]] = row["count"]

    def ordered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["items"] = [items[np.lexsort((items, often[items % SLOTS]))] for items in batch["items"]]
            yield batch

    return sets.mapInPandas(ordered, sets.schema)


def _partners(met: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that may link, of members (id, n, component) that met one pivot (pivot, size).

    With x' for the items in which x differs from the pivot, x and y differ in
    |x'| + |y'| - 2 |x' & y'| items. So they link only if x' and y' share a known number of
    items, unless both link with the pivot. Then the rarest items of x' and y', all but that
    number and one more, have an item in common, and only these are joined.
    """
    apart, alike = 100 + PER_CENT, 100 - PER_CENT  # linked: apart * difference <= alike * sum of sizes
    excess, reach = apart * F.col("d") - alike * F.col("n"), alike * F.col("size")
    largest = F.ceil(F.col("n") * 100 / PER_CENT)
    partner = F.when(F.col("excess") <= reach, reach + 1).otherwise(F.greatest(-reach, F.col("excess") - 2 * alike * largest))
    shared = F.ceil((F.col("excess") + partner) / (2 * apart))
    items = (
        met.join(sets.select("id", F.col("items").alias("x")), "id")
        .join(sets.select(F.col("id").alias("pivot"), F.col("items").alias("y")), "pivot")
        .withColumn("differ", F.concat(F.array_except("x", "y"), F.array_except("y", "x")))
        .withColumn("d", F.size("differ")).withColumn("excess", excess)
        .withColumn("keep", (F.col("d") - shared + 1).cast("int")).filter("keep > 0")
        .select("pivot", "id", "n", "component", "d", "excess", F.posexplode(F.slice("differ", F.lit(1), F.col("keep"))).alias("at", "item"))
        .select(F.xxhash64("pivot", "item").alias("item"), "id", "n", "component", "excess", (F.col("d") - F.col("at")).alias("left"))
    )
    x, y = items.alias("x"), items.alias("y")
    may = (
        (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
        & (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * PER_CENT)
        & (F.least("x.left", "y.left") * 2 * apart >= F.col("x.excess") + F.col("y.excess"))
    )
    return x.join(y, (F.col("x.item") == F.col("y.item")) & may).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "neardup")
    docs = docs.select("doc_id", "text")
    sketched = _kept(docs.mapInPandas(_sketches, "doc_id long, n_shingles long, same binary, bands array<long>, bits array<long>"), folder, "sketches")
    classes = _kept(sketched.filter("n_shingles > 0").groupBy("same").agg(
        F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "bits"))), folder, "classes")
    keys = classes.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("others")).filter("others > 1")
    met = keys.join(shared, "key").groupBy("id").agg(F.collect_list("key").alias("keys"), F.sum("others").alias("others"))
    members = met.join(classes.select("id", F.col("n_shingles").alias("n"), "bits"), "id")
    members = _kept(members.select("id", "n", "bits", "others", F.explode("keys").alias("key")), folder, "members")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = _kept(docs.join(wanted, "doc_id", "left_semi").mapInPandas(_sets, "id long, items array<long>").dropDuplicates(["id"]), folder, "sets")

    chosen = members.groupBy("key").agg(F.max(F.struct("others", "id", "n", "bits")).alias("p")).select(
        "key", F.col("p.id").alias("pivot"), F.col("p.n").alias("size"), F.col("p.bits").alias("marks"))
    met = members.join(chosen, "key").filter("id != pivot").select("key", "id", "n", "pivot", "size", _may_link().alias("may"))
    met = _kept(met, folder, "met")
    links = _kept(_confirmed(met.filter("may").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), sets), folder, "links")
    grouped = components(links, folder, "stars")
    met = met.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = met.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    met = _kept(met.join(apart, "key", "left_semi").select("id", "n", "component", "pivot", "size").distinct(), folder, "apart")
    if not met.isEmpty():
        either = met.select("id").union(met.select("pivot")).distinct()
        pairs = _kept(_partners(met, _rarest_first(sets.join(either, "id", "left_semi"), sets)), folder, "pairs")
        more = _kept(_confirmed(pairs, sets), folder, "more")
        if not more.isEmpty():
            grouped = components(links.unionByName(more), folder, "all-stars")

    label = classes.select("same", "id")
    label = label.join(grouped, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    out = sketched.drop("bands", "bits").join(label, "same", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, and all that have none.

    The rows are stored with a number of their own, so that NULL and repeated ids do no harm.
    """
    number = "_row"
    while number in docs.columns:
        number += "_"
    rows = _kept(docs.withColumn(number, F.monotonically_increasing_id()), scratch_dir(docs.sparkSession, "numbered"), "rows")
    dropped = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text")).filter("not kept").select(F.col("doc_id").alias(number))
    return rows.join(dropped, number, "left_anti").drop(number)
