"""Frequent phrases whose words belong together, counted in quotient filters.

Words get 42-bit ids from a hash; the few words whose hashes meet get ids of their own,
so that ids are exact. Up to three ids make a 126-bit number, which an invertible
permutation spreads evenly. Its first 16 bits are the quotient, the other 112 the
remainder. A filter is sorted: it stores how many remainders each quotient has, the
remainders in full, and a counter for each, so that it loses nothing. Tasks make one
filter per language, part of the text and range of quotients; the filters of a range are
merged, and the frequent numbers are turned back into their words.

Texts are cut into pieces at punctuation and line ends; phrases don't cross pieces. NULL
and empty texts have no words, a NULL language is `und`, and rows with equal ids each count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.lookup import lookup
from touchline.session import scratch_dir, ship_package

ID_BITS = 41  # of a hashed id; one more bit marks the ids of words whose hashes meet
CHUNK = 2_000_000  # characters counted together
RANGE = 1 << 18  # occurrences in a range of quotients, on average
SLOTS = 1 << 16
GROUPS = 256  # groups in which the phrases of a language are ranked first
_TOKEN = re.compile(r"[.,;:!?\n-\r]+|[^ \t.,;:!?\n-\r]+")
_BREAKS = frozenset(".,;:!?\n\v\f\r")
_U = np.uint64


class WordIds(dict):
    """Word to id, 0 for a break; forgets its words when it holds many."""

    def __init__(self, own: dict[str, int], bits: int = ID_BITS):
        super().__init__()
        self.own, self.bits = own, bits

    def __missing__(self, token: str) -> int:
        if len(self) >= 200_000:
            self.clear()
        if token[0] in _BREAKS:
            found = 0
        else:
            found = self.own.get(token) or xxhash.xxh3_64_intdigest(token.encode("utf-8", "surrogatepass")) % ((1 << self.bits) - 1) + 1
        if len(token) <= 64:
            self[token] = found
        return found


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Per language the tokens of many texts together, with a break after each text."""
    def tokens(texts: list[str]) -> list[str]:
        # Encoded text lower-cases A-Z only.
        joined = "\n".join(texts).encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        return _TOKEN.findall(joined)

    waiting: dict[str, list[str]] = {}
    sizes: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            lang, text = lang.as_py(), text.as_py()
            waiting.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= CHUNK:
                yield lang, tokens(waiting.pop(lang))
                del sizes[lang]
    for lang, texts in waiting.items():
        yield lang, tokens(texts)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed bits of each number."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def permute(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A one-to-one map of 128-bit numbers: each half in turn is changed by the other."""
    low = low ^ _mixed(high)
    high = high ^ _mixed(low)
    return high, low ^ _mixed(high)


def restore(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `permute`."""
    low = low ^ _mixed(high)
    high = high ^ _mixed(low)
    return high, low ^ _mixed(high)


def pack(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three 42-bit ids as one number in two halves."""
    return (first << _U(21)) | (second >> _U(21)), ((second & _U((1 << 21) - 1)) << _U(42)) | third


def unpack(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three ids of `pack`."""
    return high >> _U(21), ((high & _U((1 << 21) - 1)) << _U(21)) | (low >> _U(42)), low & _U((1 << 42) - 1)


def _summed(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct numbers and their total counts."""
    order = np.lexsort((low, high))
    high, low, counts = high[order], low[order], counts[order]
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    at = np.flatnonzero(new)
    return high[at], low[at], np.add.reduceat(counts, at) if len(at) else counts


def encode(high: np.ndarray, low: np.ndarray, counts: np.ndarray, start: int, slots: int) -> bytes:
    """The filter of sorted numbers whose quotients are start .. start + slots."""
    runs = np.bincount((high >> _U(48)).astype(np.int64) - start, minlength=slots).astype(np.uint32)
    remainders = np.hstack([high.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:], low.astype(">u8").view(np.uint8).reshape(-1, 8)])
    return runs.tobytes() + counts.astype(np.uint64).tobytes() + remainders.tobytes()


def decode(data: bytes, start: int, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers and counts of a filter."""
    runs = np.frombuffer(data, np.uint32, slots)
    size = int(runs.sum())
    counts = np.frombuffer(data, np.uint64, size, 4 * slots)
    remainders = np.frombuffer(data, np.uint8, 14 * size, 4 * slots + 8 * size).reshape(size, 14)
    high = np.zeros((size, 8), np.uint8)
    high[:, 2:] = remainders[:, :6]
    quotients = np.repeat(np.arange(start, start + slots, dtype=np.uint64), runs)
    return high.view(">u8").ravel().astype(np.uint64) | (quotients << _U(48)), remainders[:, 6:].copy().view(">u8").ravel().astype(np.uint64), counts


def _word_counts(texts: DataFrame, bits: int) -> DataFrame:
    """lang, word, id and n of every distinct word per language, before clashes are settled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds({}, bits)
        for lang, tokens in _chunks(batches):
            found = [(word, n) for word, n in Counter(tokens).items() if word[0] not in _BREAKS]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(found), pa.string()), "word": pa.array([w for w, _ in found], pa.string()),
                "id": pa.array([ids[w] for w, _ in found], pa.int64()), "n": pa.array([n for _, n in found], pa.int64())})

    return texts.mapInArrow(count, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def phrase_counts(texts: DataFrame, own: dict[str, int], ranges: int, least: int, bits: int = ID_BITS) -> DataFrame:
    """lang, the ids w1, w2, w3 (0 if there is none) and f of every phrase of 2 or 3 words with f >= least."""
    slots = SLOTS // ranges
    shared = texts.sparkSession.sparkContext.broadcast(own)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(shared.value, bits)
        for lang, tokens in _chunks(batches):
            words = np.fromiter(map(ids.__getitem__, tokens), np.uint64, len(tokens))
            del tokens
            words = np.concatenate([words, np.zeros(2, np.uint64)])
            first, second, third = words[:-2], words[1:-1], words[2:]
            two = (first > 0) & (second > 0)
            three = two & (third > 0)
            keys = permute(*pack(*(np.concatenate(x) for x in (
                (first[two], first[three]), (second[two], second[three]), (np.zeros(int(two.sum()), np.uint64), third[three])))))
            high, low, counts = _summed(*keys, np.ones(len(keys[0]), np.uint64))
            cuts = np.searchsorted(high >> _U(48), np.arange(ranges + 1, dtype=np.uint64) * _U(slots))
            full = np.flatnonzero(cuts[1:] > cuts[:-1])
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(full), pa.string()), "part": pa.array(full, pa.int32()), "filter": pa.array([
                    encode(high[a:b], low[a:b], counts[a:b], int(p) * slots, slots) for p, a, b in zip(full, cuts[full], cuts[full + 1])], pa.binary())})

    def merge(key: tuple, filters: pa.Table) -> pa.Table:
        start = key[1].as_py() * slots
        high, low, counts = _summed(*map(np.concatenate, zip(*(decode(f.as_py(), start, slots) for f in filters.column("filter")))))
        often = counts >= least
        ids = unpack(*restore(high[often], low[often]))
        return pa.table({"lang": pa.array([key[0].as_py()] * int(often.sum()), pa.string())} | {
            name: pa.array(values.astype(np.int64)) for name, values in zip(("w1", "w2", "w3", "f"), (*ids, counts[often]))})

    return texts.mapInArrow(count, "lang string, part int, filter binary").groupBy("lang", "part").applyInArrow(
        merge, "lang string, w1 long, w2 long, w3 long, f long")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (l r)) in exact decimals."""
    exact = lambda c: c.cast("decimal(18,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact(a) * exact(a)).cast("decimal(31,0)"), (exact(left) * exact(right)).cast("decimal(36,0)"))


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000, id_bits: int = ID_BITS) -> DataFrame:
    """The `top` phrases of 2 or 3 words per language: lang, rank, phrase, a, l, r, n and score.

    a counts the phrase, l and r the parts of its weakest cut, n all words of the language.
    Phrases below `least` occurrences are left out, and so are pairs with at least `covered`
    per cent of their occurrences inside one frequent phrase of three words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "phrases")
    texts = docs.filter("text is not null and text != ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    _word_counts(texts, id_bits).write.parquet(f"{folder}/hashed")
    hashed = spark.read.parquet(f"{folder}/hashed")
    # About V * V / 2**42 of V distinct words share their hash with another: few at any size.
    clash = hashed.groupBy("id").agg(F.min("word").alias("a"), F.max("word").alias("b")).filter("a != b").select("id")
    clashing = sorted(r[0] for r in hashed.join(clash, "id").select("word").distinct().collect())
    own = {word: (1 << ID_BITS) + i for i, word in enumerate(clashing)}
    words = hashed
    if own:
        settled = F.broadcast(spark.createDataFrame(list(own.items()), "word string, own long"))
        words = hashed.join(settled, "word", "left").withColumn("id", F.coalesce("own", "id")).drop("own")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    ranges = min(SLOTS, 1 << max(0, (2 * total // RANGE).bit_length()))
    phrase_counts(texts, own, ranges, least, id_bits).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    single = words.filter(F.col("n") >= least)
    one = lambda id_, n: single.select("lang", F.col("id").alias(id_), F.col("n").alias(n), F.col("n").alias("times"))
    pairs = lookup(counts.filter("w3 = 0").drop("w3"), one("w1", "f1"), ["lang", "w1"], "times", total)
    lookup(pairs, one("w2", "f2"), ["lang", "w2"], "times", total).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    triples = lookup(counts.filter("w3 > 0"), pairs.select("lang", "w1", "w2", "f1", F.col("f").alias("f12"), F.col("f").alias("times")),
                     ["lang", "w1", "w2"], "times", total)
    triples = lookup(triples, pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f2").alias("f3"), F.col("f").alias("f23"), F.col("f").alias("times")),
                     ["lang", "w2", "w3"], "times", total)
    longer = triples.select("lang", F.inline(F.array(
        F.struct(F.col("w1"), F.col("w2")), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))), F.col("f").alias("inside")).groupBy(
        "lang", "w1", "w2").agg(F.max("inside").alias("inside"))
    alone = pairs.join(longer, ["lang", "w1", "w2"], "left").filter(F.col("inside").isNull() | (100 * F.col("inside") < covered * F.col("f")))
    scored = alone.select("lang", "w1", "w2", F.lit(0).cast("long").alias("w3"), F.col("f").alias("a"), F.col("f1").alias("l"), F.col("f2").alias("r"),
                          _score(F.col("f"), F.col("f1"), F.col("f2")).alias("score"))
    cuts = triples.select("*", _score(F.col("f"), F.col("f1"), F.col("f23")).alias("s1"), _score(F.col("f"), F.col("f12"), F.col("f3")).alias("s2"))
    late = F.col("s2") < F.col("s1")
    scored = scored.unionByName(cuts.select(
        "lang", "w1", "w2", "w3", F.col("f").alias("a"), F.when(late, F.col("f12")).otherwise(F.col("f1")).alias("l"),
        F.when(late, F.col("f3")).otherwise(F.col("f23")).alias("r"), F.least("s1", "s2").alias("score")))
    # A phrase among the first of its language is among the first of any group of phrases, too.
    group = F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(GROUPS))
    best = Window.partitionBy("lang", group).orderBy(F.desc("score"), F.desc("a"))
    named = scored.withColumn("place", F.rank().over(best)).filter(F.col("place") <= top)
    for at in ("1", "2", "3"):
        names = single.select("lang", F.col("id").alias(f"w{at}"), F.col("word").alias(f"t{at}"))
        named = named.join(names, ["lang", f"w{at}"], "left")
    phrase = F.concat_ws(" ", "t1", "t2", "t3")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return named.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).join(
        F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
