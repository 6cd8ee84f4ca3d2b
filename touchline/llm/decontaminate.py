"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of the test items form one automaton per block of items.
Each document's words stream through it; the automaton's state gives the
longest match that ends at every word. A match of a whole window (13 words, or
a shorter item in full) marks its words as hit.

NULL and wordless texts have no hits. Repeated items count separately, items
without words never match, and every input row counts for itself, also when its
doc_id is NULL or repeated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import scratch_dir, ship_package

WINDOW = 13
ONE_IN = 20  # a document is contaminated when at least one word in so many is hit
BLOCK_WORDS = 200_000  # words of test items in one automaton, which bounds what tasks receive
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_HITS = "n_words long, spans array<struct<start:long,end:long>>, items array<string>, cut string"


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class SuffixAutomaton:
    """All word sequences inside any of the items, with the items that hold them."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[str]] = [set()]
        self.whole: dict[int, list[tuple[int, str]]] = {}
        self.shortest = min((min(len(w), window) for _, w in items if w), default=window)
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, self.ids.setdefault(word, len(self.ids)))
                self.ends[last].add(item)
            if 0 < len(words) < window:
                self.whole.setdefault(last, []).append((len(words), item))
        self.below: list[list[int]] = [[] for _ in self.next]
        for state, up in enumerate(self.link):
            if up >= 0:
                self.below[up].append(state)
        self.known: dict[int, frozenset[str]] = {}

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append(dict(self.next[like]) if like is not None else {})
        self.link.append(self.link[like] if like is not None else 0)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, source: int, word: int, target: int) -> int:
        """The state for exactly `source` + word, taken out of a longer one if needed."""
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._state(self.length[source] + 1, like=target)
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, at = self._state(self.length[last] + 1), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        self.link[new] = 0 if at < 0 else self._split(at, word, self.next[at][word])
        return new

    def items_at(self, state: int) -> frozenset[str]:
        """Items that hold the state's words anywhere."""
        if state not in self.known:
            found, todo = set(), [state]
            while todo:
                at = todo.pop()
                found |= self.ends[at]
                todo += self.below[at]
            self.known[state] = frozenset(found)
        return self.known[state]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words, end exclusive, and the items that occur."""
        ids = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (ids >= 0).view(np.int8), [0]))))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - begin < self.shortest:
                continue
            state = matched = 0
            for at, word in enumerate(ids[begin:end].tolist(), begin + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state].get(word, 0)
                matched = matched + 1 if state else 0
                hit, up = 0, state
                while matched >= self.shortest and up > 0:
                    for size, item in self.whole.get(up, ()):
                        if size <= matched:
                            hit = max(hit, size)
                            items.add(item)
                    if matched >= self.window > self.length[self.link[up]] and self.length[up] >= self.window:
                        hit = self.window
                        items |= self.items_at(up)
                    up = self.link[up]
                if hit:
                    start = at - hit
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        return spans, items


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items in turn, in blocks of bounded size; the driver holds one block at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(row[1])
        if words and row[0] is not None:
            if size and size + len(words) > block_words:
                yield block
                block, size = [], 0
            block.append((row[0], words))
            size += len(words)
    yield block


def _with_overlaps(docs: DataFrame, benchmark: DataFrame, window: int, block_words: int, one_in: int | None = None) -> DataFrame:
    """Every input row as the struct `doc`, with its n_words, spans and items and, with
    `one_in`, as `cut` the text without its spans where it has some and is not contaminated.

    For more than one block of items the rows are numbered and stored first, so
    that the findings of all blocks come together per row, whatever its doc_id.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def cut(text: str | None, n_words: int, spans: list) -> str | None:
        hit = sum(s["end"] - s["start"] for s in spans)
        return without_spans(text, [(s["start"], s["end"]) for s in spans]) if one_in and 0 < one_in * hit < n_words else None

    def scanner(block: list[tuple[str, list[bytes]]], last: bool) -> Callable[[Column], Column]:
        shared = spark.sparkContext.broadcast(SuffixAutomaton(block, window))

        def scan(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for text in texts:
                words = words_of(text)
                spans, items = shared.value.scan(words)
                found = [{"start": a, "end": b} for a, b in spans]
                rows.append((len(words), found, sorted(items), cut(text, len(words), found) if last else None))
            return pd.DataFrame(rows, columns=["n_words", "spans", "items", "cut"])

        return F.pandas_udf(scan, _HITS).asNondeterministic()  # else a filter on the result scans again

    rows = docs.select(F.struct("*").alias("doc"))
    blocks = _blocks(benchmark, block_words)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return rows.withColumn("hits", scanner(first, last=True)(F.col("doc.text"))).select("doc", "hits.*")
    stored = f"{scratch_dir(spark, 'overlaps')}/rows"
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    found = None
    for block in chain([first, second], blocks):
        part = rows.select("row", scanner(block, last=False)(F.col("doc.text")).alias("hits")).select("row", "hits.*")
        found = part if found is None else found.unionByName(part)
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"),
        lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))),
        )).otherwise(F.concat(done, F.array(x))),
    )
    found = found.groupBy("row").agg(
        F.max("n_words").alias("n_words"), merged.alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    apart = F.pandas_udf(lambda texts, sizes, spans: pd.Series(list(map(cut, texts, sizes, spans)), dtype=object), "string")
    hit = F.when(F.size("spans") > 0, F.col("doc.text"))  # other texts need not be sent to Python
    return rows.join(found, "row").drop("row").withColumn("cut", apart(hit, "n_words", "spans") if one_in else F.lit(None).cast("string"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: n_words, spans of hit words and the items that occur."""
    return _with_overlaps(docs.select("doc_id", "text"), benchmark, window, block_words).select("doc.doc_id", "n_words", "spans", "items")


def _n_hit() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _contaminated(one_in: int) -> Column:
    return (_n_hit() > 0) & (F.lit(one_in) * _n_hit() >= F.col("n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Hit counts per document; contaminated when at least one word in `one_in` is hit."""
    return find_overlaps(docs, benchmark).select(
        "doc_id", "n_words", _n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), "spans", _contaminated(one_in).alias("contaminated"))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of `spans` and what stands between them."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(raw.lower())]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, one_in: int = ONE_IN, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents without the contaminated ones; from the others the hit
    passages are cut, and n_chars is brought up to date."""
    kept = _with_overlaps(docs, benchmark, WINDOW, block_words, one_in).filter(~_contaminated(one_in))
    kept = kept.select("doc", F.coalesce("cut", "doc.text").alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
