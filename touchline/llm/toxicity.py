"""Toxic passages as maximum-scoring segments.

A word scores by its log-odds between toxic and clean documents under a Dirichlet
prior; words without significant evidence cost a little. In scripts that put no
spaces between words, every overlapping character n-gram of a run counts as a
word. A linear-time scan finds every maximal segment of positive total, and
extreme-value statistics of clean text tell how surprising the best one is for
a text of that length. What this surprise says about toxicity is learned from the
labelled texts of both kinds.

Texts that are NULL, empty or without a toxic word get the lowest score. Without
labels of both kinds every score is 0. Every row is scored by its own text, so ids may
be NULL or repeated there; for learning, labels of equal ids count once, as toxic if any is.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ship_package

FIT_ROWS = 20_000  # labelled documents that the model is fitted on, at most
PRIOR = 50.0  # documents that the Dirichlet prior weighs
SIGNIFICANT = 3.0  # least z-score of a toxic word
GAP = 0.05  # cost of any other word inside a passage
CLEAR = 2.0  # passage score above which clean texts are counted for calibration
_MARKS = "".join(c for c in map(chr, range(0x300, 0x1F000)) if unicodedata.category(c)[0] == "M")
_WORD = re.compile(rf"[^\W\d_]+(?:[{_MARKS}]+[^\W\d_]*)*")
# Scripts without spaces: Chinese and Japanese; Thai, Lao, Tibetan, Burmese and Khmer.
_PAIRS = "\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\U00020000-\U0003FFFF"
_TRIPLES = "\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF"
_UNSPACED = re.compile(f"[{_PAIRS}{_TRIPLES}]")
_RUN = re.compile(f"([{_PAIRS}]+)|([{_TRIPLES}]+)|[^{_PAIRS}{_TRIPLES}]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; runs of a script without spaces give their overlapping n-grams."""
    words = _WORD.findall((text or "").lower())
    if not text or not _UNSPACED.search(text):
        return words
    out = []
    for word in words:
        for run in _RUN.finditer(word):
            part, size = run[0], 2 if run[1] else 3 if run[2] else len(run[0])
            out += [part[i : i + size] for i in range(max(1, len(part) - size + 1))]
    return out


@dataclass
class Model:
    odds: dict[str, float] = field(default_factory=dict)
    share: float = 0.0
    rate: float = 0.0  # clean passages per word, carried back to score 0
    offset: float = 0.0  # the log-odds of toxicity rise from here
    slope: float = 1.0  # by this much per unit of surprise

    def segments(self, text: str | None) -> tuple[int, list[tuple[float, int, int]]]:
        """Number of words and the maximal segments (score, first word, end)."""
        words = words_of(text)
        stack: list[tuple[float, float, int, int]] = []  # total before, total after, start, end
        total, last = 0.0, 0
        for at, odds in enumerate(map(self.odds.get, words)):
            if odds is None:
                continue
            before = total - GAP * (at - last)
            total, last = before + odds, at + 1
            start = at
            while stack:
                below = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] < before), None)
                if below is None or stack[below][1] >= total:
                    break
                before, start = stack[below][0], stack[below][2]
                del stack[below:]
            stack.append((before, total, start, at + 1))
        return len(words), [(after - before, start, end) for before, after, start, end in stack]

    def surprise(self, n_words: int, best: float) -> float:
        """How rarely the best passage of a clean text of this length scores as high (minus the log of its chance)."""
        clean = -math.expm1(-self.rate * n_words * math.exp(-best)) if best > 0 else 1.0
        return -math.log(max(clean, 1e-300))

    def score(self, n_words: int, best: float) -> float:
        """Chance that a text with this best passage is toxic."""
        return 1 / (1 + math.exp(-self.offset - self.slope * self.surprise(n_words, best))) if self.share else 0.0

    def score_text(self, text: str | None) -> float:
        words, segments = self.segments(text)
        return self.score(words, max((s[0] for s in segments), default=0.0))


def _logistic(surprise: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the chance of toxicity, by Newton's method with a small penalty on the slope."""
    x = np.column_stack([np.ones(len(surprise)), surprise])
    weights, penalty = np.zeros(2), np.diag([1e-6, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ weights)
        weights = weights + step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def _word_odds(counts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Log-odds of the significant words of `counts` (word, toxic, clean); only these reach the driver."""
    prior = F.lit(PRIOR / (toxic + clean)) * (F.col("toxic") + F.col("clean"))
    a, b = F.col("toxic") + prior, F.col("clean") + prior * (clean / toxic)
    value = F.log(a / (toxic + PRIOR)) - F.log(b / (clean + PRIOR * clean / toxic))
    found = counts.select("word", value.alias("odds"), (value / F.sqrt(1 / a + 1 / b)).alias("z"))
    return {r[0]: r[1] for r in found.filter((F.col("odds") > 0) & (F.col("z") >= SIGNIFICANT)).collect()}


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Learn from `labels` (doc_id, toxic 0 or 1): at most `fit_rows` of them, chosen by hash."""
    ship_package(docs.sparkSession)
    chosen = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[int(toxic)].update(set(words_of(text)))
        yield pd.DataFrame([(s, found[1][s], found[0][s]) for s in found[0] | found[1]], columns=["word", "toxic", "clean"])

    sizes = {int(r[0]): r[1] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Model()
    counts = rows.mapInPandas(count, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    model = Model(_word_odds(counts, toxic, clean), toxic / (toxic + clean))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.segments(text) for text in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "words": [n for n, _ in found], "high": [sum(s[0] >= CLEAR for s in segments) for _, segments in found],
                "best": [max((s[0] for s in segments), default=0.0) for _, segments in found]})

    # One short row per labelled document, of which there are `fit_rows` at most.
    texts = rows.mapInPandas(measure, "toxic long, words long, high long, best double").orderBy("words", "best", "toxic").toPandas()
    plain = texts[texts["toxic"] == 0]
    model.rate = math.exp(CLEAR) * (int(plain["high"].sum()) + 1) / max(1, int(plain["words"].sum()))
    surprise = np.array([model.surprise(n, best) for n, best in zip(texts["words"], texts["best"])])
    model.offset, model.slope = _logistic(surprise, texts["toxic"].to_numpy(float))
    return model


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score and the toxic passages (word positions) of every document."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words, segments = model.segments(text)
                passages = [{"start": a, "end": b, "score": s} for s, a, b in segments if model.score(words, s) >= 0.5]
                rows.append((doc, model.score(words, max((s[0] for s in segments), default=0.0)), passages))
            yield pd.DataFrame(rows, columns=["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, score double, passages array<struct<start:long,end:long,score:double>>")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` without those whose text scores as toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    score = F.pandas_udf(lambda texts: texts.map(shared.value.score_text).astype(float), "double")
    return docs.filter(score("text") < threshold)
