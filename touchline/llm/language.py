"""Language identification with string kernels.

Two texts are alike by the character 1- to 3-grams that occur in both (presence,
not counts), normalised by how many each has. Nyström landmarks approximate this
kernel, and one-versus-rest kernel ridge regression learns a score per language.
As the kernel is a dot product over n-grams, landmarks and regression fold into
one weight row per n-gram, so that scoring is a product with the presence rows.
Long texts are read in blocks of equal size, whose presence rows are averaged:
so are their scores, and no text fills all cells.

Texts that are NULL or have no letter get `und` and score 0, as do all texts
when there is nothing to learn from. Ties go to the language first in sort order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ship_package

CELLS = 1 << 14  # hashed n-grams
BLOCK = 2_000  # characters in a block, at most
FIT_ROWS = 4_000  # documents that the model is fitted on, at most
LANDMARKS = 300
RIDGE = 1e-3


def presence(codes: np.ndarray) -> np.ndarray:
    """Cells of the distinct 1- to 3-grams of all characters."""
    seen = np.zeros(CELLS, bool)
    grams = np.zeros(len(codes), np.uint32)
    for n in (1, 2, 3):
        if len(codes) < n:
            break
        grams = (grams[: len(codes) - n + 1] + codes[n - 1 :] + np.uint32(n)) * np.uint32(2654435761)
        seen[(grams >> np.uint32(15)) % np.uint32(CELLS)] = True
    return np.flatnonzero(seen)


def _rows(texts: list[str]) -> np.ndarray:
    """Per text the mean of its blocks' presence rows, each of unit length."""
    out = np.zeros((len(texts), CELLS), np.float32)
    for row, text in zip(out, texts):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        blocks = -(-len(codes) // BLOCK)
        for k in range(blocks):  # two characters more, for the n-grams across the border
            cells = presence(codes[k * len(codes) // blocks : (k + 1) * len(codes) // blocks + 2])
            row[cells] += 1 / (blocks * np.sqrt(len(cells)))
    return out


def fit(texts: list[str], langs: list[str], landmarks: int = LANDMARKS) -> tuple[list[str], np.ndarray]:
    """The languages in sort order and their weights per n-gram cell."""
    names = sorted(set(langs))
    if not names:
        return [], np.zeros((CELLS, 0), np.float32)
    rows = _rows(texts)
    marks = rows[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = (rows @ marks.T) @ root
    wanted = np.array([[1.0 if lang == name else -1.0 for name in names] for lang in langs])
    weights = np.linalg.solve(mapped.T @ mapped + RIDGE * len(rows) * np.eye(mapped.shape[1]), mapped.T @ wanted)
    return names, (marks.T @ (root @ weights)).astype(np.float32)


def _sample(labelled: DataFrame, fit_rows: int) -> list[tuple[str, str]]:
    """Distinct (text, lang) with letters: all, or of each language as many as fit, by hash."""
    usable = labelled.filter("lang is not null and text rlike '\\\\p{L}'").select("text", "lang", F.xxhash64("text").alias("h"))
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("h", 0.02)).collect()
    share, left = fit_rows, fit_rows  # what small languages leave unused goes to the larger ones
    for done, size in enumerate(sorted(r[1] for r in sizes)):
        share = max(1, left // (len(sizes) - done))
        if size > share:
            break
        share, left = fit_rows, left - size
    # Hashes up to a limit hold somewhat more texts than needed, so that few whole texts are moved.
    wanted = 1.2 * share + 6 * share**0.5
    limits = [(lang, (1 << 63) - 1 if size <= wanted else int(wanted / size * 2**64) - (1 << 63)) for lang, size in sizes]
    near = F.broadcast(labelled.sparkSession.createDataFrame(limits, "lang string, most long"))
    taken, chosen = Counter(), []
    for text, lang, _ in sorted(usable.join(near, "lang").filter("h <= most").select("text", "lang", "h").distinct().collect(), key=lambda r: (r[2], r[1], r[0])):
        taken[lang] += 1
        if taken[lang] <= share:
            chosen.append((text, lang))
    return chosen


def identify(docs: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """doc_id, lang_pred and score of every document, learned from `labelled` (text, lang)."""
    spark = docs.sparkSession
    ship_package(spark)
    sample = _sample(labelled, fit_rows)
    shared = spark.sparkContext.broadcast(fit([r[0] for r in sample], [r[1] for r in sample]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, weights = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                texts = [t or "" for t in part["text"]]
                lettered = np.array([any(map(str.isalpha, t)) for t in texts])
                out = pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "lang_pred": "und", "score": 0.0})
                if names:
                    found = _rows(texts) @ weights
                    best = found.argmax(axis=1)
                    out["lang_pred"] = np.where(lettered, np.array(names, object)[best], "und")
                    out["score"] = np.where(lettered, np.clip((found.max(axis=1) + 1) / 2, 0, 1), 0.0).astype(float)
                yield out

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, lang_pred string, score double")
