"""Secret scans: fixed patterns, and a linear-chain conditional random field.

The field tags every token as outside (0), begin (1) or inside (2) of a secret
from its shape, its neighbours' shapes and a feature of the whole text, decoded
by Viterbi. It learns from the values that the fixed patterns find in a bounded
sample, and then also finds secrets that no pattern fits.

NULL and empty texts hold no secrets; every input row gives one output row.
Positions are code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ship_package

KINDS = ("assign", "access", "hex", "model")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key", "bearer", "credential", "auth")
FIT_ROWS = 20_000  # documents that the field is fitted on, at most
FIT_WINDOWS = 8  # token windows that one of them gives, at most
FIT_COPIES = 5  # times that equal windows count, at most
REACH = 4  # tokens on either side in a training window
SHAPES = ("edge", "word", "long word", "keyword", "assign", "quote", "mark", "digits", "long digits", "code", "hex", "upper", "mixed")
GROUPS = np.array([0, 1, 1, 1, 2, 2, 2, 3, 3, 1, 4, 4, 4])  # alike shapes, so that one seen rarely borrows from the others

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[\w+/-]+|[^\w\s]")


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, in order."""
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "apikey", "api_key")):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return sorted(found)


def shape_of(token: str) -> int:
    if token.lower() in KEYWORDS:
        name = "keyword"
    elif len(token) == 1 and not token.isalnum():
        name = "assign" if token in "=:" else "quote" if token in "\"'" else "mark"
    elif token.isdigit():
        name = "digits" if len(token) < 12 else "long digits"
    elif not any(map(str.isdigit, token)):
        name = "word" if len(token) < 24 else "long word"
    elif len(token) < 12:
        name = "code"
    else:
        name = "hex" if re.fullmatch("[0-9a-f]+", token) else "upper" if token.isupper() else "mixed"
    return SHAPES.index(name)


class _Shapes(dict):
    def __missing__(self, token: str) -> int:
        shape = shape_of(token)
        if len(token) <= 32:  # some 5 MB in a worker, at most
            if len(self) > 30_000:
                self.clear()
            self[token] = shape
        return shape


_SHAPES = _Shapes()


def shapes(text: str) -> np.ndarray:
    tokens = _TOKEN.findall(text)
    return np.fromiter(map(_SHAPES.__getitem__, tokens), np.int64, len(tokens))


def _noisy(found: np.ndarray) -> int:
    """The text's own feature: over a fifth of its tokens are marks, as in code or junk."""
    return int(5 * np.count_nonzero(found == SHAPES.index("mark")) > len(found))


class Field:
    """Weights by state for a token's shape and its group, both neighbours', the text feature, and transitions."""

    def __init__(self) -> None:
        k = len(SHAPES)
        self.own, self.before, self.after = np.zeros((k, 3)), np.zeros((k, 3)), np.zeros((k, 3))
        self.group = np.zeros((GROUPS.max() + 1, 3))
        self.text, self.step = np.zeros((2, 3)), np.zeros((3, 3))

    def _emit(self, found: np.ndarray, text: np.ndarray) -> np.ndarray:
        own = self.own[found[:, 1:-1]] + self.group[GROUPS[found[:, 1:-1]]]
        return own + self.before[found[:, :-2]] + self.after[found[:, 2:]] + self.text[text][:, None]

    def fit(self, found: np.ndarray, text: np.ndarray, tags: np.ndarray, turns: int = 200, rate: float = 0.5, decay: float = 1e-4) -> Field:
        """Adaptive gradient ascent on the likelihood of `tags`; `found` has one more shape at each end."""
        n, size = tags.shape
        squares: dict[int, np.ndarray] = {}

        def climb(weights: np.ndarray, change: np.ndarray) -> None:
            slope = change / n - decay * weights
            squares[id(weights)] = squares.get(id(weights), 1e-12) + slope**2
            weights += rate * slope / np.sqrt(squares[id(weights)])

        seen = np.eye(3)[tags]
        for _ in range(turns):
            emit = np.exp(self._emit(found, text))
            step = np.exp(self.step)
            ahead, back = np.empty_like(emit), np.ones_like(emit)
            for t in range(size):
                ahead[:, t] = emit[:, t] * (ahead[:, t - 1] @ step if t else 1)
                ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
            for t in range(size - 2, -1, -1):
                back[:, t] = (emit[:, t + 1] * back[:, t + 1]) @ step.T
                back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
            state = ahead * back
            state /= state.sum(axis=2, keepdims=True)
            pair = ahead[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :]
            pair /= pair.sum(axis=(2, 3), keepdims=True)
            error = seen - state
            for weights, at in (
                (self.own, found[:, 1:-1]), (self.group, GROUPS[found[:, 1:-1]]), (self.before, found[:, :-2]), (self.after, found[:, 2:]),
            ):
                change = np.zeros_like(weights)
                np.add.at(change, at, error)
                climb(weights, change)
            change = np.zeros_like(self.text)
            np.add.at(change, text, error.sum(axis=1))
            climb(self.text, change)
            climb(self.step, np.einsum("nti,ntj->ij", seen[:, :-1], seen[:, 1:]) - pair.sum(axis=(0, 1)))
        return self

    def tag(self, found: np.ndarray) -> np.ndarray:
        """Viterbi tags. Tokens that are outside whatever their neighbours' tags are
        split the chain, so only the stretches between them are searched."""
        tags = np.zeros(len(found), np.int64)
        if not len(found):
            return tags
        emit = self._emit(np.concatenate(([0], found, [0]))[None], np.array([_noisy(found)]))[0]
        open_ = emit[:, 0] - emit[:, 1:].max(axis=1) <= 2 * np.ptp(self.step)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], open_.view(np.int8), [0]))))
        for begin, end in zip(edges[::2], edges[1::2]):
            best, origin = emit[begin] + (self.step[0] if begin else 0), []
            for row in emit[begin + 1 : end]:
                paths = best[:, None] + self.step
                origin.append(paths.argmax(axis=0))
                best = paths.max(axis=0) + row
            state = int((best + (self.step[:, 0] if end < len(found) else 0)).argmax())
            for at in range(end - 1, begin - 1, -1):
                tags[at] = state
                state = int(origin[at - begin - 1][state]) if at > begin else state
        return tags


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shapes(text or "")
            if not len(found):
                continue
            spans = [m.span() for m in _TOKEN.finditer(text)]
            starts = np.array([a for a, _ in spans])
            tags, centres = np.zeros(len(found), np.int64), [len(text) % len(found)]
            values = [(m.start(2), m.end(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
            for a, b in values + [(a, b) for a, kind, b in fixed_spans(text) if kind == 1]:
                first, end = np.searchsorted(starts, (a, b))
                if first < end:
                    tags[first:end], tags[first] = 2, 1
                    centres.append(int(first))
            padded, marked = np.pad(found, REACH + 1), np.pad(tags, REACH)
            for at in centres[:FIT_WINDOWS]:
                rows.append((padded[at : at + 2 * REACH + 3].tolist(), _noisy(found), marked[at : at + 2 * REACH + 1].tolist()))
        yield pd.DataFrame(rows, columns=["found", "noisy", "tags"])


def fit(docs: DataFrame, fit_rows: int = FIT_ROWS) -> Field:
    ship_package(docs.sparkSession)
    chosen = docs.select("doc_id").filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
    seen = rows.mapInPandas(_windows, "found array<int>, noisy int, tags array<int>").groupBy("found", "noisy", "tags").count().collect()
    if not any(1 in r.tags for r in seen):
        return Field()
    times = np.array([min(r["count"], FIT_COPIES) for r in seen])
    repeat = lambda values: np.repeat(np.array(values), times, axis=0)
    return Field().fit(repeat([r.found for r in seen]), repeat([r.noisy for r in seen]), repeat([r.tags for r in seen]))


def find_secrets(text: str, field: Field) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets: fixed patterns, and what the field adds apart from them."""
    spans = fixed_spans(text)
    tags = field.tag(shapes(text)) if field.own.any() else np.zeros(0, np.int64)
    if tags.any():
        added: list[tuple[int, int, int]] = []
        for tag, token in zip(tags.tolist(), _TOKEN.finditer(text)):
            if tag == 2 and added and added[-1][2] == token.start():
                added[-1] = (added[-1][0], 3, token.end())
            elif tag:
                added.append((token.start(), 3, token.end()))
        ends = [0, *np.maximum.accumulate([s[2] for s in spans])] if spans else [0]
        starts = [s[0] for s in spans]
        spans = sorted(spans + [s for s in added if ends[np.searchsorted(starts, s[2])] <= s[0]])
    return spans


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id, counts per fixed pattern, their spans and all spans."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                spans = find_secrets(text or "", shared.value)
                kinds = [s[1] for s in spans]
                rows.append((doc, *map(kinds.count, range(3)), _listed([s for s in spans if s[1] < 3]), _listed(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"])

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string")


def redact_secrets(docs: DataFrame, field: Field, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by `mask`, and n_chars to match."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for start, _, end in find_secrets(text, shared.value):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    cleaned = F.pandas_udf(lambda texts: texts.map(clean, na_action="ignore"), "string")
    out = docs.withColumn("text", cleaned("text"))
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out
