"""Exact BPE encoding by longest matches with backtracking, and table decoding.

An Aho-Corasick automaton finds every vocabulary token inside a word. The
encoder takes the longest token at each position that is compatible with the
one before it and steps back where none fits; two tokens are compatible if
merging their joined text gives exactly these two. The result is the same as
merging pair by pair.

NULL and empty texts give no tokens. Every input row gives one output row;
columns other than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from touchline.session import ship_package

_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_END, _SUFFIX = "\0", "</w>"
_MEMO = 100_000  # remembered words or pairs per worker; only speed depends on it


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class OffsetTable:
    """Strings in one buffer with their offsets; joins any sequence of them."""

    def __init__(self, strings: list[str]):
        parts = [s.encode() + b" " for s in strings]
        self.buffer = np.frombuffer(b"".join(parts), np.uint8)
        self.offset = np.concatenate(([0], np.cumsum([len(p) for p in parts])))

    def join(self, ids: np.ndarray) -> bytes:
        """The strings of `ids`, one space between them."""
        if not len(ids):
            return b""
        sizes = self.offset[ids + 1] - self.offset[ids]
        shift = self.offset[ids] - np.concatenate(([0], np.cumsum(sizes)[:-1]))
        return self.buffer[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()[:-1]


class WordBpe:
    """Encoder and decoder of a lower-casing BPE vocabulary with word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        mark = lambda token: token[: -len(_SUFFIX)] + _END if token.endswith(_SUFFIX) and token != _SUFFIX else token
        self.rank = {(mark(a), mark(b)): i for i, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.id = {mark(t): i for t, i in vocab.items() if t not in self.special}
        self.found = ahocorasick.Automaton()
        for token in self.id:
            self.found.add_word(token, token)
        self.found.make_automaton()
        self.letters = {b: letter for b, letter in enumerate(_byte_letters())}
        names = {i: t for t, i in {**vocab, **self.special}.items()}
        listed = [names.get(i, "") for i in range(max(names) + 1)]
        self.texts, self.numbers = OffsetTable(listed), OffsetTable([str(i) for i in range(len(listed))])
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, list[int]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, word: str) -> list[str]:
        """Plain pair merging, lowest rank first: defines which tokens are compatible."""
        parts = list(word)
        if len(parts) > 1 and parts[-1] == _END:
            parts[-2:] = [parts[-2] + _END]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda p: self.rank.get(p, len(self.rank)))
            if best not in self.rank:
                break
            at, merged = 0, []
            while at < len(parts):
                both = tuple(parts[at : at + 2]) == best
                merged.append(parts[at] + parts[at + 1] if both else parts[at])
                at += 1 + both
            parts = merged
        return parts

    def _fits(self, left: str, right: str) -> bool:
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) > _MEMO:
                self.pairs.clear()
            self.pairs[key] = self.merge(left + right) == [left, right]
        return self.pairs[key]

    def _encode_word(self, piece: str) -> list[int]:
        word = "".join(map(self.letters.__getitem__, piece.encode("utf-8", "replace"))) + _END
        starts: list[list[str]] = [[] for _ in word]
        for end, token in self.found.iter(word):
            starts[end - len(token) + 1].append(token)  # ends ascend, so the longest is last
        chosen: list[str] = []
        left = [len(s) for s in starts]
        dead = set()
        at = 0
        while at < len(word):
            while left[at]:
                left[at] -= 1
                token = starts[at][left[at]]
                if at + len(token) not in dead and (not chosen or self._fits(chosen[-1], token)):
                    chosen.append(token)
                    at += len(token)
                    break
            else:
                dead.add(at)
                left[at] = len(starts[at])
                at -= len(chosen.pop())
        return [self.id[t] for t in chosen]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text."""
        ids: list[int] = []
        for part in self.splitter.split(text or "") if self.splitter else [text or ""]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # no final form of sigma
            for piece in _PIECE.findall(part.lower()):
                known = self.words.get(piece)
                if known is None:
                    if len(self.words) > _MEMO:
                        self.words.clear()
                    known = self.words[piece] = self._encode_word(piece)
                ids += known
        return np.array(ids, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        return self.texts.join(np.asarray(ids, np.int64)).decode()


@lru_cache(maxsize=1)
def load(definition: str) -> WordBpe:
    return WordBpe(definition)


def _apply(docs: DataFrame, tokenizer_path: str, row, schema: str) -> DataFrame:
    """`row(model, ids)` for each document; the vocabulary file goes to the tasks once."""
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = [(doc, *row(model, model.encode(text))) for doc, text in zip(part["doc_id"], part["text"])]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(run, schema)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens and the token ids of every document."""
    return _apply(docs, tokenizer_path, lambda model, ids: (len(ids), ids), "doc_id long, n_tokens long, ids array<int>")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of each document's ids and of the text they decode to, to compare tokenizations."""
    sha = lambda data: hashlib.sha256(data).hexdigest()
    return _apply(
        docs, tokenizer_path,
        lambda model, ids: (len(ids), sha(model.numbers.join(ids)), sha(model.decode(ids).encode())),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
