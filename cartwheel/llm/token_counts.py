"""Counting the tokens of a lower-casing BPE vocabulary with word ends.

Only the number of tokens is needed, so texts aren't encoded one by one. The
distinct new pre-tokens of a batch are laid out as one ragged array of
symbols, and in each round every sequence merges its lowest-ranked pair, all
sequences at once; the symbols left over are counted.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.splitting import Splitter

#: Characters of text split at a time, and pre-tokens whose counts a worker remembers.
CHUNK_CHARS = 1_000_000
REMEMBERED = 400_000
#: Pre-tokens in one ragged array; few enough to stay in a processor's cache.
MERGED_AT_ONCE = 8192


class WordBpe:
    """Token counts by the definition in a tokenizer's JSON file.

    Texts are brought to composed form (NFC) and lower case, split by the
    file's pattern (what it doesn't match is dropped) and merged as bytes,
    the last one marked as word end. Special tokens inside a text count as
    one token each.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        self.splitter = Splitter(steps[0]["pattern"]["Regex"])
        special = [t["content"] for t in spec["added_tokens"] if t["special"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + end] for c in letters])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = len(vocab)
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.known: dict[str, int] = {}

    def count(self, texts: Iterable[str]) -> list[int]:
        """The number of tokens of each text."""
        out: list[int] = []
        pieces: list[list[str]] = []
        specials: list[int] = []
        size = 0
        for text in texts:
            parts = self.special.split(text)
            specials.append(len(parts) - 1)
            pieces.append([p for part in parts for p in self.splitter.pieces(folded(part))])
            size += len(text)
            if size > CHUNK_CHARS:
                out += self._counted(pieces, specials)
                pieces, specials, size = [], [], 0
        return out + self._counted(pieces, specials)

    def _counted(self, pieces: list[list[str]], specials: list[int]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*pieces) - self.known.keys())
        if new:
            self.known.update(zip(new, self.merge(new).tolist(), strict=True))
        get = self.known.__getitem__
        return [sum(map(get, p)) + s for p, s in zip(pieces, specials, strict=True)]

    def merge(self, words: list[str]) -> np.ndarray:
        """The number of symbols left of each (non-empty) pre-token after all merges."""
        return np.concatenate([self._merged(words[k : k + MERGED_AT_ONCE]) for k in range(0, len(words), MERGED_AT_ONCE)])

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, ``len(self.keys)`` where there is none."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], len(self.keys))

    def _merged(self, words: list[str]) -> np.ndarray:
        raw = [w.encode() for w in words]
        lengths = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.final[data[ends - 1]]
        counts, none = lengths.copy(), len(self.keys)
        word, size = np.arange(len(words)), lengths
        # rank[k] belongs to symbols k and k + 1 and is kept over the rounds.
        rank = np.append(self._ranked(symbols[:-1], symbols[1:]), none)
        rank[ends - 1] = none
        while True:
            best = np.minimum.reduceat(rank, np.cumsum(size) - size)
            active = best < none
            if not active.any():
                return counts
            if not active.all():  # finished sequences leave the arrays
                stay = np.repeat(active, size)
                symbols, rank, word, size, best = symbols[stay], rank[stay], word[active], size[active], best[active]
            places = np.flatnonzero(rank == np.repeat(best, size))
            # Of overlapping equal pairs (a a a) every other one merges, from the left.
            new = np.diff(places, prepend=-2) != 1
            if not new.all():
                first = np.flatnonzero(new)
                places = places[(np.arange(len(places)) - first[np.cumsum(new) - 1]) % 2 == 0]
            merges = np.bincount(np.searchsorted(np.cumsum(size), places, "right"), minlength=len(size))
            counts[word] -= merges
            size = size - merges
            symbols[places] = self.merged[rank[places]]
            stay = np.ones(len(symbols), bool)
            stay[places + 1] = False
            symbols, rank = symbols[stay], rank[stay]
            places = places - np.arange(len(places))
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(size) - 1] = True
            changed = np.unique(np.concatenate([places, places[places > 0] - 1]))
            rank[changed] = none
            changed = changed[~last[changed]]
            rank[changed] = self._ranked(symbols[changed], symbols[changed + 1])


def folded(text: str) -> str:
    """Composed and lower-cased, each character by itself (no final sigma)."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def _loaded(definition: str) -> WordBpe:
    return WordBpe(definition)


def token_counter(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A column function: the number of tokens of a text, 0 for a null or empty one.

    ``path`` names the tokenizer's JSON file where this is called; executors
    get its content.
    """
    with open(path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _loaded(definition.value)
        for batch in texts:
            yield pd.Series(counter.count(batch.fillna("")), dtype="int64")

    return count
