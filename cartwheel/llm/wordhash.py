"""Hashing all words of a column of texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; few enough to stay in a processor's cache.
SPAN = 2**16

_BASE = 0x9E3779B97F4A7C15


def blanks(data: np.ndarray) -> np.ndarray:
    """Where the bytes are white space."""
    return (data == 32) | (data - np.uint8(9) < 5)


def signs(data: np.ndarray) -> np.ndarray:
    """Where the bytes are ASCII characters other than letters and digits."""
    letter = (data | np.uint8(32)) - np.uint8(97) < 26
    return ~(letter | (data - np.uint8(48) < 10) | (data > 127))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + (data - np.uint8(65) < 26).astype(np.uint8) * np.uint8(32)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2**20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts with about ``size`` bytes of text.

    Working arrays then stay small, which bounds memory and is much faster
    than touching new memory for each step.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


class Words:
    """The words of a column, with A-Z lower-cased.

    ``hashes`` holds a 64-bit hash of each word (as int64), ``tails`` a number
    made of its last three bytes, and ``ends`` (one longer than the column)
    where each text's words begin and end. A null text has no words.
    ``data`` holds the lower-cased bytes of the column, in which word k is
    ``data[starts[k] : stops[k]]``.
    """

    def __init__(self, texts: pa.Array, separators: Callable[[np.ndarray], np.ndarray] = blanks):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, bounds, raw = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
        bounds = bounds - bounds[0]
        apart = separators(data)
        inside = ~apart
        first, last = inside.copy(), inside.copy()
        first[1:] &= apart[:-1]
        last[:-1] &= apart[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.ends = np.searchsorted(starts, bounds)
        data = lowered(data)
        self.data, self.starts, self.stops = data, starts, stops
        self.hashes = np.zeros(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(stops, starts[at] + SPAN, "right")))
            self.hashes[at:to] = _hashed(data[starts[at] : stops[to - 1]], starts[at:to] - starts[at], stops[at:to] - starts[at])
            at = to
        self.hashes = self.hashes.view(np.int64)
        tail = data[stops - 1].astype(np.int64)
        for k in (2, 3):
            tail = tail << 8 | np.where(stops - k >= starts, data[np.maximum(stops - k, 0)], 0)
        self.tails = tail

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.hashes[a:b] for a, b in zip(self.ends[:-1], self.ends[1:], strict=True))


def _hashed(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Polynomial hashes, as differences of one running sum over all bytes."""
    powers, inverses = _powers(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers[: len(data)])])
    out = (total[stops] - total[starts]) * inverses[starts]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse; a power of two of them, to be made once."""
    return _powers_up_to(max(SPAN, 1 << n.bit_length()))


@lru_cache(maxsize=1)
def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, np.uint64)
    bases = (_BASE, pow(_BASE, -1, 2**64))
    return tuple(np.multiply.accumulate(np.concatenate([one, np.full(n, b, np.uint64)])) for b in bases)
