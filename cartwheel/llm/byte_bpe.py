"""Byte-level BPE encoding by dynamic programming over prefixes.

The encoding of a text ends, for each of its prefixes, in exactly one token,
and what stands before that token is the encoding of the shorter prefix. So
one token per byte is all there is to store: appending continues the table,
and after an edit only the part behind it is computed again.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.splitting import Splitter

#: Splits a text into pieces that are encoded separately.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose ids a worker remembers.
REMEMBERED = 100_000
#: Pieces of texts held before the new ones among them are encoded.
PIECES_AT_ONCE = 200_000
#: Texts that are turned into Python objects at a time.
ROWS_AT_ONCE = 500
#: Bytes of the longest piece that is worked on together with others.
LONGEST_TOGETHER = 64


class Vocabulary:
    """Tokens and their ranks, from a file of ``base64(token) rank`` lines."""

    def __init__(self, content: bytes, pattern: str = PATTERN):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ranks))
        self.splitter = Splitter(pattern)
        self._pieces: dict[str, bytes] = {}
        self.tables = PrefixTables(self)
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, int]] | None] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that merge into this one last; None if merging never makes it."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            ranked = [(self.ranks.get(a + b, len(self.tokens)), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, k = min(ranked)
            if rank == len(self.tokens):
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]] | None:
        """The symbols that stand at the token's start (side 0) or end (side 1) while it is merged.

        Each comes with the rank of the merge that replaces it; the token
        itself is never replaced. None if merging never makes the token.
        """
        found = self._edges.get((token, side), False)
        if found is False:
            found = [(token, len(self.tokens))]
            while found and len(found[-1][0]) > 1:
                parts = self.halves(found[-1][0])
                if parts is None:
                    found = None
                else:
                    found.append((parts[side], self.ranks[found[-1][0]]))
            found = found and found[::-1]
            self._edges[token, side] = found
        return found

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves these two tokens next to each other (left may be empty).

        It does unless, at some time, the symbols on both sides of the border
        would merge before either is replaced. Of equal ranks the left one
        merges first.
        """
        before, after = self.edge(left, 1) if left else [], self.edge(right, 0)
        if before is None or after is None:
            return False
        i = j = 0
        while i < len(before):
            (a, next_a), (b, next_b) = before[i], after[j]
            across = self.ranks.get(a + b, len(self.tokens))
            if across < next_a and across <= next_b and across < len(self.tokens):
                return False
            if next_a == next_b == len(self.tokens):
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1
        return True

    def encode(self, text: str) -> bytes:
        """The token ids of a text, as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """:meth:`encode` for several texts, whose new pieces are worked on together."""
        known, out, waiting = self._pieces, [], []
        for k, text in enumerate(texts, 1):
            waiting.append(self.splitter.pieces(text))
            if k == len(texts) or sum(map(len, waiting)) > PIECES_AT_ONCE:
                new = list(set().union(*waiting) - known.keys())
                known.update(zip(new, self.tables.encode([x.encode() for x in new]), strict=True))
                out += [b"".join(map(known.__getitem__, pieces)) for pieces in waiting]
                waiting = []
                if len(known) > REMEMBERED:
                    known.clear()
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that :meth:`encode` was given."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class PrefixTable:
    """The last token of each prefix of one piece."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[bytes] = [b""]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; earlier entries stay as they are."""
        self.data += data
        ranks, fits, last, text = self.vocabulary.ranks, self.vocabulary.fits, self.last, self.data
        for end in range(len(last), len(text) + 1):
            for start in range(max(0, end - self.vocabulary.longest), end):
                token = text[start:end]
                if token in ranks and fits(last[start], token):
                    last.append(token)
                    break

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Replace a part; only entries behind ``start`` are computed again."""
        rest = data + self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1 :]
        self.append(rest)

    def ids(self) -> list[int]:
        """The token ids of the whole piece. A piece that is a token itself is that token."""
        ranks = self.vocabulary.ranks
        if self.data in ranks:
            return [ranks[self.data]]
        out, end = [], len(self.data)
        while end:
            out.append(ranks[self.last[end]])
            end -= len(self.last[end])
        return out[::-1]


class PrefixTables:
    """The tables of many short pieces at once, as numpy arrays.

    All tokens inside the pieces are found first; then the last tokens of all
    prefixes of length 1, 2, 3 and so on are decided, each for every piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        steps, ends = {}, {0: -1}
        for token, rank in vocabulary.ranks.items():
            node = 0
            for byte in token:
                node = steps.setdefault(node << 8 | byte, len(steps) + 1)
            ends[node] = rank
        keys = np.fromiter(steps, np.int64, len(steps))
        order = np.argsort(keys)
        self.steps, self.next = keys[order], order + 1
        self.token = np.full(len(steps) + 1, -1)
        self.token[list(ends)] = list(ends.values())
        self.empty = len(vocabulary.tokens)
        # Answers for token pairs, each at a place given by its hash; a new pair takes an old one's place.
        self.pairs = np.full(2**20, -1)
        self.answers = np.zeros(2**20, bool)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece. A piece that is a token itself is that token."""
        ranks, out, rest = self.vocabulary.ranks, [b""] * len(pieces), []
        for k, piece in enumerate(pieces):
            if piece in ranks:
                out[k] = struct.pack("<I", ranks[piece])
            elif len(piece) > LONGEST_TOGETHER:
                out[k] = np.array(PrefixTable(self.vocabulary, piece).ids(), "<u4").tobytes()
            else:
                rest.append(k)
        for at in range(0, len(rest), 8192):
            part = rest[at : at + 8192]
            for k, ids in zip(part, self._together([pieces[k] for k in part]), strict=True):
                out[k] = ids
        return out

    def _together(self, pieces: list[bytes]) -> list[bytes]:
        # Each piece has an extra zero byte, so that prefix n of a piece has the place n behind its start.
        size = np.array([len(p) + 1 for p in pieces])
        data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64)
        first = np.cumsum(size) - size
        left = np.repeat(first + size - 1, size) - np.arange(len(data))
        start, node, found = np.arange(len(data)), np.zeros(len(data), np.int64), []
        for length in range(1, LONGEST_TOGETHER + 1):
            inside = left[start] >= length
            start, node = start[inside], node[inside]
            key = node << 8 | data[start + length - 1]
            at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            known = self.steps[at] == key
            start, node = start[known], self.next[at[known]]
            if not len(start):
                break
            token = self.token[node]
            found.append(np.stack([start, start + length, token])[:, token >= 0])
        start, end, token = np.concatenate(found, axis=1)
        reached = end - np.repeat(first, size)[start]
        order = np.argsort(reached, kind="stable")
        start, end, token = start[order], end[order], token[order]
        last = np.full(len(data), self.empty)
        before = np.arange(len(data))
        bounds = np.searchsorted(reached[order], np.arange(1, size.max() + 1))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            fit = self._fit(last[start[a:b]], token[a:b])
            last[end[a:b][fit]] = token[a:b][fit]
            before[end[a:b][fit]] = start[a:b][fit]
        # Walk back from the ends of all pieces at once.
        piece, place, walked = np.arange(len(pieces)), first + size - 1, []
        while len(piece):
            walked.append(np.stack([piece, place, last[place]]))
            place = before[place]
            more = place > first[piece]
            piece, place = piece[more], place[more]
        piece, place, token = np.concatenate(walked, axis=1)
        ids = token[np.argsort(place)].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(piece, minlength=len(pieces)))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * (self.empty + 1) + right
        slot = (key * 0x9E3779B1 >> 12) & (len(self.pairs) - 1)
        out, new = self.answers[slot], self.pairs[slot] != key
        if new.any():
            tokens = self.vocabulary.tokens
            keys, at, back = np.unique(key[new], return_index=True, return_inverse=True)
            pairs = zip(left[new][at].tolist(), right[new][at].tolist(), strict=True)
            answers = np.array([self.vocabulary.fits(b"" if a == self.empty else tokens[a], tokens[b]) for a, b in pairs])
            out[new] = answers[back]
            slots = slot[new][at]
            self.pairs[slots] = keys
            # Of new pairs with the same place the last written stays; its answer goes with it.
            kept = self.pairs[slots] == keys
            self.answers[slots[kept]] = answers[kept]
        return out


class EditableText:
    """A text whose encoding follows appends and edits without starting over."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary = vocabulary
        self.text = ""
        self.pieces: list[tuple[int, int, bytes]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Replace ``self.text[start:end]``.

        Where a piece ends can depend on the character behind it, so splitting
        starts again one piece before the edit. It stops where a new piece
        begins at the start of an old one behind the edit.
        """
        shift = len(text) - (end - start)
        self.text = self.text[:start] + text + self.text[end:]
        kept = [p for p in self.pieces if p[1] < start]
        old = {a + shift: k for k, (a, _, _) in enumerate(self.pieces) if a >= end}
        position = kept[-1][1] if kept else 0
        edited = start + len(text)
        while position < len(self.text):
            if position >= edited and position in old:
                kept += [(a + shift, b + shift, ids) for a, b, ids in self.pieces[old[position] :]]
                break
            match = self.vocabulary.splitter.anywhere.match(self.text, position)
            kept.append((match.start(), match.end(), self.vocabulary.encode(match[0])))
            position = match.end()
        self.pieces = kept

    def ids(self) -> bytes:
        return b"".join(ids for _, _, ids in self.pieces)


@lru_cache(maxsize=2)
def _loaded(content: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(content, pattern)


def _column_function(spark: SparkSession, path: str, pattern: str, returns: str, apply: Callable[[Vocabulary, list], pa.Array]):
    """``apply`` as a function of columns, for a few rows at a time so that a worker stays small."""
    with open(path, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf(returns)
    def applied(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _loaded(content.value, pattern)
        for batch in batches:
            for at in range(0, max(len(batch), 1), ROWS_AT_ONCE):
                yield apply(vocabulary, batch.slice(at, ROWS_AT_ONCE).to_pylist())

    return applied


def _encoded(vocabulary: Vocabulary, texts: list[str | None]) -> pa.Array:
    return pa.array(vocabulary.encode_all([text or "" for text in texts]), pa.binary())


def _decoded(vocabulary: Vocabulary, ids: list[bytes]) -> pa.Array:
    return pa.array(map(vocabulary.decode, ids), pa.binary())


def _both(vocabulary: Vocabulary, texts: list[str | None]) -> pa.Array:
    ids = _encoded(vocabulary, texts)
    return pa.StructArray.from_arrays([ids, _decoded(vocabulary, ids.to_pylist())], ["ids", "decoded"])


def codec(spark: SparkSession, path: str, pattern: str = PATTERN) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions ``encode`` (text to ids) and ``decode`` (ids to bytes).

    Ids are one binary value of little-endian unsigned 32-bit integers. A
    null text is encoded like an empty one. ``path`` names the file of ranks
    where this is called; executors get its content.
    """
    encode = _column_function(spark, path, pattern, "binary", _encoded)
    # Declared non-deterministic so that Spark runs it once although several columns use its result.
    return encode.asNondeterministic(), _column_function(spark, path, pattern, "binary", _decoded)


def round_trip(spark: SparkSession, path: str, pattern: str = PATTERN) -> Callable[[Column], Column]:
    """A column function from a text to its ``ids`` and the bytes ``decoded`` from these.

    The same as both functions of :func:`codec` in turn. Spark would run those
    in two Python workers per task, each with a vocabulary; here it is one.
    """
    both = _column_function(spark, path, pattern, "ids binary, decoded binary", _both)
    return both.asNondeterministic()
