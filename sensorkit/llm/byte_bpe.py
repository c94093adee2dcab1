"""Byte-level byte-pair encoding and decoding by a file of merge ranks.

A text is split by a pattern, and each piece is merged on its own: again and again the two
neighbouring parts whose joint bytes have the lowest rank become one, the leftmost first.

Each worker remembers the tokens of the pieces it has met. New ones wait until some texts have been
split. Short ones are then merged together: they form the columns of a table, and each step makes one
merge in every column. A longer piece is merged alone, with its pairs in a queue of one bucket per rank. A
bitmap of two levels marks the buckets in use, so that the next rank is found in two steps, and a piece
of n bytes takes about n steps however long it is. A pair that a merge has changed stays in its bucket
and is skipped when it comes up.

Null texts count as empty and have no tokens. The strings of special tokens are ordinary text. All
other columns are carried along, whatever their names.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the rank files split texts: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose tokens a worker remembers, and the longest such piece in characters.
REMEMBERED, LONGEST = 600_000, 100
#: Characters of text, or tokens of one text, that are handled at a time.
STEP = 1_000_000
#: Bytes of the pieces that are merged together, and how many bytes a table of them has.
WIDTHS, CELLS = (8, 16, 32, 64), 1 << 18

_BIT = [1 << i for i in range(256)]
_NONE = np.iinfo(np.int64).max


class BytePairs(dict):
    """The tokens of pieces by a rank file. Each piece met has a number, kept here if the piece is short; piece
    ``i`` has ``size[i]`` tokens in ``found``, from ``start[i]`` on."""

    def __init__(self, rank_lines: bytes, pattern: str):
        super().__init__()
        # A line has a token's bytes in base 64 and its rank.
        entries = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # The queue: a position by rank, or a heap of several; a bit per rank in use, 256 to an entry.
        self.buckets: dict[int, int | list[int]] = {}
        self.used = [0] * (max(self.tokens) // 256 + 1)
        self.split = regex.compile(pattern).findall
        # All pairs of tokens that make a token, in order, and its rank. No pair has the part `outside`.
        rank_of, self.outside = self.ranks.get, max(self.tokens) + 1
        pairs = sorted((left * (self.outside + 1) + right, rank) for token, rank in self.ranks.items()
                       for i in range(1, len(token))
                       if (left := rank_of(token[:i])) is not None and (right := rank_of(token[i:])) is not None)
        self.pairs, self.pair_ranks = np.array([*pairs, (_NONE, 0)], np.int64).T.copy()
        self.byte_ranks = np.array([self.ranks[bytes([i])] for i in range(256)])
        self.spelling = np.frombuffer(b"".join(self.tokens.values()), np.uint8)
        self.spelt = np.zeros((2, self.outside), np.int64)  # where each token's bytes begin, and how many it has
        sizes = np.array([*map(len, self.tokens.values())])
        self.spelt[:, [*self.tokens]] = np.cumsum(sizes) - sizes, sizes
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.start, self.size, self.found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def __missing__(self, piece: str) -> int:
        number = len(self.size) + len(self.new)
        self.new.append(piece)
        if len(piece) <= LONGEST:
            self[piece] = number
        return number

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts one after the other, and how many each text has."""
        if max(len(self.size), len(self.found) // 8) >= REMEMBERED:
            self.forget()
        split = map(self.split, texts)
        pieces = [np.fromiter(map(self.__getitem__, own), np.int32, len(own)) for own in split]
        self._merge_new()
        ends = np.cumsum([0, *map(len, pieces)])
        pieces = np.concatenate([np.zeros(0, np.int32), *pieces])
        sizes = self.size[pieces]
        before = np.concatenate([[0], np.cumsum(sizes)])[ends]
        return self.found[_runs(self.start[pieces], sizes)], np.diff(before)

    def _merge_new(self) -> None:
        pieces, self.new = [piece.encode("utf-8", "replace") for piece in self.new], []
        length, size = np.array([*map(len, pieces)], np.int64), np.zeros(len(pieces), np.int64)
        order, found = [], [self.found]
        for above, width in zip((0, *WIDTHS), WIDTHS):
            held = np.flatnonzero((length > above) & (length <= width))
            for own in np.split(held, range(CELLS // width, len(held), CELLS // width)):
                tokens, size[own] = self._merged_together([pieces[i] for i in own], length[own], width)
                order.append(own)
                found.append(tokens)
        alone = np.flatnonzero(length > WIDTHS[-1])
        for i in alone:
            found.append(np.array(self.merged(pieces[i]), np.int32))
            size[i] = len(found[-1])
        order = np.concatenate([*order, alone])
        start = np.zeros(len(pieces), np.int64)
        start[order] = len(self.found) + np.cumsum(size[order]) - size[order]
        self.start, self.size = np.concatenate([self.start, start]), np.concatenate([self.size, size])
        self.found = np.concatenate(found)

    def _merged_together(self, pieces: list[bytes], length: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of pieces of at most ``width`` bytes, and how many each has."""
        count = len(pieces)
        cells = np.frombuffer(b"".join([piece.ljust(width, b"\0") for piece in pieces]), np.uint8)
        rows = np.arange(width + 1)[:, None]
        # A column per piece, with a part in the row of its first byte. The last row is outside of all pieces;
        # it is also the one before the first.
        part = np.full((width + 1, count), self.outside)
        part[:-1] = self.byte_ranks[cells.reshape(count, width).T]
        part[rows >= length] = self.outside
        after, before = (np.repeat(rows + step, count, 1) for step in (1, -1))
        waiting = np.full((width + 1, count), _NONE)  # the rank of a part with the next, then its row
        waiting[:-1] = self._joined(part[:-1], part[1:], rows[:-1], width)
        whole = np.array([self.ranks.get(piece, -1) for piece in pieces], np.int64)
        waiting[:, whole >= 0] = _NONE
        while True:
            lowest = waiting.min(0)
            columns = np.flatnonzero(lowest != _NONE)
            if not len(columns):
                break
            rank, at = np.divmod(lowest[columns], width)
            taken = after[at, columns]
            end = after[taken, columns]
            left = before[at, columns]
            part[at, columns], part[taken, columns] = rank, self.outside
            after[at, columns], before[end, columns] = end, at
            waiting[taken, columns] = _NONE
            waiting[at, columns] = self._joined(rank, part[end, columns], at, width)
            waiting[left, columns] = self._joined(part[left, columns], rank, left, width)
        part[:, whole >= 0] = self.outside
        part[0, whole >= 0] = whole[whole >= 0]
        tokens = part.T != self.outside
        return part.T[tokens].astype(np.int32), tokens.sum(1)

    def _joined(self, left: np.ndarray, right: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
        """The ranks of pairs of parts, each followed by the pair's row, so that the lowest is the next to merge."""
        pair = left * (self.outside + 1) + right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.pair_ranks[place] * width + row, _NONE)

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """The tokens of one piece. A piece that is a token as a whole is that token."""
        rank_of = self.ranks.get
        whole = rank_of(piece)
        if whole is not None:
            return (whole,)
        # Parts form a list linked both ways, each named by its first byte. pair[i]: the rank
        # of part i together with the next.
        size = len(piece)
        after, before = [*range(1, size + 1), size], [*range(-1, size)]
        pair = [rank_of(piece[i:i + 2]) for i in range(size - 1)] + [None]
        buckets, used, entries = self.buckets, self.used, 0  # entries: a bit per entry of used
        changed = enumerate(pair)
        while True:
            for at, rank in changed:
                if rank is None:
                    continue
                bucket = buckets.get(rank)
                if bucket is None:
                    buckets[rank] = at
                    used[rank >> 8] |= _BIT[rank & 255]
                    entries |= 1 << (rank >> 8)
                elif type(bucket) is int:
                    buckets[rank] = [min(bucket, at), max(bucket, at)]
                else:
                    heappush(bucket, at)
            while entries:
                entry = (entries & -entries).bit_length() - 1
                bits = used[entry]
                rank = (entry << 8) + (bits & -bits).bit_length() - 1
                at = buckets[rank]
                if type(at) is int or len(at) == 1:
                    at = at if type(at) is int else at[0]
                    del buckets[rank]
                    used[entry] = bits = bits & (bits - 1)
                    if not bits:
                        entries &= entries - 1
                else:
                    at = heappop(at)
                if pair[at] == rank:
                    break
            else:
                break
            taken = after[at]
            after[at] = end = after[taken]
            pair[taken] = right = None
            if end < size:
                before[end] = at
                right = rank_of(piece[at:after[end]])
            pair[at] = right
            changed = [(at, right)]
            if at:
                left = before[at]
                pair[left] = rank = rank_of(piece[left:end])
                changed.append((left, rank))
        out, at = [], 0
        while at < size:
            end = after[at]
            out.append(rank_of(piece[at:end]))
            at = end
        return tuple(out)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        parts = []
        for step in np.split(ids, range(STEP, len(ids), STEP)):
            if len(step) and not 0 <= step.min() <= step.max() < self.outside or not self.spelt[1, step].all():
                raise KeyError("a token id is not in the rank file")
            parts.append(self.spelling[_runs(*self.spelt[:, step])].tobytes())
        return b"".join(parts)


def _runs(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(start - ends + sizes, sizes) + np.arange(sizes.sum())


@lru_cache(maxsize=4)
def byte_pairs(rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> BytePairs:
    """The encoder of a rank file's content; a worker keeps it from task to task."""
    return BytePairs(rank_lines, pattern)


def read_file(path: str) -> bytes:
    """The content of a tokenizer file. Tasks get it with their code, so only this process reads the path."""
    with open(path, "rb") as file:
        return file.read()


def _steps(texts: pa.Array) -> Iterator[list[str]]:
    step, size = [], 0
    for text in texts:
        step.append(text.as_py() or "")
        size += len(step[-1])
        if size >= STEP:
            yield step
            step, size = [], 0
    if step:
        yield step


def encoder(rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A function from a text column to a column of token ids, never null."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = [*map(byte_pairs(rank_lines, pattern).encode, _steps(texts))]
        ends = np.cumsum(np.concatenate([[0], *(counts for _, counts in found)]), dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in found)]))

    return encode


def decoder(rank_lines: bytes) -> Callable[[Column], Column]:
    """A function from a column of token ids to the bytes they stand for; null ids give null."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        pairs = byte_pairs(rank_lines, SPLIT_PATTERN)
        return pa.array([pairs.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else None for row in ids],
                        pa.binary())

    return decode
