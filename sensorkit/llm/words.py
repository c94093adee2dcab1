"""Hashes of all words of many texts at once, for functions that run on Arrow batches.

Texts are joined into one byte buffer and hashed with running sums, so the cost is a few
array operations per byte, without a Python step per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

#: Texts of one step hold about this many characters; a longer text makes a step of its own.
STEP_CHARS = 4_000_000
#: Bytes hashed at a time. Cuts fall on white space, so no word is split.
SEGMENT = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_WHITE_BYTE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] | None = None


def steps(frames: Iterator[pd.DataFrame], text_col: str) -> Iterator[pd.DataFrame]:
    """Cut frames into runs of rows whose texts together stay near ``STEP_CHARS``."""
    for frame in frames:
        sizes = frame[text_col].fillna("").str.len().to_numpy()
        turn = np.cumsum(sizes) // STEP_CHARS
        for rows in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(turn)) + 1):
            if len(rows):
                yield frame.iloc[rows[0]:rows[-1] + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is None or len(_powers[0]) < size:
        size = max(size, SEGMENT + 4096)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
                        for base in (_BASE, pow(_BASE, -1, 2**64)))
    return _powers


def joined(texts: Sequence[str | None]) -> tuple[bytes, np.ndarray]:
    """The texts in UTF-8, a space after each, and where each begins; null counts as empty."""
    parts = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
    begins = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=begins[1:])
    return b" ".join(parts) + b" " * bool(parts), begins


@dataclass
class Words:
    """Words of several texts in order; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    prefixes: list[np.ndarray]


def hashed_words(buffer: bytes, begins: np.ndarray, separators: np.ndarray = _WHITE,
                 prefixes: Sequence[int] = (), data: np.ndarray | None = None) -> Words:
    """Hash the words of a buffer made by ``joined``.

    ``separators`` marks the bytes between words (white space must be among them).
    ``prefixes`` asks for the hashes of each word's first so many bytes as well. ``data``
    replaces the bytes that are hashed, for example with lower-case ones.
    """
    data = np.frombuffer(buffer, np.uint8) if data is None else data
    hashes, starts, ends, firsts = [], [], [], [[] for _ in prefixes]
    at = 0
    while at < len(data):
        found = _WHITE_BYTE.search(buffer, min(at + SEGMENT, len(data)) - 1)
        to = found.end() if found else len(data)
        part = data[at:to]
        power, inverse = _power_tables(len(part) + 1)
        gap = np.ones(len(part) + 2, bool)
        gap[1:-1] = separators[part]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        start, end = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        base, back = sums[start], inverse[start]
        hashes.append(mixed((sums[end] - base) * back))
        for out, size in zip(firsts, prefixes):
            out.append(mixed((sums[np.minimum(start + size, end)] - base) * back + np.uint64(size)))
        starts.append(start + at)
        ends.append(end + at)
        at = to
    join = lambda arrays, kind: np.concatenate(arrays) if arrays else np.zeros(0, kind)
    start = join(starts, np.int64)
    return Words(join(hashes, np.uint64), start, join(ends, np.int64),
                 np.searchsorted(start, begins), [join(p, np.uint64) for p in firsts])
