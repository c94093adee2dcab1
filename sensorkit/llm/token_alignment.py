"""Alignment of the tokens that two tokenizers give the same text.

The first is a byte-level BPE tokenizer (a ``tokenizers`` JSON file), the second a SentencePiece
model whose pieces hold spaces only at their beginning. Each text is read with a space before it,
which the second adds itself. Token boundaries that both share cut the text into groups, and all pairs of
tokens whose bytes overlap are linked.

Groups and links come from intervals: all tokens are sorted by their start, a running maximum holds how
far the tokens before reach, and a group begins where a start reaches it. Texts are cut into pieces at
spaces, where both tokenizers always begin a token, so each worker aligns a piece once and
remembers it.

Counts of linked token pairs cover all documents. Their number depends on the two vocabularies, not
on the corpus. Tasks receive them in slices of at most ``SLICE`` pairs; further slices take further
passes over the documents.

A text has no tokens if it is null or empty, or if the tokens of either side don't spell it (for
example because a model changes characters). Repeated rows are documents of their own. All other columns are
carried along in ``row``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.llm.byte_bpe import SPLIT_PATTERN
from sensorkit.llm.tables import stored
from sensorkit.session import expose_package

#: Pieces a worker remembers, characters of text per step, and pairs sent to tasks at a time.
REMEMBERED, STEP_CHARS, SLICE = 850_000, 2_000_000, 4_000_000
#: Linked pairs a task adds up before it passes them on.
PENDING = 4_000_000

# A piece begins with spaces and ends before the next single space that a word or mark follows.
_PIECE = re.compile(r" +[^ ]*(?: (?!\S) *[^ ]*)*")

_LATIN = re.compile("[\\x00-\\u024F]*").fullmatch

ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """The aligned pieces a worker has met; piece ``i`` has links ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, a_json: bytes, b_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a_json.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b_model)
        byte = _byte_of_character()
        model = json.loads(a_json)["model"]
        vocabulary = model["vocab"]
        self.a_bytes = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items()}
        # If ids follow the order of the merges they are ranks, and a faster library gives the same tokens. It is
        # used for Latin text, where both agree on what letters are.
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        self.ranked = merged == sorted(merged) and Encoding(
            "pieces", pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={self.a_bytes[i]: i for i in [*range(len(byte)), *merged]})
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_size = np.array([*map(len, self.b_bytes)])
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of a, of b, groups, 1 if not spelt
        self.first, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def pieces(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the texts' pieces, and where each text begins among them."""
        if len(self.number) > REMEMBERED:
            self.forget()
        found = [_PIECE.findall(" " + text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(found)).difference(self.number))
        if new:
            self._align(new)
        begins = np.cumsum([0, *map(len, found)])
        return np.fromiter(map(self.number.__getitem__, chain.from_iterable(found)), np.int64, begins[-1]), begins

    def _align(self, new: list[str]) -> None:
        ranked = [piece for piece in new if _LATIN(piece)] if self.ranked else []
        new = ranked + [*set(new).difference(ranked)]
        a = [*map(self.ranked.encode_ordinary, ranked)] if ranked else []
        a += [x.ids for x in self.a.encode_batch_fast(new[len(ranked):], add_special_tokens=False)]
        b = self.b.encode([piece[1:] for piece in new], num_threads=1)
        # The faster library always spells its pieces.
        if not (self._spell(a[len(ranked):], self.a_bytes, new[len(ranked):]) and self._spell(b, self.b_bytes, new)):
            for i, piece in enumerate(new):
                if not (self._spell(a[i:i + 1], self.a_bytes, [piece]) and self._spell(b[i:i + 1], self.b_bytes, [piece])):
                    a[i] = b[i] = []
        counts = np.array([[*map(len, a)], [*map(len, b)]])
        n_a = counts[0].sum()
        tokens = np.fromiter(chain(chain.from_iterable(a), chain.from_iterable(b)), np.int64, counts.sum())
        size = np.concatenate([self.a_size[tokens[:n_a]], self.b_size[tokens[n_a:]]])
        side = np.arange(len(tokens)) >= n_a
        piece = np.concatenate([np.repeat(np.arange(len(new)), c) for c in counts])
        end = np.concatenate([np.cumsum(size[:n_a]), np.cumsum(size[n_a:])])
        start = end - size

        order = np.lexsort((side, start))
        start, side, tokens, piece = start[order], side[order], tokens[order], piece[order]
        reach = np.maximum.accumulate(end[order])
        opens = np.r_[True, start[1:] >= reach[:-1]][:len(order)]
        # The tokens that overlap at a start are the last begun of either side.
        last = np.r_[start[1:] != start[:-1], True][:len(order)]
        newest = [np.maximum.accumulate(np.where(side == s, np.arange(len(order)), 0))[last] for s in (False, True)]
        links = tokens[newest[0]] * len(self.b_bytes) + tokens[newest[1]]

        written = np.lexsort((side, np.cumsum(opens)))
        self.groups += _group_texts(tokens[written], side[written], opens, piece, len(new))
        count = lambda of: np.bincount(of, minlength=len(new))
        self.sizes = np.concatenate([self.sizes, np.stack([*counts, count(piece[opens]), counts[0] == 0], 1)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(count(piece[last]))])
        self.links = np.concatenate([self.links, links])
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))

    @staticmethod
    def _spell(tokens: list[list[int]], spelling: list[bytes], pieces: list[str]) -> bool:
        """Whether each piece's tokens have its bytes; compares all pieces at once, with marks between them."""
        return (b"\n\0".join(b"".join(map(spelling.__getitem__, own)) for own in tokens)
                == "\n\0".join(pieces).encode("utf-8", "replace"))

    def links_of(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of the given pieces one after the other, and how many each has."""
        counts = self.first[pieces + 1] - self.first[pieces]
        shift = self.first[pieces] - np.cumsum(counts) + counts
        return self.links[np.repeat(shift, counts) + np.arange(counts.sum())], counts


def _group_texts(tokens: np.ndarray, side: np.ndarray, opens: np.ndarray, piece: np.ndarray, pieces: int) -> list[str]:
    """``a1,a2|b1;a3|b2`` for each piece; the tokens come by group, those of the first side first."""
    if not len(tokens):
        return [""] * pieces
    mark = np.where(np.r_[opens[1:], True], ";", np.where(np.r_[side[1:] != side[:-1], True], "|", ","))
    parts = list(map(add, map(str, tokens.tolist()), mark.tolist()))
    ends = np.cumsum(np.bincount(piece, minlength=pieces)).tolist()
    return ["".join(parts[i:j])[:-1] for i, j in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def aligner(a_json: bytes, b_model: bytes) -> Aligner:
    """A worker keeps its tokenizers and pieces from task to task."""
    return Aligner(a_json, b_model)


def _steps(texts: pa.Array) -> Iterator[list[str | None]]:
    step, size = [], 0
    for text in texts:
        step.append(text.as_py())
        size += len(step[-1] or "")
        if size >= STEP_CHARS:
            yield step
            step, size = [], 0
    if step:
        yield step


def _spelt(own: Aligner, pieces: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Which texts both sides spell; empty ones count as such."""
    bad = np.concatenate([[0], np.cumsum(own.sizes[pieces, 3])])
    return bad[begins[1:]] == bad[begins[:-1]]


def linked_pairs(docs: DataFrame, a_json: bytes, b_model: bytes, text_col: str = "text") -> DataFrame:
    """Every linked pair of tokens: pair (a number for both), docs (how many documents link them)
    and best (whether no other token has more for the first one)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, waiting = aligner(a_json, b_model), []
        for texts in chain.from_iterable(_steps(batch.column(0)) for batch in batches):
            pieces, begins = own.pieces(texts)
            doc = np.repeat(np.where(_spelt(own, pieces, begins), np.arange(len(texts)), -1), np.diff(begins))
            known = len(own.groups)
            held = np.unique(doc[doc >= 0] * known + pieces[doc >= 0])
            links, counts = own.links_of(held % known if known else held)
            both = np.unique(np.repeat(held // max(known, 1), counts) << 40 | links)
            waiting.append(np.unique(both & (1 << 40) - 1, return_counts=True))
            if sum(len(pairs) for pairs, _ in waiting) > PENDING:
                waiting = [_added_up(waiting)]
                if len(waiting[0][0]) > PENDING // 2:
                    yield _pair_batch(waiting.pop())
        if waiting:
            yield _pair_batch(_added_up(waiting))

    expose_package(docs.sparkSession)
    pairs = docs.select(text_col).mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    tokens_b = len(aligner(a_json, b_model).b_bytes)
    most = F.max("docs").over(Window.partitionBy(F.floor(F.col("pair") / tokens_b)))
    return pairs.select("pair", "docs", (F.col("docs") == most).alias("best"))


def _added_up(waiting: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, place = np.unique(np.concatenate([p for p, _ in waiting]), return_inverse=True)
    return pairs, np.bincount(place, np.concatenate([n for _, n in waiting]), len(pairs)).astype(np.int64)


def _pair_batch(counted: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in counted], ["pair", "docs"])


def align_tokens(docs: DataFrame, a_json: bytes, b_model: bytes, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, with the alignment of its text.

    n_a, n_b, n_groups and n_links count tokens, groups and links. n_best counts the links whose
    pair is in as many documents as any pair of its first token; count_sum adds up the
    documents of all links. groups holds the token ids as ``a1,a2|b1;a3|b2``, null without tokens.
    """
    pairs = stored(linked_pairs(docs, a_json, b_model, text_col), "token-pairs")
    slices = -(-pairs.count() // SLICE) or 1
    rows = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_best"),
                       F.lit(0).cast("long").alias("count_sum"))
    for i in range(slices):
        known = pairs.where(F.col("pair") % slices == i).orderBy("pair").toArrow()
        found = _aligning(a_json, b_model, *(known[c].to_numpy() for c in ("pair", "docs", "best")))
        rows = rows.withColumn("found", found(F.col("row")[text_col])).select(
            "row", *(f"found.{c}" for c in ("n_a", "n_b", "n_groups", "n_links")),
            *((F.col(c) + F.col(f"found.{c}")).alias(c) for c in ("n_best", "count_sum")), "found.groups")
        if i + 1 < slices:
            rows = stored(rows.select("row", "n_best", "count_sum"), "token-alignment")
    return rows


def _aligning(a_json: bytes, b_model: bytes, pair: np.ndarray, docs: np.ndarray, best: np.ndarray):
    names = [field.split()[0] for field in ALIGNED.split(", ")]

    @F.arrow_udf(ALIGNED)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = aligner(a_json, b_model)
        for step in chain.from_iterable(map(_steps, batches)):
            pieces, begins = own.pieces(step)
            held, place = np.unique(pieces, return_inverse=True)
            links, counts = own.links_of(held)
            at = np.minimum(np.searchsorted(pair, links), max(len(pair) - 1, 0))
            known = pair[at] == links if len(pair) else np.zeros(len(links), bool)
            ends = np.cumsum(counts)
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])
            values = np.stack([*own.sizes[held, :3].T, counts, total(known & best[at] if len(pair) else known),
                               total(np.where(known, docs[at], 0) if len(pair) else known)], 1)[place]
            sums = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(values, 0)])
            spelt = _spelt(own, pieces, begins) & (np.diff(begins) > 0)
            columns = ((sums[begins[1:]] - sums[begins[:-1]]) * spelt[:, None]).T
            text = list(map(own.groups.__getitem__, pieces.tolist()))
            groups = [";".join(text[i:j]) if s else None for i, j, s in zip(begins, begins[1:], spelt)]
            yield pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(groups, pa.string())], names)

    return align
