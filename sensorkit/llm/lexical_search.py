"""Ranked lexical search: the documents that match each query item best, by integer scores.

Terms are runs of digits, letters and characters outside ASCII; only A to Z are lower-cased. Each
document's terms are counted against the vocabulary of the items, and stored. Scores then come
from dense matrix products: tiles of documents with the impact of each term, times the items'
term weights. Only terms that a tile holds take part. A product has at most ``TERMS`` terms, an impact is
at most 10^6, and a weight below 45,000 for any number of rows, so all partial sums stay below 2^53 and
are exact in double precision.

Items are taken in blocks whose weights fit in memory, and each block is held against all documents. A task
keeps its best documents per item, and the best of all tasks are ranked.

Null and empty texts have no terms: such documents are never found, such items find nothing. Equal scores
are ordered by document id, null ids last; repeated documents each count. Items with equal id and
text are one item. Ids are whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.llm.tables import stored
from sensorkit.session import expose_package

#: Documents and terms of a tile, and the most weights (terms times items) of a block of items.
DOCUMENTS, TERMS, WEIGHTS = 512, 2048, 1 << 23

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))

COUNTED = "doc_id long, size long, terms array<int>, times array<int>"
FOUND = "item int, item_id long, doc_id long, score long"


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


@dataclass
class Items:
    """A block of items: their ids, and the terms of each as numbers in the block's vocabulary."""

    ids: list[int | None]
    terms: list[list[int]]
    vocabulary: dict[bytes, int]


def item_blocks(rows: Iterator[tuple[int | None, str | None]]) -> Iterator[Items]:
    """Cut items into blocks with at most ``WEIGHTS`` weights, or of one item."""
    block = Items([], [], {})
    for item_id, text in rows:
        terms = dict.fromkeys(text_terms(text))
        if block.ids and (len(block.ids) + 1) * (len(block.vocabulary) + len(terms)) > WEIGHTS:
            yield block
            block = Items([], [], {})
        block.ids.append(item_id)
        block.terms.append([block.vocabulary.setdefault(term, len(block.vocabulary)) for term in terms])
    if block.ids:
        yield block


def search(docs: DataFrame, items: DataFrame, top: int = 50, doc_id: str = "doc_id", doc_text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents of each item with a score above 0: item_id, rank (from 1), doc_id, score."""
    expose_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(doc_text).alias("text"))
    items = items.select(F.col(item_id).cast("long"), F.col(item_text)).distinct()
    found = [_search_block(docs, block, top) for block in item_blocks(items.toLocalIterator())]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)


def _search_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    counted = stored(docs.mapInArrow(_counter(items.vocabulary), COUNTED), "term-counts")
    rows, total = counted.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    holders = np.zeros(len(items.vocabulary))
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.zeros((len(items.vocabulary), len(items.ids)))
    for item, terms in enumerate(items.terms):
        weights[terms, item] = [math.floor(1000 * math.log((2 * rows + 2) / (2 * holders[t] + 1))) for t in terms]
    found = counted.where("size(terms) > 0").mapInArrow(_searcher(items.ids, weights, rows, total or 1, top), FOUND)
    # Runs of 256 tasks first, so that the last step stays small however many tasks there are.
    found = _best(found.withColumn("run", F.floor(F.spark_partition_id() / 256)), top, "item", "run")
    return _best(found, top, "item").select("item_id", "rank", "doc_id", "score")


def _best(found: DataFrame, top: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _counter(vocabulary: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, times = [], [0], [], []
            for text in batch["text"]:
                own = text_terms(text.as_py())
                counts = Counter(map(vocabulary.get, own))
                counts.pop(None, None)
                sizes.append(len(own))
                terms.extend(counts)
                times.extend(counts.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "size", "terms", "times"])

    return count


def _searcher(ids: list[int | None], weights: np.ndarray, rows: int, total: int, top: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(top, len(ids))
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                tile = batch.slice(at, DOCUMENTS)
                terms, times = tile["terms"], tile["times"].flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(tile)), terms.value_lengths().to_numpy())
                length = 50 + 50 * tile["size"].to_numpy() * rows // total
                impact = 1_000_000_000 * times // (1000 * times + 20 * length[doc])
                best.add(tile["doc_id"], tile_scores(doc, terms.flatten().to_numpy(), impact, len(tile), weights))
        item, doc_id, score = best.rows()
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array([ids[i] for i in item], pa.int64()), doc_id, pa.array(score)],
            ["item", "item_id", "doc_id", "score"])

    return find


def tile_scores(doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int, weights: np.ndarray) -> np.ndarray:
    """Scores of a tile's documents (rows) for all items (columns)."""
    held, column = np.unique(term, return_inverse=True)
    scores = np.zeros((docs, weights.shape[1]), np.int64)
    for at in range(0, len(held), TERMS):
        own = (column >= at) & (column < at + TERMS)
        impacts = np.zeros((docs, min(TERMS, len(held) - at)))
        impacts[doc[own], column[own] - at] = impact[own]
        scores += (impacts @ weights[held[at:at + TERMS]]).astype(np.int64)
    return scores


class Best:
    """The best documents per item so far; ties at the last place go to the smaller id."""

    def __init__(self, top: int, items: int):
        self.top = top
        self.floor = np.ones(items, np.int64)  # a document below can't be among the best
        self.item, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.missing, self.doc_id = np.zeros(0, bool), np.zeros(0, np.int64)

    def add(self, doc_id: pa.Array, scores: np.ndarray) -> None:
        doc, item = np.nonzero(scores >= self.floor)
        if not len(doc):
            return
        missing, ids = doc_id.is_null().to_numpy(zero_copy_only=False), doc_id.fill_null(0).to_numpy()
        columns = [np.concatenate(pair) for pair in (
            (self.item, item), (self.score, scores[doc, item]), (self.missing, missing[doc]), (self.doc_id, ids[doc]))]
        order = np.lexsort((columns[3], columns[2], -columns[1], columns[0]))
        self.item, self.score, self.missing, self.doc_id = (c[order] for c in columns)
        first = np.searchsorted(self.item, self.item)
        place = np.arange(len(order)) - first
        full = place == self.top - 1
        self.floor[self.item[full]] = self.score[full]
        keep = place < self.top
        self.item, self.score, self.missing, self.doc_id = (
            c[keep] for c in (self.item, self.score, self.missing, self.doc_id))

    def rows(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        return self.item, pa.array(self.doc_id, mask=self.missing), self.score
