"""Near-duplicates by ProbMinHash signatures, banding and verification.

A text is a bag of shingles (runs of five words) weighted by how often each occurs. Two texts
are linked when the probability Jaccard similarity of their bags is at least 0.8; texts that
links connect form a class.

1. Signatures. Each shingle sends a Poisson process whose rate is its weight to random
   registers; a register keeps its earliest arrival. A shingle stops as soon as its next
   arrival comes after every register's. Two texts agree in a register with a probability
   equal to their similarity.
2. Bands of registers are buckets. Texts that share a bucket are compared by signature, and a
   maximum spanning tree of these similarities is all that leaves the bucket: cutting it at
   any level leaves the same classes as cutting all pairs, with one pair per text instead.
   Large buckets are cut into slices, and every two slices are compared in a task of their own.
3. The pairs are verified on the full texts, and the classes follow from what holds.
4. Where a pair of a tree turns out less similar than estimated, its bucket may hold other
   links between the classes. There, all pairs of texts of different classes are checked: an
   upper bound of the similarity rules most of them out, and the others are verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.components import components
from sensorkit.llm.hash_filter import hash_filter
from sensorkit.llm.tables import shuffle_partitions, stored, text_key
from sensorkit.llm.words import hashed_words, joined, mixed, steps
from sensorkit.session import expose_package

WORDS = 5
BANDS, ROWS = 24, 5  # texts of similarity 0.8 miss each other in all bands once in 14,000 pairs
REGISTERS = BANDS * ROWS
#: Estimates stay within this distance of the similarity, but for one pair in 10,000.
ESTIMATE_ERROR = 0.15
SLICE_ROWS = 2000
#: Slices of the buckets in which all pairs are checked; smaller, as each pair takes longer.
LINK_ROWS = 500
#: Shingles compared at a time.
LINK_SHINGLES = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count, sorted by text and shingle.

    A text of one to four words has one shingle, all its words; an empty text has none.
    """
    words = hashed_words(*joined(texts))
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(text))
    end = words.first[1:][text]
    value = np.zeros(len(text), np.uint64)
    padded = np.r_[words.hashes, np.zeros(WORDS, np.uint64)]
    for k in range(WORDS):
        value = value * _STEP + np.where(place + k < end, padded[k:k + len(text)], np.uint64(0))
    whole = (place + WORDS <= end) | (place == words.first[:-1][text])
    text, value = text[whole], mixed(value[whole])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (value[1:] != value[:-1])][:len(text)])
    return text[new], value[new], np.diff(np.r_[new, len(text)])


def signatures(texts) -> np.ndarray:
    """One row of registers per text; each register names the shingle that arrived first."""
    text, shingle, weight = weighted_shingles(texts)
    first = np.full((len(texts), REGISTERS), np.inf)
    owner = np.zeros((len(texts), REGISTERS), np.uint64)
    flat, names = first.reshape(-1), owner.reshape(-1)
    alone = np.bincount(text, minlength=len(texts))[text] == 1
    owner[text[alone]] = shingle[alone][:, None]  # the only shingle gets every register
    text, shingle, weight = text[~alone], shingle[~alone], weight[~alone]
    time, seed = np.zeros(len(text)), 0
    while len(text):
        seed = (seed + int(_STEP)) % 2**64
        draw = mixed(shingle + np.uint64(seed))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight
        register = text * REGISTERS + (mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(flat, register, time)
        won = flat[register] == time
        names[register[won]] = shingle[won]
        if len(text) > len(texts):
            latest = first.max(axis=1)[text]
        else:
            latest = first[text].max(axis=1)
        going = time < latest
        text, shingle, weight, time = text[going], shingle[going], weight[going], time[going]
    return owner


def similarities(left, right) -> np.ndarray:
    """Probability Jaccard similarity of each two texts; 0 if one of them has no words."""
    pair = np.zeros(len(left))
    (i, a, x), (j, b, y) = weighted_shingles(left), weighted_shingles(right)
    number, shingle = np.r_[i, j], np.r_[a, b]
    order = np.lexsort((shingle, number))
    number, shingle = number[order], shingle[order]
    weight = np.zeros((2, len(order)))
    weight[0, :], weight[1, :] = np.r_[x, 0 * y][order], np.r_[0 * x, y][order]
    new = np.r_[True, (number[1:] != number[:-1]) | (shingle[1:] != shingle[:-1])][:len(order)]
    at = np.flatnonzero(new)
    if not len(at):
        return pair
    number = number[at]
    x, y = np.add.reduceat(weight, at, axis=1)
    with np.errstate(divide="ignore"):
        ratio = y / x
    order = np.lexsort((ratio, number))
    number, x, y, ratio = number[order], x[order], y[order], ratio[order]
    opens = np.r_[True, (number[1:] != number[:-1])]
    group = np.cumsum(opens) - 1
    last = np.r_[np.flatnonzero(opens | np.r_[True, ratio[1:] != ratio[:-1]])[1:], len(x)] - 1
    last = last[np.cumsum(opens | np.r_[True, ratio[1:] != ratio[:-1]]) - 1]  # of rows with the same ratio
    up_x, up_y = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(y)]
    begin = np.flatnonzero(opens)[group]
    end = np.r_[np.flatnonzero(opens)[1:], len(x)][group]
    shared = (x > 0) & (y > 0)
    below, above = up_x[last + 1] - up_x[begin], up_y[end] - up_y[last + 1]
    part = 1 / (below[shared] / x[shared] + above[shared] / y[shared])
    return np.bincount(number[shared], part, len(left))


def _sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for step in steps(frames, "text"):
        owner = signatures(step["text"].tolist())
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(step), BANDS))
        for k in range(ROWS):
            band = mixed(band + owner[:, k::ROWS] * _STEP)
        yield pd.DataFrame({"node": step["node"].to_numpy(), "buckets": list(band.view(np.int64)),
                            "signature": [row.tobytes() for row in (owner >> np.uint64(56)).astype(np.uint8)]})


def _spanning_tree(nodes: np.ndarray, signature: np.ndarray, least: float) -> list[tuple]:
    """Edges of a maximum spanning tree (Prim's algorithm) that are at least ``least`` strong."""
    found, rest = [], np.arange(1, len(nodes))
    best, by = np.full(len(nodes), -1.0), np.zeros(len(nodes), np.int64)
    at = 0
    while len(rest):
        same = (signature[rest] == signature[at]).mean(axis=1)
        nearer = same > best[rest]
        best[rest[nearer]], by[rest[nearer]] = same[nearer], at
        k = best[rest].argmax()
        at = rest[k]
        if best[at] >= least:
            found.append((nodes[at], nodes[by[at]]))
        rest = np.delete(rest, k)
    return found


def _by_bucket(search: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]):
    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by bucket; the last bucket of a frame may go on in the next."""
        kept = None
        for frame in frames:
            frame = frame if kept is None else pd.concat([kept, frame])
            key = frame[["bucket", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
            kept = frame.iloc[starts[-1]:]
            yield search(frame.iloc[:starts[-1]], starts)
        if kept is not None:
            yield search(kept, np.array([0, len(kept)]))
    return found


def _trees(frame: pd.DataFrame, starts: np.ndarray, least: float) -> pd.DataFrame:
    """The spanning trees of buckets that begin at all but the last of ``starts``."""
    nodes = frame["node"].to_numpy()
    signature = np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(-1, REGISTERS)
    size = np.diff(starts)
    two = starts[:-1][size == 2]
    two = two[(signature[two] == signature[two + 1]).mean(axis=1) >= least] if len(two) else two
    found = [(nodes[two], nodes[two + 1])]
    for start, n in zip(starts[:-1][size > 2], size[size > 2]):
        edges = _spanning_tree(nodes[start:start + n], signature[start:start + n], least)
        found.append(tuple(np.array(edges, np.int64).reshape(-1, 2).T))
    a, b = (np.concatenate(side) for side in zip(*found))
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


class _Bags:
    """The shingles of some texts, numbered, to bound the similarity of many pairs at once."""

    def __init__(self, texts):
        text, shingle, self.weight = weighted_shingles(texts)
        names, self.shingle = np.unique(shingle, return_inverse=True)
        self.first = np.searchsorted(text, np.arange(len(texts) + 1))
        self.total = np.bincount(text, self.weight, len(texts))
        self.own = np.zeros(len(names))

    def bounds(self, i: int, others: np.ndarray) -> np.ndarray:
        """At least the similarity of text ``i`` and each other one; equal to it if shared shingles weigh the same."""
        mine = slice(self.first[i], self.first[i + 1])
        self.own[self.shingle[mine]] = self.weight[mine]
        size = self.first[others + 1] - self.first[others]
        turn = np.cumsum(size) // LINK_SHINGLES
        bounds = [self._bounds(i, part) for part in np.split(others, np.flatnonzero(np.diff(turn)) + 1)]
        self.own[self.shingle[mine]] = 0
        return np.concatenate(bounds)

    def _bounds(self, i: int, others: np.ndarray) -> np.ndarray:
        size = self.first[others + 1] - self.first[others]
        pair = np.repeat(np.arange(len(others)), size)
        at = np.arange(len(pair)) + np.repeat(self.first[others] - np.cumsum(size) + size, size)
        x, y = self.own[self.shingle[at]], self.weight[at]
        shared = x > 0
        pair, x, y = pair[shared], x[shared], y[shared]
        both_x, both_y = np.bincount(pair, x, len(others)), np.bincount(pair, y, len(others))
        only_x, only_y = self.total[i] - both_x, self.total[others] - both_y
        least = only_x[pair] / x + only_y[pair] / y + np.maximum(both_x[pair] / x, both_y[pair] / y)
        return np.bincount(pair, 1 / least, len(others))


def _links(frame: pd.DataFrame, starts: np.ndarray, least: float, similarity: float) -> pd.DataFrame:
    """Verified links between texts of different classes, enough to connect all classes that have any.

    Texts may share several buckets; a pair is checked in the first of them only.
    """
    found = [np.zeros((0, 2), np.int64)]
    for start, end in zip(starts[:-1], starts[1:]):
        group = frame.iloc[start:end]
        nodes, classes, own = (group[c].to_numpy() for c in ("node", "class", "own"))
        classes = np.unique(classes, return_inverse=True)[1]
        bucket, across = group["bucket"].iloc[0], group["low"].iloc[0] < group["high"].iloc[0]
        signature = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(-1, REGISTERS)
        buckets = np.stack(group["buckets"].to_numpy())
        texts = group["text"].to_numpy()
        parts = [part["place"].to_numpy() for part in
                 steps(iter([pd.DataFrame({"text": texts, "place": np.arange(len(texts))})]), "text")]
        for left, right in ((a, b) for k, a in enumerate(parts) for b in parts[k:]):
            if (classes[np.r_[left, right]] == classes[left[0]]).all():
                continue
            rows = np.union1d(left, right)
            bags = _Bags(texts[rows].tolist())
            for i in left:
                near = right[(right > i) & (classes[right] != classes[i])]
                near = near[own[near] != own[i]] if across else near
                near = near[(signature[near] == signature[i]).mean(axis=1) >= least]
                near = near[buckets[i][(buckets[near] == buckets[i]).argmax(axis=1)] == bucket]
                if len(near):
                    bounds = bags.bounds(np.searchsorted(rows, i), np.searchsorted(rows, near))
                    near = near[bounds >= similarity - 1e-9]
                if len(near):
                    near = near[_similar([texts[i]] * len(near), texts[near]) >= similarity]
                    found.append(np.c_[np.minimum(nodes[near], nodes[i]), np.maximum(nodes[near], nodes[i])])
                    classes[np.isin(classes, classes[near])] = classes[i]
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _similar(left, right) -> np.ndarray:
    """``similarities``, some pairs at a time."""
    out = [similarities(s["text"].tolist(), s["right"].tolist())
           for s in steps(iter([pd.DataFrame({"text": left, "right": right})]), "text")]
    return np.concatenate(out) if out else np.zeros(0)


def _search(members: DataFrame, signed: DataFrame, slice_rows: int, search) -> DataFrame:
    """The pairs that ``search`` finds among the texts of each bucket, or of every two slices of a large one."""
    shared = (members.groupBy("bucket").count().where("count > 1")
              .select("bucket", F.ceil(F.col("count") / slice_rows).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("node", "bucket"), F.col("slices")).cast("int")
    compared = (members.select("node", "bucket").join(shared, "bucket").withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
                .select("node", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    key = ["bucket", "low", "high"]
    return (compared.join(signed, "node")
            .repartition(shuffle_partitions(members.sparkSession), *key).sortWithinPartitions(*key)
            .mapInPandas(_by_bucket(search), "a long, b long").distinct())


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` and whether their full texts are ``linked``."""
    ended = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), texts)

    @F.pandas_udf("double")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(_similar(left, right), dtype=float)

    return (pairs.join(ended.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(ended.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", (similar("text_a", "text_b") >= similarity).alias("linked")))


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Each of the ``nodes`` with its text."""
    passes = hash_filter(nodes)

    @F.pandas_udf("boolean")
    def maybe_wanted(node: pd.Series) -> pd.Series:
        return pd.Series(passes(node.to_numpy(np.int64).view(np.uint64)))

    return texts.where(maybe_wanted("node")).join(nodes, "node", "left_semi").dropDuplicates(["node"])


def near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each row's ``doc_id``, ``text_key``, ``class_id``, ``class_size`` and ``kept``.

    ``class_id`` is the smallest id of the class and ``kept`` marks the rows that have it, one
    per class if ids are unique; null ids are kept only in a class without any other id.
    Identical texts always share a class, empty ones too (null counts as empty). ``text_key``
    stands for the text. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    expose_package(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(text_key(text_col).alias("node"), text.alias("text"))
    signed = texts.mapInPandas(_sign, "node long, buckets array<long>, signature binary")
    signed = stored(signed.dropDuplicates(["node"]), "signatures")

    members = signed.select("node", F.explode("buckets").alias("bucket"))
    least = similarity - ESTIMATE_ERROR
    pairs = stored(_search(members, signed.select("node", "signature"), slice_rows,
                           partial(_trees, least=least)), "pairs")
    checked = stored(_verified(pairs, texts, similarity), "checked")
    classes = components(checked.where("linked"))

    buckets = signed.select("node", "buckets")
    unsettled = (checked.where("NOT linked").join(buckets.toDF("a", "of_a"), "a").join(buckets.toDF("b", "of_b"), "b")
                 .select(F.explode(F.array_intersect("of_a", "of_b")).alias("bucket")).distinct())
    labelled = members.join(unsettled, "bucket").join(classes, "node", "left").select(
        "node", "bucket", F.coalesce("component", "node").alias("class"))
    split = labelled.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    doubtful = stored(labelled.join(split.where("least < most").select("bucket"), "bucket"), "doubtful")
    nodes = doubtful.select("node", "class").distinct()
    known = signed.join(nodes, "node").join(_texts_of(nodes.select("node"), texts), "node")
    links = stored(_search(doubtful, known, min(slice_rows, LINK_ROWS),
                           partial(_links, least=least, similarity=similarity)), "links")
    if not links.isEmpty():
        classes = components(classes.toDF("a", "b").union(links))

    rows = (docs.select(F.col(id_col).alias("doc_id"), text_key(text_col).alias("text_key"))
            .join(classes, F.col("text_key") == F.col("node"), "left")
            .select("doc_id", "text_key", F.coalesce("component", "text_key").alias("class")))
    sizes = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return (rows.join(sizes, "class")
            .select("doc_id", "text_key", "class_id", "class_size",
                    F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")))
