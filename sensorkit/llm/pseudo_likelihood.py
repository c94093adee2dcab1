"""Language-model scores by masked pseudo-likelihood.

A small network predicts each token from the two tokens before and the two after it. The
summed log-probabilities of a text's own words are its score. The network's tokens are the most
frequent words of the corpus and classes of other words by their ending. A word of such a class
has the class's probability times its own share of the class after the word before it. The shares
come from exact counts of all words of the corpus, by the ending of the word before, which stay a Spark table.
Scoring tasks hold the shares of its commoner words, and only the others are joined with it.

Training uses every document: each task trains a copy of the network on its own texts, and
the copies are averaged, weighted by the number of tokens they saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.tables import stored
from sensorkit.llm.words import hashed_words, joined, mixed, steps
from sensorkit.session import expose_package

AROUND = (-2, -1, 1, 2)
ENDINGS = 32
FIRST = ENDINGS  # stands for the ending of the word before, where a text begins
PRIOR = 20.0  # occurrences of a word that weigh as much as what its whole class follows
BATCH = 8192
BLOCK = 1024  # places whose chances are worked out at once, so that they fit a core's cache
HELD = 500_000  # scoring tasks hold words that make up at least one in so many, so never more words than this


@dataclass
class MaskedModel:
    """Token 0 is the edge of a text, then come the frequent words, then the endings."""

    words: np.ndarray  # sorted hashes of the frequent words
    embed: np.ndarray  # place around the token x token x dimension
    out: np.ndarray  # token x dimension
    bias: np.ndarray

    @classmethod
    def new(cls, words: np.ndarray, dimensions: int, seed: int) -> MaskedModel:
        size = 1 + len(words) + ENDINGS
        draw = np.random.default_rng(seed).normal
        return cls(np.sort(words), draw(0, 0.3, (len(AROUND), size, dimensions)).astype(np.float32),
                   draw(0, 0.3, (size, dimensions)).astype(np.float32), np.zeros(size, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.embed, self.out, self.bias]

    def frequent(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is a token of its own, and its place among them."""
        at = np.searchsorted(self.words, words)
        return (np.r_[self.words, np.uint64(0)][at] == words) & (at < len(self.words)), at

    def tokens(self, found: TextWords) -> tuple[np.ndarray, np.ndarray]:
        """Tokens with two edges around each text, and where the words are."""
        known, at = self.frequent(found.words)
        places = np.arange(len(found.text)) + 2 * found.text + 2
        tokens = np.zeros(len(found.text) + 2 * found.texts + 2, np.int64)
        tokens[places] = np.where(known, at + 1, 1 + len(self.words) + found.ending)
        return tokens, places

    def hidden(self, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.embed[k].take(tokens[places + step], axis=0) for k, step in enumerate(AROUND)))

    def log_chances(self, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the token at each place, given those around it."""
        out = np.empty(len(places))
        for i in range(0, len(places), BLOCK):
            at = places[i:i + BLOCK]
            logits = self.hidden(tokens, at) @ self.out.T
            logits += self.bias
            own = logits[np.arange(len(at)), tokens[at]]
            out[i:i + BLOCK] = own - np.log(np.exp(logits, out=logits).sum(axis=1))
        return out

    def train(self, tokens: np.ndarray, places: np.ndarray, squares: list[np.ndarray], rate: float) -> None:
        """One pass of gradient descent (Adagrad) over the given places."""
        for i in range(0, len(places), BATCH):
            at = places[i:i + BATCH]
            hidden, error = self.hidden(tokens, at), np.empty((len(at), len(self.out)), np.float32)
            for j in range(0, len(at), BLOCK):
                part = error[j:j + BLOCK]
                np.matmul(hidden[j:j + BLOCK], self.out.T, out=part)
                part += self.bias
                np.exp(part, out=part)
                part /= part.sum(axis=1, keepdims=True)
                part[np.arange(len(part)), tokens[at[j:j + BLOCK]]] -= 1
                part /= len(at)
            back = (error @ self.out) * (1 - hidden**2)
            embed = np.empty_like(self.embed)
            for k, step in enumerate(AROUND):
                beside = tokens[at + step]
                for d in range(embed.shape[2]):
                    embed[k, :, d] = np.bincount(beside, back[:, d], embed.shape[1])
            for part, square, slope in zip(self.parts(), squares, (embed, error.T @ hidden, error.sum(axis=0))):
                square += slope**2
                part -= rate * slope / np.sqrt(square + 1e-10)


@dataclass
class LanguageModel:
    network: MaskedModel
    counts: DataFrame  # word, ending, times, after: all words of the corpus


@dataclass
class TextWords:
    """All lower-case words of several texts, in order."""

    words: np.ndarray  # their hashes
    ending: np.ndarray
    before: np.ndarray  # the ending of the word before, or FIRST
    text: np.ndarray  # which text each is in
    texts: int

    @classmethod
    def of(cls, texts) -> TextWords:
        buffer, begins = joined([t.lower() if isinstance(t, str) else None for t in texts])
        found = hashed_words(buffer, begins)
        data = np.frombuffer(buffer, np.uint8)
        ending = (data[found.ends - 1].astype(np.int64) * 31 + data[np.maximum(found.ends - 2, 0)]) % ENDINGS
        text = np.repeat(np.arange(len(texts)), np.diff(found.first))
        before = np.where(np.diff(text, prepend=-1) > 0, FIRST, np.roll(ending, 1))
        return cls(found.hashes, ending, before, text, len(texts))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each lower-case word occurs in all texts: ``word`` (its hash), ``ending``, ``times``, and
    ``after``, which splits the times by the ending of the word before."""

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for step in steps(frames, "text"):
            found = TextWords.of(step["text"].tolist())
            _, at, times = np.unique(mixed(found.words + found.before.astype(np.uint64)), return_index=True,
                                     return_counts=True)
            yield pd.DataFrame({"word": found.words[at].view(np.int64), "ending": found.ending[at],
                                "before": found.before[at], "times": times})

    # Dealt by word once, which serves both groupings.
    return (docs.select(F.col(text_col).alias("text"))
            .mapInPandas(counts, "word long, ending int, before int, times long").repartition("word")
            .groupBy("word", "before").agg(F.min("ending").alias("ending"), F.sum("times").alias("times"))
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("times").alias("times"),
                                 F.map_from_entries(F.collect_list(F.struct("before", "times"))).alias("after")))


def train_masked_model(docs: DataFrame, text_col: str = "text", words: int = 95, dimensions: int = 16,
                       rounds: int = 1, rate: float = 0.1, seed: int = 0) -> LanguageModel:
    """Count all words of ``docs`` and train on all its texts, in ``rounds`` of parallel training and averaging.

    Null and empty texts teach nothing; without any text the model stays as it was drawn.
    """
    expose_package(docs.sparkSession)
    counts = stored(word_counts(docs, text_col), "word-counts")
    frequent = counts.orderBy(F.desc("times"), "word").limit(words).toPandas()["word"]
    model = MaskedModel.new(frequent.to_numpy(np.int64).view(np.uint64), dimensions, seed)
    texts = docs.select(F.col(text_col).alias("text"))
    for _ in range(rounds):
        start = model

        def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = MaskedModel(start.words, *(p.copy() for p in start.parts()))
            squares, seen = [np.zeros_like(p) for p in own.parts()], 0
            for step in steps(frames, "text"):
                tokens, places = own.tokens(TextWords.of(step["text"].tolist()))
                own.train(tokens, np.random.default_rng(seed).permutation(places), squares, rate)
                seen += len(places)
            flat = np.concatenate([p.ravel() for p in own.parts()]).astype(float)
            yield pd.DataFrame({"place": np.arange(len(flat)), "value": flat * seen, "seen": seen})

        mean = (texts.mapInPandas(train, "place int, value double, seen long").groupBy("place")
                .agg(F.try_divide(F.sum("value"), F.sum("seen")).alias("value")).where("value is not null")
                .toPandas().sort_values("place")["value"].to_numpy(np.float32))
        if len(mean):
            cuts = np.cumsum([p.size for p in model.parts()])[:-1]
            model = MaskedModel(model.words, *(m.reshape(p.shape) for m, p in zip(np.split(mean, cuts), model.parts())))
    return LanguageModel(model, counts)


def _classes(rare: DataFrame) -> DataFrame:
    """For each ending and ending before it: ``odds``, one over the part of the class that stands there (null:
    none does), and ``total``, the log of what the weights of its words add up to there.

    Each ending keeps one count for words that the corpus does not have.
    """
    weight = F.col("times") / (F.col("times") + PRIOR)
    spark = rare.sparkSession
    grid = spark.range(ENDINGS).select(F.col("id").cast("int").alias("ending")).crossJoin(
        spark.range(FIRST + 1).select(F.col("id").cast("int").alias("before")))
    whole = rare.groupBy("ending").agg(F.sum("times").alias("all"), F.sum(weight * PRIOR).alias("prior"))
    there = (rare.select("ending", weight.alias("weight"), F.explode("after").alias("before", "here"))
             .groupBy("ending", "before").agg(F.sum("here").alias("here"), F.sum(F.col("weight") * F.col("here")).alias("own")))
    odds = F.col("all") / F.col("here")
    return grid.join(whole, "ending", "left").join(there, ["ending", "before"], "left").select(
        "ending", "before", odds.alias("odds"),
        F.log(F.coalesce(F.col("own") * odds + F.col("prior"), "all", F.lit(0)) + 1).alias("total"))


def _log_share() -> Column:
    """The log-share that a word has of its ending after the ending before it, from its counts and its class.

    A word's weight is its count, times how much likelier it follows the ending before it than its class does.
    """
    times, here = F.coalesce("times", F.lit(0)), F.coalesce(F.try_element_at("after", "before"), F.lit(0))
    likelier = F.coalesce((here * F.col("odds") + PRIOR) / (times + PRIOR), F.lit(1.0))
    return F.log(F.greatest(times, F.lit(1)) * likelier) - F.col("total")


def _held_shares(rare: DataFrame, classes: DataFrame, held: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words that make up at least one in ``held``, and their log-shares after each ending."""
    whole = rare.agg(F.sum("times")).first()[0] or 0
    found = (rare.where(F.col("times") * held >= whole).join(F.broadcast(classes), "ending")
             .groupBy("word").agg(F.sort_array(F.collect_list(F.struct("before", _log_share().alias("share")))).alias("s"))
             .select("word", "s.share").toPandas())
    words = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.array(found["share"].tolist(), float).reshape(-1, FIRST + 1)[order]


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                held: int = HELD) -> DataFrame:
    """Each row's ``doc_id``, ``tokens``, ``log_likelihood`` and ``mean_log_likelihood``.

    ``log_likelihood`` sums the log-probability of every word given those around it. Null
    and empty texts have no tokens, a sum of 0 and a null mean. Words that make up less than one in ``held``
    of the less frequent ones are joined with their counts; the result does not depend on it.
    """
    expose_package(docs.sparkSession)

    network = model.network
    rare = model.counts.where(~F.col("word").isin(network.words.view(np.int64).tolist()))
    classes = stored(_classes(rare), "word-classes")
    words, shares = _held_shares(rare, classes, held)

    @F.arrow_udf("tokens long, log_likelihood double, words array<long>, places array<short>")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for step in steps(iter([pd.DataFrame({"text": texts.to_pandas()})]), "text"):
            found = TextWords.of(step["text"].tolist())
            tokens, places = network.tokens(found)
            chances = network.log_chances(tokens, places)
            less = np.flatnonzero(tokens[places] > len(network.words))
            at = np.searchsorted(words, found.words[less])
            here = np.r_[words, np.uint64(0)][at] == found.words[less]
            here &= at < len(words)
            chances[less[here]] += shares[at[here], found.before[less[here]]]
            others = less[~here]
            ends = pa.array(np.searchsorted(found.text[others], np.arange(len(step) + 1)), pa.int32())
            place = (found.ending * (FIRST + 1) + found.before)[others].astype(np.int16)
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.bincount(found.text, minlength=len(step))),
                pa.array(np.bincount(found.text, chances, len(step))),
                pa.ListArray.from_arrays(ends, found.words[others].view(np.int64)),
                pa.ListArray.from_arrays(ends, place)], ["tokens", "log_likelihood", "words", "places"]))
        return pa.concat_arrays(parts)

    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                                score(text_col).alias("s")).select("row", "doc_id", "s.*"), "text-scores")
    place = (F.col("ending") * (FIRST + 1) + F.col("before")).cast("short")
    others = (scored.select("row", F.inline(F.arrays_zip("words", "places")).alias("word", "place"))
              .join(rare.select("word", "times", "after"), "word", "left")
              .join(F.broadcast(classes.withColumn("place", place)), "place")
              .groupBy("row").agg(F.sum(_log_share()).alias("others")))
    return (scored.select("row", "doc_id", "tokens", "log_likelihood").join(others, "row", "left")
            .select("doc_id", "tokens", (F.col("log_likelihood") + F.coalesce("others", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.expr("log_likelihood / nullif(tokens, 0)")))
