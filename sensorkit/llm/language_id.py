"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams (hashed into a fixed table),
followed by a linear softmax. Embeddings and softmax are trained together by stochastic
gradient descent on a bounded sample of labelled rows. Confidence is calibrated on rows kept
out of that training, which also set the level below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.llm.words import joined, steps
from sensorkit.session import expose_package

UNKNOWN = "und"
BUCKETS = 1 << 16
SIZES = (2, 3, 4)

# Bytes as the n-grams see them: ASCII letters in lower case, other ASCII as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 0x20
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bucket x language: embedding times softmax weights
    bias: np.ndarray
    temperature: float
    least_score: float  # texts that score less are rejected

    def logits(self, texts) -> np.ndarray:
        grams, begins = _grams(texts)
        total = np.zeros((len(texts), len(self.languages)), np.float32)
        for bucket in grams:
            for k in range(len(self.languages)):
                total[:, k] += np.add.reduceat(self.scores[k][bucket], begins[:-1])
        return total / (len(SIZES) * np.diff(begins)[:, None]) + self.bias

    def probabilities(self, texts) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _grams(texts) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the n-grams that start at each byte, one array per size."""
    buffer, begins = joined([t.lower() if isinstance(t, str) else None for t in texts])
    data = _FOLD[np.frombuffer(b" " + buffer + b"    ", np.uint8)[:len(buffer) + max(SIZES)]]
    value, out = np.zeros(len(buffer), np.uint32), []
    for k in range(max(SIZES)):
        value = value | (data[k:k + len(buffer)].astype(np.uint32) << np.uint32(8 * k))
        if k + 1 in SIZES:
            out.append((value * np.uint32(2654435761) + np.uint32(k)) >> np.uint32(16))
    return out, begins


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         rows_per_language: int = 600, dimensions: int = 16, epochs: int = 6,
                         rejected_share: float = 0.001, seed: int = 0) -> LanguageModel:
    """Fit a model on at most ``rows_per_language`` labelled rows of each language.

    Rows are picked by a hash of their text, so reruns agree. Rows without text or label are
    not used; without any labelled row the model knows no language. A
    fifth of the sample calibrates: it sets the softmax temperature and the rejection level,
    which all but ``rejected_share`` of it reach. A language likelier than not is never rejected.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = (rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .withColumn("key", F.xxhash64("text", F.lit(seed))))
    pick = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    picked = rows.select("lang", "key").distinct().withColumn("pick", pick).where(F.col("pick") <= rows_per_language)
    sample = (rows.join(F.broadcast(picked), ["lang", "key"]).dropDuplicates(["lang", "key"])
              .toPandas().sort_values(["pick", "lang"]))
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    truth = np.searchsorted(languages, sample["lang"])
    bags = []
    for text in sample["text"]:
        grams = np.concatenate(_grams([text])[0])
        ids, counts = np.unique(grams, return_counts=True)
        bags.append((ids, (counts / len(grams)).astype(np.float32)))

    rng = np.random.default_rng(seed)
    embed = rng.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    out, bias = np.zeros((len(languages), dimensions), np.float32), np.zeros(len(languages), np.float32)
    held = sample["pick"].to_numpy() % 5 == 0
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        rate = np.float32(2.0 * (1 - epoch / epochs))
        for i in rng.permutation(train):
            ids, share = bags[i]
            mean = share @ embed[ids]
            error = _softmax(out @ mean + bias)
            error[truth[i]] -= 1
            step = rate * (error @ out)
            out -= rate * np.outer(error, mean)
            bias -= np.float32(0.01) * rate * error
            embed[ids] -= np.outer(share * np.float32(20), step)

    model = LanguageModel(languages, np.ascontiguousarray((embed @ out.T).T), bias, 1.0, 0.0)
    if held.any():
        logits, right = model.logits(sample["text"][held].tolist()), truth[held]
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(right)), right] + 1e-9).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
        reached = np.quantile(_softmax(logits / model.temperature).max(axis=1), rejected_share)
        model.least_score = float(min(reached, 0.5))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is the likeliest of the model's languages and ``score`` its calibrated
    probability. A text that is null or has no letter gets ``und`` with score 0. ``accepted``
    is false for those, and for scores below the model's rejection level. A model that knows
    no language accepts every text with a letter.
    """
    expose_package(docs.sparkSession)
    text = F.col("row")[text_col]
    rows = docs.select(F.struct("*").alias("row"))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for step in steps(iter([texts.to_frame("text")]), "text"):
            chance = model.probabilities(step["text"].tolist())
            names.append(np.array(model.languages, object)[chance.argmax(axis=1)])
            scores.append(chance.max(axis=1))
        return pd.DataFrame({"lang_pred": np.concatenate(names), "score": np.concatenate(scores).astype(float)})

    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    known = letters & F.lit(bool(model.languages))
    found = predict(text) if model.languages else F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return (rows.withColumn("found", found)
            .select("row", F.when(known, F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(known, F.col("found.score")).otherwise(0.0).alias("score"),
                    (letters & (F.col("found.score") >= model.least_score)).alias("accepted")))
