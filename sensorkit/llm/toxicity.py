"""Toxicity by multiple-instance learning: labels mark documents, scores belong to sentences.

A sentence's score is a logistic function of its words and word beginnings. A document is
toxic if at least one sentence is, so its score is the noisy-or of its sentences. Training
compares that score with the document's label, which is enough to learn which sentences
offend; the same model then locates them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.words import hashed_words, joined, steps
from sensorkit.session import expose_package

BUCKETS = 1 << 20
#: Besides whole words, their first 4, 5 and 6 bytes count, which catches inflected forms.
BEGINNINGS = (4, 5, 6)
#: Step size of the training.
RATE = 0.15

# Bytes between words: ASCII other than letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_STOP = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Logits of all sentences, the text each is from, and its first and last byte there."""
        features, sentence, text_of, begin, end = _sentences(texts)
        return (np.bincount(sentence, self.weights[features], len(text_of)) + self.bias,
                text_of, begin, end)

    def scores(self, texts) -> np.ndarray:
        logits, text_of, _, _ = self.sentence_scores(texts)
        return self.noisy_or(logits, text_of, len(texts))

    def noisy_or(self, logits: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
        """Scores of texts from those of their sentences.

        Sentences whose words say nothing count once, not each, so length alone never makes
        a text toxic.
        """
        doubt = np.where(logits > self.bias, np.logaddexp(0, logits), 0)
        return -np.expm1(-np.bincount(text_of, doubt, texts) - np.logaddexp(0, self.bias))


def _sentences(texts):
    """Feature buckets with the sentence of each, and each sentence's text and byte range.

    Every text has at least one sentence, so that empty texts get the model's base score.
    """
    buffer, begins = joined([t.lower() if isinstance(t, str) else None for t in texts])
    words = hashed_words(buffer, begins, _BETWEEN, BEGINNINGS)
    opens = np.zeros(len(buffer) + 1, bool)
    opens[1:] = _STOP[np.frombuffer(buffer, np.uint8)]
    opens[begins[:-1]] = True
    number = np.cumsum(opens) - 1
    used, of_word = np.unique(np.r_[number[begins[:-1]], number[words.starts]], return_inverse=True)
    at = np.flatnonzero(opens)
    until = np.r_[at[1:], len(buffer)]
    text_of = np.searchsorted(begins, at[used], side="right") - 1
    of_word = of_word[len(texts):]
    features = np.concatenate([h >> np.uint64(44) for h in (words.hashes, *words.prefixes)]).astype(np.int64)
    start = begins[text_of]
    return features, np.tile(of_word, 1 + len(BEGINNINGS)), text_of, at[used] - start, until[used] - start


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", max_rows: int = 3000, passes: int = 150,
                         seed: int = 0) -> ToxicityModel:
    """Fit a model on the documents of at most ``max_rows`` labels, picked by a hash of their id.

    Labels are 0 or 1; rows without label or id are not used, a null text counts as empty.
    Without any label of 1 every text scores near 0.
    """
    picked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .where("id is not null and label is not null")
              .orderBy(F.xxhash64("id", F.lit(seed)), "id", "label").limit(max_rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
              .join(F.broadcast(picked), "id").toPandas().sort_values(["id", "text"]))
    return fit(sample["text"].tolist(), sample["label"].to_numpy(), passes)


def fit(texts: list[str], label: np.ndarray, passes: int) -> ToxicityModel:
    """Minimise the cross-entropy of noisy-or scores and labels (Adam, with a pull to zero)."""
    weights = np.zeros(BUCKETS, np.float32)
    if not label.any():
        return ToxicityModel(weights, -12.0)
    parts = [texts[i:i + 500] for i in range(0, len(texts), 500)]
    texts_with = np.zeros(BUCKETS, np.int64)
    for part in parts:
        features, sentence, text_of, _, _ = _sentences(part)
        texts_with += np.bincount(np.unique(features * len(part) + text_of[sentence]) // len(part), minlength=BUCKETS)
    common = texts_with >= 3  # rarer ones can't be told from chance
    kept, count, done = [], 0, 0
    for part in parts:
        features, sentence, text_of, _, _ = _sentences(part)
        keep = common[features]
        kept.append((features[keep].astype(np.int32), sentence[keep] + count, text_of + done))
        count, done = count + len(text_of), done + len(part)
    features, sentence, text_of = (np.concatenate(x) for x in zip(*kept))
    names, features = np.unique(features, return_inverse=True)

    w = np.zeros(len(names) + 1)
    w[-1] = np.log(label.mean() * len(label) / count)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for turn in range(1, passes + 1):
        logits = np.bincount(sentence, w[features], count) + w[-1]
        clean = np.exp(-np.bincount(text_of, np.logaddexp(0, logits), len(label)))
        pull = np.where(label > 0, -clean / np.maximum(1 - clean, 1e-6), 1.0)
        slope = pull[text_of] * np.exp(-np.logaddexp(0, -logits))
        gradient = np.r_[np.bincount(features, slope[sentence], len(names)), slope.sum()] / len(label)
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        w -= RATE * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-6)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - RATE / 10, 0)  # few words carry the label
    weights[names] = np.where(np.abs(w[:-1]) < 0.3, 0, w[:-1])  # else a word repeated often enough offends
    return ToxicityModel(weights, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``score`` (0 to 1) and worst sentence.

    ``worst_sentence`` is the sentence with the highest score and ``worst_score`` that score.
    Null and empty texts get the model's base score and an empty sentence.
    """
    expose_package(docs.sparkSession)

    @F.pandas_udf("score double, worst_score double, worst_sentence string")
    def score(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for step in steps(iter([texts.to_frame("text")]), "text"):
            own = step["text"].tolist()
            logits, text_of, begin, end = model.sentence_scores(own)
            best = np.lexsort((-begin, logits, text_of))
            best = best[np.r_[text_of[best][1:] != text_of[best][:-1], True]]
            worst = [t.lower().encode("utf-8", "replace")[a:b].decode("utf-8", "replace").strip()
                     if isinstance(t, str) else "" for t, a, b in zip(own, begin[best], end[best])]
            parts.append(pd.DataFrame({"score": model.noisy_or(logits, text_of, len(own)),
                                       "worst_score": 1 / (1 + np.exp(-logits[best])), "worst_sentence": worst}))
        return pd.concat(parts)

    return (docs.select(F.struct("*").alias("row")).withColumn("found", score(F.col("row")[text_col]))
            .select("row", "found.*"))
