"""Find benchmark items in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names inside sentences and units after numbers turn into
typed placeholders, everything else into lower-case words. Documents and items are joined on
the hashes of template windows. Where windows line up, the values behind the placeholders
must fit: one value of the item always stands for one value of the document. Where they don't,
the windows without any changed value still count.

Items without any template window, because they are short or hold little but numbers, names and units (as
arithmetic does), are matched by literal windows instead, as long as the item if it is short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.hash_filter import hash_filter
from sensorkit.llm.tables import stored, text_key
from sensorkit.llm.words import hashed_words, joined, steps
from sensorkit.session import expose_package

WINDOW = 8
#: An item is found where this many windows in a row match (13 words), or half of a shorter item's.
LEAST_WINDOWS = 6
#: Items of fewer words are not looked for: single words and pairs occur anywhere.
LEAST_WORDS = 3
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
         "kilometer kilometers mg g kg oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons "
         "ml cl l liter liters litre litres gallon gallons cup cups s sec second seconds min minute minutes h hr "
         "hour hours day days week weeks month months year years percent mph kmh dollar dollars cent cents usd "
         "euro euros eur c f degree degrees").split()

_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.arange(256)
_DIGIT = (_BYTE >= 0x30) & (_BYTE <= 0x39)
_UPPER = (_BYTE >= 0x41) & (_BYTE <= 0x5A)
_LOWER = (_BYTE >= 0x61) & (_BYTE <= 0x7A) | (_BYTE >= 0x80)
_BETWEEN = ~(_DIGIT | _UPPER | _LOWER)
_STOP = np.isin(_BYTE, list(b".!?:\n"))
_POINT = np.isin(_BYTE, list(b".,"))


def _template_tokens(texts):
    """Words, their template tokens, which are placeholders, and the bytes they are in."""
    buffer, begins = joined(texts)
    raw = np.frombuffer(buffer, np.uint8)
    data = raw + 0x20 * _UPPER[raw].astype(np.uint8)
    if len(raw):
        latin = np.r_[False, raw[:-1] == 0xC3] & (raw >= 0x80) & (raw <= 0x9E) & (raw != 0x97)
        data = data + 0x20 * latin.astype(np.uint8)  # capital letters such as those with accents
        digit = _DIGIT[raw]
        data[_POINT[raw] & np.r_[False, digit[:-1]] & np.r_[digit[1:], False]] = 0xFF  # 1,000.5 is one word
    words = hashed_words(buffer, begins, _BETWEEN, data=data)
    start, end, token = words.starts, words.ends, words.hashes.copy()
    number = _DIGIT[raw[start]]
    stops = np.r_[0, np.cumsum(_STOP[raw])]
    opens = np.ones(len(start), bool)
    opens[1:] = stops[start[1:]] > stops[end[:-1]]
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    capital = _UPPER[raw[start]] | ((raw[start] == 0xC3) & (raw[np.minimum(start + 1, len(raw) - 1)] <= 0x9E))
    name = capital & ~opens & _LOWER[raw[end - 1]]
    unit = np.isin(token, _unit_hashes()) & np.r_[False, number[:-1]][:len(start)] & ~opens
    for kind, which in ((_NAME, name), (_UNIT, unit), (_NUMBER, number)):
        token[which] = kind
    return words, token, name | unit | number, buffer


def _unit_hashes() -> np.ndarray:
    return hashed_words(*joined(UNITS)).hashes


def _rolling(token: np.ndarray, size: int, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window of ``size`` tokens, and whether it lies within one text."""
    count = max(0, len(token) - size + 1)
    value = np.zeros(count, np.uint64)
    for k in range(size):
        value = value * _STEP + token[k:k + count]
    return value, text[:count] == text[len(text) - count:]


def _windows(texts, wanted: Callable[[np.ndarray], np.ndarray], literal: Sequence[int] | None) -> pd.DataFrame:
    """Windows whose hash is ``wanted``: text number, position, hash, slot values, and size if literal (else 0).

    At least half of a template window must be words; placeholders alone say nothing. ``literal`` names
    the sizes of literal windows; without it, only texts without template windows get them.
    """
    words, token, slot, buffer = _template_tokens(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    value, whole = _rolling(token, WINDOW, text)
    slots = np.r_[0, np.cumsum(slot)]
    if len(value):
        whole &= slots[WINDOW:] - slots[:-WINDOW] <= WINDOW // 2
    at = np.flatnonzero(whole)
    own = np.minimum(np.diff(words.first), WINDOW)
    own[text[at]] = 0
    at = at[wanted(value[at])]
    values = [[buffer[words.starts[j]:words.ends[j]].decode("utf-8", "replace") if slot[j] else None
               for j in range(i, i + WINDOW)] for i in at]
    found = [(at, value[at], values, 0)]
    for size in range(LEAST_WORDS, WINDOW + 1) if literal is None else literal:
        value, whole = _rolling(words.hashes, size, text)
        value = value * _STEP + np.uint64(size)
        at = np.flatnonzero(whole & (own[text[:len(value)]] == size) if literal is None else whole)
        at = at[wanted(value[at])]
        found.append((at, value[at], [[]] * len(at), size))
    return pd.concat([pd.DataFrame({
        "text": text[at], "position": at - words.first[text[at]], "window": value.view(np.int64),
        "slots": pd.Series(values, dtype=object), "size": size}) for at, value, values, size in found], ignore_index=True)


def _window_rows(df: DataFrame, keys: str, wanted: Callable[[np.ndarray], np.ndarray],
                 literal: Sequence[int] | None = None) -> DataFrame:
    names = [k.split()[0] for k in keys.split(", ")]

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for step in steps(frames, "text"):
            found = _windows(step["text"].tolist(), wanted, literal)
            own = step[names].iloc[found["text"]].reset_index(drop=True)
            yield pd.concat([own, found[["position", "window", "slots", "size"]]], axis=1)

    return df.mapInPandas(rows, f"{keys}, position long, window long, slots array<string>, size int")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns ``doc_id``, ``text_key``, ``item_id``, ``windows``
    (matching ones), ``item_windows`` and ``changed`` (distinct values that differ in them: 0 for
    a literal copy). Null and empty texts, and items of fewer than three words, match nothing.
    Rows that repeat an id and text count as one document.
    """
    expose_package(docs.sparkSession)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    items = stored(_window_rows(items, "item string", lambda values: np.ones(len(values), bool)), "item-windows")
    literal = [r["size"] for r in items.where("size > 0").select("size").distinct().collect()]  # at most six sizes
    texts = docs.select(F.col(id_col).cast("string").alias("doc"), text_key(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
    found = _window_rows(texts, "doc string, text_key long", hash_filter(items.select("window")), literal)

    lengths = items.groupBy("item").agg(F.countDistinct("position").alias("item_windows"))
    pairs = F.filter(F.arrays_zip(F.col("i.slots").alias("was"), F.col("d.slots").alias("now")), lambda p: p["was"].isNotNull())
    matches = (found.alias("d").join(items.alias("i"), "window")
               .select("doc", "text_key", "item", (F.col("d.position") - F.col("i.position")).alias("shift"),
                       F.col("i.position").alias("position"), pairs.alias("pairs")))
    values = F.array_distinct(F.flatten(F.collect_set("pairs")))
    literal = F.forall("pairs", lambda p: p["was"] == p["now"])
    fits = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda p: p["was"])))
    changed = F.size(F.filter("values", lambda p: p["was"] != p["now"]))
    return (matches.groupBy("doc", "text_key", "item", "shift")
            .agg(F.size(F.collect_set("position")).alias("all"), values.alias("values"),
                 F.size(F.collect_set(F.when(literal, F.col("position")))).alias("literal"))
            .select("doc", "text_key", "item", F.when(fits, F.col("all")).otherwise(F.col("literal")).alias("windows"),
                    F.when(fits, changed).otherwise(0).alias("changed"))
            .join(lengths, "item")
            .where(F.col("windows") >= F.least(F.lit(LEAST_WINDOWS), F.ceil(F.col("item_windows") / 2)))
            .groupBy("doc", "text_key", "item", "item_windows")
            .agg(F.max("windows").cast("long").alias("windows"), F.min("changed").alias("changed"))
            .select(F.col("doc").cast(docs.schema[id_col].dataType).alias("doc_id"), "text_key",
                    F.col("item").cast(benchmark.schema[item_col].dataType).alias("item_id"),
                    "windows", "item_windows", "changed"))
