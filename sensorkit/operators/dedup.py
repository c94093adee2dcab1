"""Removing at-least-once replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrivals(df: DataFrame, same: tuple[str, ...] = ("id", "timestamp", "temperature"),
                   order: str = "seq") -> DataFrame:
    """Keep the earliest arrival (smallest ``order``) among rows equal in ``same``.

    Grouping treats nulls as equal and NaN as equal to NaN. The kept row's columns are taken
    from the row itself, as stored. The aggregate is partial on the map side, so a group of
    many copies is reduced before the exchange, by hashing as long as all columns but those of
    ``same`` have a fixed width.
    """
    texts = [c for c in same if dict(df.dtypes)[c] == "string"]  # equal strings are identical
    first = [F.min_by(c, order).alias(f"_first_{c}") for c in df.columns if c not in texts]
    return (df.groupBy(*same).agg(*first)
            .select(*[F.col(c if c in texts else f"_first_{c}").alias(c) for c in df.columns]))
