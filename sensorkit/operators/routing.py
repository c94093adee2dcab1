"""Routing readings into branches and merging branches back.

Branches are tags plus one filter per branch: Spark evaluates each filter next to the
scan, and a streaming job fans the tagged rows out to one sink per branch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band(value: Column, high: float = 30.0, low: float = 10.0) -> Column:
    """'high' above ``high``, 'middle' in (low, high], 'low' at or below ``low``."""
    return (F.when(value > F.lit(high), F.lit("high"))
            .when(value > F.lit(low), F.lit("middle"))
            .otherwise(F.lit("low")))


def band_split(df: DataFrame, value: str = "temperature", high: float = 30.0, low: float = 10.0,
               name: str = "band") -> DataFrame:
    """Tag every row with its band."""
    return df.withColumn(name, band(F.col(value), high, low))


def band_streams(df: DataFrame, value: str = "temperature", high: float = 30.0,
                 low: float = 10.0) -> dict[str, DataFrame]:
    """Each band as its own DataFrame (one filter each, pushed to the source)."""
    v = F.col(value)
    return {
        "high": df.where(v > F.lit(high)),
        "middle": df.where((v > F.lit(low)) & (v <= F.lit(high))),
        "low": df.where(v <= F.lit(low)),
    }


def side_output(value: Column, threshold: float = 30.0, main: str = "main", side: str = "lowTemp") -> Column:
    """The output a row goes to: ``main`` above the threshold, else the side output."""
    return F.when(value > F.lit(threshold), F.lit(main)).otherwise(F.lit(side))


def side_output_split(df: DataFrame, value: str = "temperature", threshold: float = 30.0,
                      name: str = "output") -> DataFrame:
    return df.withColumn(name, side_output(F.col(value), threshold))


def side_output_streams(df: DataFrame, value: str = "temperature", threshold: float = 30.0) -> dict[str, DataFrame]:
    v = F.col(value)
    return {"main": df.where(v > F.lit(threshold)), "lowTemp": df.where(~(v > F.lit(threshold)))}


def union_all(*frames: DataFrame) -> DataFrame:
    """N-way union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def connect(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two streams of unlike records into one superset schema; nothing is matched."""
    return first.unionByName(second, allowMissingColumns=True)


def warning_comap(df: DataFrame, value: str = "temperature", threshold: float = 30.0,
                  carry: tuple[str, ...] = ("seq", "id")) -> DataFrame:
    """High rows become (…, value, 'high warning'); the rest (…, null, 'normal')."""
    high = F.col(value) > F.lit(threshold)
    return df.select(*carry, F.when(high, F.col(value)).alias(value),
                     F.when(high, F.lit("high warning")).otherwise(F.lit("normal")).alias("status"))


def split_select(df: DataFrame, labels: tuple[str, ...] = ("high", "low"), value: str = "temperature",
                 threshold: float = 30.0, name: str = "label") -> DataFrame:
    """Label rows 'high' (above ``threshold``) or 'low', keep rows whose label is requested."""
    label = F.when(F.col(value) <= F.lit(threshold), F.lit("low")).otherwise(F.lit("high"))
    return df.withColumn(name, label).where(F.col(name).isin(list(labels)))
