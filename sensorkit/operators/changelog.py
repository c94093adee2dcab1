"""Updating aggregates emitted as retract changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.plans.scan import Running, keyed_scan


def retract_changelog(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                      rows: int | None = None) -> DataFrame:
    """Per-key count and mean as a retract changelog.

    A key's first row adds (cnt 1, its value). Every later row retracts the previous result
    (is_add false) and adds the new one (is_add true), both carrying the causing row's order.
    Applying the rows in (order, retraction first) order yields the grouped aggregate.
    Output: order, is_add, key, cnt, avgTemp.
    """
    running = keyed_scan(df, [key], [order], [
        Running("_cnt", "count"),
        Running("_sum", "sum", F.col(value)),
        Running("_sum_before", "sum", F.col(value), inclusive=False),
    ], rows=rows)
    cnt = F.col("_cnt").cast("long")
    added = F.struct(F.lit(True).alias("is_add"), cnt.alias("cnt"), (F.col("_sum") / cnt).alias("avgTemp"))
    retracted = F.struct(F.lit(False).alias("is_add"), (cnt - 1).alias("cnt"),
                         (F.col("_sum_before") / (cnt - 1)).alias("avgTemp"))
    pair = F.when(cnt == 1, F.array(added)).otherwise(F.array(retracted, added))
    return (running.select(order, key, F.explode(pair).alias("_r"))
            .select(order, F.col("_r.is_add").alias("is_add"), key, F.col("_r.cnt").alias("cnt"),
                    F.col("_r.avgTemp").alias("avgTemp")))


def apply_changelog(changelog: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """The state a changelog leads to: the last added row per key."""
    adds = changelog.where(F.col("is_add"))
    latest = F.max_by(F.struct(*[c for c in changelog.columns if c not in (key, order, "is_add")]), order)
    return adds.groupBy(key).agg(latest.alias("_s")).select(key, "_s.*")
