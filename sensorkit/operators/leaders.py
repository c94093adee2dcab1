"""The highest value of all keys over time, while rows keep changing the keys' values."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.plans.scan import CHUNK, plan_chunks
from sensorkit.session import expose_package

#: The order of rows that only tell a chunk the values known before it.
KNOWN = -(2**63)


def highest_over_time(changes: DataFrame, start: DataFrame, key: str = "id", order: str = "seq",
                      value: str = "value", rows: int | None = None) -> DataFrame:
    """For every row, the highest value that any key has after it, and a key that has it.

    Each row of ``changes`` sets its key's value, so the highest one can fall. ``start`` holds the
    values that keys have before. The order is cut into chunks, one task each. A chunk gets the values with which
    its own keys enter it, and of all keys that rest meanwhile only the highest. Output: order, key, value.
    """
    chunking = plan_chunks(changes, order, rows)
    placed = changes.select(order, key, value).withColumn(CHUNK, chunking.expr())
    lasts = placed.groupBy(key, CHUNK).agg(F.max_by(value, order).alias(value)).unionByName(
        start.select(key, value, F.lit(-1).cast("long").alias(CHUNK)))
    following = F.lead(CHUNK, 1, chunking.count).over(Window.partitionBy(key).orderBy(CHUNK))
    lasts = lasts.withColumn("_next", following)
    entering = lasts.where(F.col("_next") < chunking.count).select(key, value, F.col("_next").alias(CHUNK))
    best = F.max(F.struct(value, key)).alias("_best")
    resting = (lasts.where(F.col("_next") > F.col(CHUNK) + 1).groupBy(CHUNK, "_next").agg(best)
               .select(F.explode(F.sequence(F.col(CHUNK) + 1, F.col("_next") - 1)).alias(CHUNK), "_best.*")
               .groupBy(CHUNK).agg(best).select(f"_best.{key}", f"_best.{value}", CHUNK))
    known = entering.unionByName(resting).select("*", F.lit(KNOWN).alias(order))
    names = [order, key, value]
    expose_package(changes.sparkSession)
    return (placed.unionByName(known).repartition(CHUNK).sortWithinPartitions(CHUNK, order)
            .select(CHUNK, *names).mapInPandas(lambda frames: _leaders(frames, names), placed.select(names).schema))


def _leaders(frames: Iterator[pd.DataFrame], names: list[str]) -> Iterator[pd.DataFrame]:
    """Runs through sorted chunks. The heap may hold values that their keys have lost; they are dropped
    when they come up, and all at once when they outnumber the keys."""
    chunk, values, heap = None, {}, []
    for frame in frames:
        found = []
        for own, order, key, value in zip(*(frame[c].tolist() for c in frame.columns)):
            if own != chunk:
                chunk, values, heap = own, {}, []
            values[key] = value
            heappush(heap, (-value, key))
            if order == KNOWN:
                continue
            while values[heap[0][1]] != -heap[0][0]:
                heappop(heap)
            if len(heap) > 2 * len(values) + 1000:
                heap = [(-v, k) for k, v in values.items()]
                heapify(heap)
            found.append((order, heap[0][1], -heap[0][0]))
        yield pd.DataFrame(found, columns=names)
