"""Keyed alerts over readings in arrival order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorkit.plans.scan import Running, keyed_scan, plan_chunks
from sensorkit.session import expose_package, shared_dir

# The rising alert starts every key's "last value" at the smallest positive double, so a first
# reading above 0 counts as a rise and one at or below 0 does not.
SMALLEST_POSITIVE_DOUBLE = 4.9e-324


def temp_jump_alert(df: DataFrame, threshold: float = 10.0, key: str = "id", order: str = "seq",
                    value: str = "temperature", rows: int | None = None) -> DataFrame:
    """Alert when a key's value changes by at least ``threshold`` from its previous row.

    A key's first row never alerts; the previous value always advances. Output: order, key,
    last_temp (previous value), value.
    """
    prev = keyed_scan(df, [key], [order], [Running("last_temp", "lag", F.col(value))], rows=rows)
    jump = F.abs(F.col(value) - F.col("last_temp"))
    return prev.where(F.col("last_temp").isNotNull() & (jump >= F.lit(threshold))).select(
        order, key, "last_temp", value)


def record_highs(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                 rows: int | None = None) -> DataFrame:
    """Rows whose value beats all earlier ones of their key: order, key, record_temp and
    record_seq (the value beaten and the first row that held it), value."""
    held = F.struct(F.col(value).alias("temp"), (-F.col(order)).alias("minus"))
    best = keyed_scan(df, [key], [order], [Running("_best", "max", held, inclusive=False)], rows=rows)
    return best.where(F.col(value) > F.col("_best.temp")).select(
        order, key, F.col("_best.temp").alias("record_temp"), (-F.col("_best.minus")).alias("record_seq"), value)


def records(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature") -> DataFrame:
    """The highest value of each key and the first row that holds it: key, record_temp, record_seq."""
    best = F.max(F.struct(F.col(value).alias("temp"), (-F.col(order)).alias("minus"))).alias("_best")
    return df.groupBy(key).agg(best).select(
        key, F.col("_best.temp").alias("record_temp"), (-F.col("_best.minus")).alias("record_seq"))


def rising_temp_alert(df: DataFrame, interval_seconds: float = 10.0, key: str = "id", order: str = "seq",
                      value: str = "temperature", clock: str = "proc_time",
                      initial: float = SMALLEST_POSITIVE_DOUBLE, rows: int | None = None) -> DataFrame:
    """Alert when a key's value rises and then does not fall for ``interval_seconds`` of clock.

    Per key in ``order``, with ``last`` starting at ``initial`` and an optional deadline:
    a pending deadline earlier than the row's clock fires first, emitting (key, deadline,
    last); then a rise with no deadline pending arms ``clock + interval``, and a fall clears a
    pending deadline; ``last`` always advances. Deadlines pending at the end of input fire.

    Plan: a keyed scan gives each row its previous value and next row's clock, and a second
    one numbers the runs between falls. Every fall clears the deadline, so runs are
    independent and spread a hot key over all tasks. Within a run only rises can arm, and each
    rise is a new highest value, so a run has no more of them than there are distinct values.
    One pass over the sorted rises finds the deadlines that fire; a run's last deadline is
    settled by its final level and the clock of the next run's first row. Output: key,
    alert_time (timestamp), last_temp.
    """
    step = int(round(interval_seconds * 1_000_000))
    shared_dir(df.sparkSession)
    base = df.select(order, key, value, F.unix_micros(F.col(clock)).alias("_c"))
    chunks = plan_chunks(base, order, rows)
    neighbours = keyed_scan(base, [key], [order], [
        Running("_prev", "lag", F.col(value)),
        Running("_next_c", "lead", F.col("_c")),
    ], chunking=chunks)
    prev = F.coalesce(F.col("_prev"), F.lit(initial))
    flagged = neighbours.select(
        order, key, value, "_c", "_next_c", prev.alias("_last_before"),
        (F.col(value) > prev).alias("_rise"),
        F.when(F.col(value) < prev, 1).otherwise(0).alias("_fall"),
    ).checkpoint()
    runs = keyed_scan(flagged, [key], [order], [Running("_run", "sum", F.col("_fall"))], chunking=chunks)
    runs = runs.checkpoint()
    ends = runs.groupBy(key, "_run").agg(F.max_by("_next_c", order).alias("_end_next_c"),
                                         F.max_by(value, order).alias("_level"))
    rises = runs.where("_rise").select(F.col(key).alias("key"), F.col("_run").alias("run"), F.col(order).alias("o"),
                                       F.col("_c").alias("c"), F.col("_last_before").alias("before"))
    expose_package(df.sparkSession)
    deadlines = (rises.repartition("key", "run").sortWithinPartitions("key", "run", "o")
                 .mapInPandas(lambda frames: _deadlines(frames, step),
                              T.StructType([rises.schema["key"], *_DEADLINE.fields]))
                 .select(F.col("key").alias(key), F.col("run").alias("_run"), "deadline", "level"))
    fires = F.col("level").isNotNull() | F.col("_end_next_c").isNull() | (F.col("deadline") < F.col("_end_next_c"))
    return (deadlines.join(ends, [key, "_run"]).where(fires)
            .select(key, F.timestamp_micros("deadline").alias("alert_time"),
                    F.coalesce("level", "_level").alias("last_temp")))


_DEADLINE = T.StructType([T.StructField("run", T.LongType()), T.StructField("deadline", T.LongType()),
                          T.StructField("level", T.DoubleType())])


def _deadlines(frames: Iterator[pd.DataFrame], step: int) -> Iterator[pd.DataFrame]:
    """The deadlines that no earlier one covers, of rises sorted by key, run and order.

    ``level`` is the value when the deadline fired, or null for a run's last deadline, which
    is still pending at its last rise.
    """
    run, pending = None, None
    for frame in frames:
        found = []
        for key, number, clock, before in zip(*(frame[c].tolist() for c in ("key", "run", "c", "before"))):
            if (key, number) != run:
                if run is not None:
                    found.append((*run, pending, None))
                run, pending = (key, number), clock + step
            elif pending < clock:
                found.append((*run, pending, before))
                pending = clock + step
        yield pd.DataFrame(found, columns=["key", "run", "deadline", "level"])
    if run is not None:
        yield pd.DataFrame([(*run, pending, None)], columns=["key", "run", "deadline", "level"])
