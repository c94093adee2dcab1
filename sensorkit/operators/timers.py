"""Keyed timers replayed over stored readings.

A stream job registers timers while it processes rows; over stored rows the same log can be
computed directly: which timers are registered, which are deleted, and which fire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.functions.text import code_points
from sensorkit.plans.scan import Running, keyed_scan, plan_chunks
from sensorkit.session import shared_dir


def keyed_timer_log(df: DataFrame, delay_ms: int = 5000, key: str = "id", order: str = "seq",
                    clock: str = "proc_time") -> DataFrame:
    """Per row: an 'element' row with the key's length, and a processing-time timer at
    ``clock + delay_ms`` (clock in whole milliseconds, truncated). Timers with equal
    (key, time) collapse into one 'timer' row; every timer fires, including those due after
    the input ends. Output: kind, key, seq, id_length, fire_ms.
    """
    clock_ms = F.floor(F.unix_micros(F.col(clock)) / F.lit(1000)).cast("long")
    elements = df.select(F.lit("element").alias("kind"), key, F.col(order).alias("seq"),
                         code_points(F.col(key)).alias("id_length"), F.lit(None).cast("long").alias("fire_ms"))
    timers = (df.select(key, (clock_ms + F.lit(delay_ms)).alias("fire_ms")).distinct()
              .select(F.lit("timer").alias("kind"), key, F.lit(None).cast("long").alias("seq"),
                      F.lit(None).cast("int").alias("id_length"), "fire_ms"))
    return elements.unionByName(timers)


def event_timer_log(df: DataFrame, delay_s: int = 10, watermark_delay_s: int = 0, key: str = "id",
                    order: str = "seq", time: str = "timestamp", rows: int | None = None) -> DataFrame:
    """Per row, register an event-time timer at ``(time + delay_s)`` seconds (in milliseconds)
    and delete the timer the key stored before, if it is still pending.

    The watermark before a row is the largest event time of earlier rows of all keys minus
    ``watermark_delay_s``. A key's timer fires if the watermark passes it before the key's
    next row arrives (that row's delete then finds nothing), or at the end of input.
    Output: kind ('register', 'delete', 'fire'), key, seq (the registering row for
    'register' and 'fire', the deleting row for 'delete'), timer_ms.
    """
    chunks = plan_chunks(df, order, rows)
    seen = keyed_scan(df, [], [order], [Running("_seen", "max", F.col(time), inclusive=False)], chunking=chunks)
    wm_ms = (F.col("_seen") - F.lit(watermark_delay_s)) * F.lit(1000)
    timer_ms = (F.col(time) + F.lit(delay_s)) * F.lit(1000)
    shared_dir(df.sparkSession)
    base = seen.select(key, order, timer_ms.alias("timer_ms"), wm_ms.alias("_wm_ms")).checkpoint()
    linked = keyed_scan(base, [key], [order], [
        Running("_next_wm_ms", "lead", F.col("_wm_ms")),
        Running("_next_seq", "lead", F.col(order)),
    ], chunking=chunks)
    fired = F.col("_next_seq").isNull() | (F.col("_next_wm_ms") >= F.col("timer_ms"))
    end = F.when(fired, F.struct(F.lit("fire").alias("kind"), F.col(order).alias("seq"))).otherwise(
        F.struct(F.lit("delete").alias("kind"), F.col("_next_seq").alias("seq")))
    steps = F.array(F.struct(F.lit("register").alias("kind"), F.col(order).alias("seq")), end)
    return linked.select(key, "timer_ms", F.explode(steps).alias("_step")).select(
        "_step.kind", key, "_step.seq", "timer_ms")
