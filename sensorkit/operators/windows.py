"""Keyed time, session and count windows.

Time windows are tumbling, half-open ``[start, start + size)`` and aligned to the epoch.
Grouped window aggregates are partial on the map side, so a hot key costs one small partial
row per task and window instead of a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.plans.scan import Running, keyed_scan, plan_chunks, rows_per_chunk


def epoch_window_start(seconds: Column, size: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``seconds`` (negative times too)."""
    return seconds - F.pmod(seconds, F.lit(size))


def proc_time_windows(df: DataFrame, size: str = "15 seconds", key: str = "id", clock: str = "proc_time",
                      *aggs: Column) -> DataFrame:
    """Group rows by key and processing-time tumbling window and apply ``aggs``.

    Output: key, window_start, window_end, then the aggregates.
    """
    grouped = df.groupBy(key, F.window(clock, size).alias("_w")).agg(*aggs)
    names = [c for c in grouped.columns if c not in (key, "_w")]
    return grouped.select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *names)


def tumble_count(df: DataFrame, size: str = "15 seconds", key: str = "id", clock: str = "proc_time") -> DataFrame:
    """Rows per key and processing-time window (incremental: a count per partial)."""
    return proc_time_windows(df, size, key, clock, F.count(F.lit(1)).alias("count"))


def tumble_full_window(df: DataFrame, size: str = "15 seconds", key: str = "id", clock: str = "proc_time") -> DataFrame:
    """(key, window end in epoch milliseconds, row count) per processing-time window."""
    counted = tumble_count(df, size, key, clock)
    return counted.select(key, F.unix_millis("window_end").alias("window_end_ms"),
                          F.col("count").cast("int").alias("count"))


def tumble_sum(df: DataFrame, size: str = "15 seconds", key: str = "id", clock: str = "proc_time",
               value: str = "temperature", order: str = "seq", first_of: str = "timestamp") -> DataFrame:
    """Sum of ``value`` per window; ``first_of`` taken from the window's earliest row."""
    return proc_time_windows(df, size, key, clock, F.min_by(first_of, order).alias(first_of),
                             F.sum(value).alias(value))


def event_tumble_stats(df: DataFrame, size: int = 15, key: str = "id", time: str = "timestamp",
                       value: str = "temperature") -> DataFrame:
    """count, min, max and mean of ``value`` per key and event-time window (epoch seconds)."""
    start = epoch_window_start(F.col(time), size)
    return (df.groupBy(key, start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("count"), F.min(value).alias("min_temp"),
                 F.max(value).alias("max_temp"), F.avg(value).alias("avg_temp"))
            .select(key, "window_start", (F.col("window_start") + size).alias("window_end"),
                    "count", "min_temp", "max_temp", "avg_temp"))


def event_window_min(df: DataFrame, size: int = 15, key: str = "id", time: str = "timestamp",
                     value: str = "temperature", order: str = "seq") -> DataFrame:
    """Coldest row per key and event-time window over all rows, ties to the earliest; with count."""
    start = epoch_window_start(F.col(time), size)
    coldest = F.min(F.struct(F.col(value).alias("v"), F.col(order).alias("o"), F.col(time).alias("t")))
    return (df.groupBy(key, start.alias("window_start"))
            .agg(coldest.alias("_m"), F.count(F.lit(1)).alias("count"))
            .select(key, "window_start", (F.col("window_start") + size).alias("window_end"),
                    F.col("_m.o").alias(order), F.col("_m.t").alias(time), F.col("_m.v").alias(value), "count"))


def session_windows(df: DataFrame, gap: int = 60, key: str = "id", time: str = "timestamp") -> DataFrame:
    """Event-time sessions per key: runs whose consecutive times differ by at most ``gap``.

    Output: key, session_start (first time), session_end (last time + gap), count.
    Times within one ``gap``-long slot always share a session, so rows are first counted per
    key and slot; sessions are then cut between slots, of which a key has no more than its
    time span holds, however many rows it has.
    """
    slots = df.groupBy(key, epoch_window_start(F.col(time), gap).alias("_slot")).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_slot")
    pause = F.col("_first") - F.lag("_last").over(w)
    starts = slots.withColumn("_start", F.when(pause.isNull() | (pause > gap), F.col("_first")))
    return (starts.withColumn("session_start", F.max("_start").over(w))
            .groupBy(key, "session_start").agg(F.max("_last").alias("_end"), F.sum("_n").alias("count"))
            .select(key, "session_start", (F.col("_end") + gap).alias("session_end"), "count"))


def count_window_avg(df: DataFrame, size: int = 10, slide: int = 2, key: str = "id", order: str = "seq",
                     value: str = "temperature", rows: int | None = None, block: int | None = None) -> DataFrame:
    """On every ``slide``-th row of a key, the mean of its last ``size`` (or fewer) rows.

    Rows are numbered per key by a keyed scan. For a bounded window per task, positions are
    cut into blocks of ``block`` rows; the last ``size - 1`` rows of a block are also copied
    into the next block so every window is complete inside one block. Output: order, key, avg_temp.
    """
    chunks = plan_chunks(df, order, rows)
    numbered = keyed_scan(df, [key], [order], [Running("_k", "count")], chunking=chunks)
    b = max(size, block or rows_per_chunk(df, rows))
    own = F.floor((F.col("_k") - 1) / F.lit(b)).cast("long")
    halo = ((F.col("_k") - 1) % b) >= (b - (size - 1))
    blocks = numbered.select(order, key, value, "_k",
                             F.explode(F.when(halo, F.array(own, own + 1)).otherwise(F.array(own))).alias("_b"),
                             own.alias("_own"))
    w = Window.partitionBy(key, "_b").orderBy("_k").rowsBetween(-(size - 1), Window.currentRow)
    return (blocks.select(order, key, "_k", "_b", "_own", F.avg(value).over(w).alias("avg_temp"))
            .where((F.col("_b") == F.col("_own")) & (F.col("_k") % slide == 0))
            .select(order, key, "avg_temp"))


def high_episodes(df: DataFrame, threshold: float = 30.0, key: str = "id", time: str = "timestamp", order: str = "seq",
                  value: str = "temperature", rows: int | None = None) -> DataFrame:
    """Stretches in which a key's values stay above ``threshold``, in event-time order.

    An episode's rows share the number of lower rows before them, so a keyed scan and one
    aggregate find all episodes, however long they are. Output: first_seq, key, start_time,
    end_time, readings, max_temp.
    """
    high = F.col(value) > threshold
    numbered = keyed_scan(df, [key], [time, order], [Running("_lows", "sum", F.when(high, 0).otherwise(1))], rows=rows)
    return numbered.where(high).groupBy(key, "_lows").agg(
        F.min_by(order, F.struct(time, order)).alias("first_seq"), F.min(time).alias("start_time"),
        F.max(time).alias("end_time"), F.count("*").alias("readings"), F.max(value).alias("max_temp")).select(
        "first_seq", key, "start_time", "end_time", "readings", "max_temp")
