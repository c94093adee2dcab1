"""Event-time windows with a bounded-delay watermark, allowed lateness and a late side output.

For a row in window ``[start, end)`` the watermark ``wm`` is the largest event time among
earlier arrivals of all keys, minus the delay (undefined for the first arrival). The row is

- ``on_time`` when ``wm`` is undefined or ``wm < end``: it joins the window's result, which
  is emitted once per (key, window), caused by the window's last on-time row;
- ``late_update`` when ``end <= wm < end + lateness``: the window's result so far (on-time
  rows and late updates up to this row) is emitted again, once per such row;
- ``too_late`` otherwise: the row leaves unchanged on the side output.

Lateness is measured from the window's end, not from the row's own time. The watermark is a
global prefix maximum, computed by the chunked scan so that no task sees the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.operators.windows import epoch_window_start
from sensorkit.plans.scan import Running, keyed_scan

KINDS = ("on_time", "late_update", "too_late")


def classify_lateness(df: DataFrame, size: int = 15, delay: int = 3, lateness: int = 60,
                      order: str = "seq", time: str = "timestamp", rows: int | None = None,
                      latest: int | None = None) -> DataFrame:
    """Add window_start, window_end, watermark and kind to every row. ``latest`` is the largest event
    time that arrived before these rows, if any did."""
    seen = keyed_scan(df, [], [order], [Running("_seen", "max", F.col(time), inclusive=False)], rows=rows)
    if latest is not None:
        seen = seen.withColumn("_seen", F.greatest("_seen", F.lit(latest)))
    start = epoch_window_start(F.col(time), size)
    wm = F.col("_seen") - F.lit(delay)
    end = F.col("window_start") + F.lit(size)
    kind = (F.when(F.col("watermark").isNull() | (F.col("watermark") < F.col("window_end")), F.lit("on_time"))
            .when(F.col("watermark") < F.col("window_end") + F.lit(lateness), F.lit("late_update"))
            .otherwise(F.lit("too_late")))
    return (seen.withColumn("window_start", start).withColumn("window_end", end)
            .withColumn("watermark", wm).drop("_seen").withColumn("kind", kind))


def event_window_min_late(df: DataFrame, size: int = 15, delay: int = 3, lateness: int = 60, key: str = "id",
                          order: str = "seq", time: str = "timestamp", value: str = "temperature",
                          rows: int | None = None) -> DataFrame:
    """Coldest row per key and event-time window, with late updates and too-late rows.

    Output: kind, key, window_start, window_end, at_seq (causing row), and the emitted row's
    order, time and value. Coldest ties go to the earliest row.

    The watermark never falls, so a window's on-time rows all arrive before its first late update.
    """
    return window_results(classify_lateness(df, size, delay, lateness, order, time, rows), key, order, time, value)


def window_results(tagged: DataFrame, key: str = "id", order: str = "seq", time: str = "timestamp",
                   value: str = "temperature", keep: tuple[str, ...] = ()) -> DataFrame:
    """What the rows of ``classify_lateness`` emit, with the causing row's ``keep`` columns.

    A window over (key, event-time window) in arrival order gives every row the running
    minimum of the accepted rows and the whole on-time result. Such a group holds one key's rows
    of one event-time window, so it stays small. Each row then emits at most one output row, so the
    plan is one chain with no branch computed twice.
    """
    cold = F.struct(F.col(value).alias("v"), F.col(order).alias("o"), F.col(time).alias("t"))
    on_time = F.col("kind") == "on_time"
    group = Window.partitionBy(key, "window_start")
    so_far = group.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = tagged.select(
        key, order, time, value, "window_start", "window_end", "kind", *keep,
        F.min(F.when(F.col("kind") != "too_late", cold)).over(so_far).alias("_so_far"),
        F.min(F.when(on_time, cold)).over(group).alias("_on_best"),
        F.max(F.when(on_time, F.col(order))).over(group).alias("_on_last"))
    best = (F.when(on_time & (F.col(order) == F.col("_on_last")), F.col("_on_best"))
            .when(F.col("kind") == "late_update", F.col("_so_far"))
            .when(F.col("kind") == "too_late", cold))
    return (scanned.where(~on_time | (F.col(order) == F.col("_on_last")))
            .select("kind", key, "window_start", "window_end", F.col(order).alias("at_seq"), best.alias("_b"), *keep)
            .select("kind", key, "window_start", "window_end", "at_seq", F.col("_b.o").alias(order),
                    F.col("_b.t").alias(time), F.col("_b.v").alias(value), *keep))


def late_side_output(df: DataFrame, size: int = 15, delay: int = 3, lateness: int = 60, order: str = "seq",
                     time: str = "timestamp", rows: int | None = None) -> DataFrame:
    """The too-late rows, unchanged, as their own output."""
    tagged = classify_lateness(df, size, delay, lateness, order, time, rows)
    return tagged.where(F.col("kind") == "too_late").select(*df.columns)


def late_window_merge(df: DataFrame, size: int = 15, delay: int = 3, lateness: int = 60, key: str = "id",
                      value: str = "temperature", rows: int | None = None) -> DataFrame:
    """The published window minima that change once the too-late rows are merged in.

    Output per such (key, window): window_start, window_end, published_temp (null if the
    window had no accepted row), the corrected minimum, and late_count, its too-late rows.
    """
    tagged = classify_lateness(df, size, delay, lateness, rows=rows)
    late = F.col("kind") == "too_late"
    merged = tagged.groupBy(key, "window_start", "window_end").agg(
        F.min(F.when(~late, F.col(value))).alias("published_temp"), F.min(value).alias(value),
        F.count_if(late).alias("late_count"))
    return merged.where(F.col("published_temp").isNull() | (F.col(value) < F.col("published_temp")))


def watermark_delay_profile(df: DataFrame, size: int = 15, order: str = "seq", time: str = "timestamp",
                            rows: int | None = None) -> DataFrame:
    """How many rows need which watermark delay to count as on time.

    A row's needed delay is the smallest whole number of seconds for which the watermark has
    not passed the end of its window when it arrives. Output per delay that occurs: readings
    and on_time_share, the share of all rows that need this delay or less.
    """
    seen = keyed_scan(df.select(order, time), [], [order],
                      [Running("_seen", "max", F.col(time), inclusive=False)], rows=rows)
    end = epoch_window_start(F.col(time), size) + F.lit(size)
    needed = F.greatest(F.lit(0).cast("long"), F.coalesce(F.col("_seen") - end + 1, F.lit(0)))
    counted = seen.groupBy(needed.alias("delay")).agg(F.count(F.lit(1)).alias("readings"))
    # One row per second of lateness at most, so one ordered window over them stays small.
    upto = Window.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counted.select("delay", "readings",
                          (F.sum("readings").over(upto) / F.sum("readings").over(total)).alias("on_time_share"))
