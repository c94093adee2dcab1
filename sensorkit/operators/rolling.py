"""Rolling (running) keyed aggregates: one output row per input row, in arrival order.

Each operator is a keyed prefix scan (see ``sensorkit.plans.scan``), so a hot key is split
into ordered chunks instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.plans.scan import Running, keyed_scan, plan_chunks
from sensorkit.session import shared_dir


def rolling_extreme(df: DataFrame, kind: str = "max", key: str = "id", order: str = "seq",
                    value: str = "temperature", frozen: tuple[str, ...] = ("timestamp",),
                    rows: int | None = None) -> DataFrame:
    """Running max (or min) of ``value`` per key; ``frozen`` columns keep the key's first row.

    Output: order, key, frozen columns, value (the running extreme).
    """
    specs = [Running("_ext", kind, F.col(value))]
    specs += [Running(f"_first_{c}", "first", F.col(c)) for c in frozen]
    out = keyed_scan(df, [key], [order], specs, rows=rows)
    return out.select(order, key, *[F.col(f"_first_{c}").alias(c) for c in frozen],
                      F.col("_ext").alias(value))


def rolling_extreme_by(df: DataFrame, kind: str = "max", key: str = "id", order: str = "seq",
                       value: str = "temperature", carried: tuple[str, ...] = ("timestamp",),
                       rows: int | None = None) -> DataFrame:
    """For every row, the whole row holding its key's running max (or min) of ``value``.

    Ties go to the earliest row: the max compares ``(value, -order)`` and the min compares
    ``(value, order)``. Output: order, key, ``<kind>_<order>``, carried columns, value.
    """
    tie = -F.col(order) if kind == "max" else F.col(order)
    holder = F.struct(F.col(value).alias("v"), tie.alias("t"), *[F.col(c).alias(c) for c in carried])
    out = keyed_scan(df, [key], [order], [Running("_best", kind, holder)], rows=rows)
    best_order = -F.col("_best.t") if kind == "max" else F.col("_best.t")
    return out.select(order, key, best_order.alias(f"{kind}_{order}"),
                      *[F.col(f"_best.{c}").alias(c) for c in carried], F.col("_best.v").alias(value))


def rolling_reduce(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                   own: tuple[str, ...] = ("timestamp",), rows: int | None = None) -> DataFrame:
    """Running fold keeping the largest ``value`` so far and the latest row's ``own`` columns."""
    out = keyed_scan(df, [key], [order], [Running("_max", "max", F.col(value))], rows=rows)
    return out.select(order, key, *own, F.col("_max").alias(value))


def reduced_state(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                  own: str = "timestamp") -> DataFrame:
    """Final state of ``rolling_reduce`` per key, with the number of rows folded.

    A plain grouped aggregate: partial aggregation on the map side keeps a hot key cheap.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max_by(own, order).alias(own),
        F.max(value).alias(value),
    )


def keyed_running_count(df: DataFrame, key: str = "id", order: str = "seq", name: str = "count",
                        rows: int | None = None) -> DataFrame:
    """How many rows the key has had up to and including this one (1, 2, 3, ...)."""
    out = keyed_scan(df, [key], [order], [Running(name, "count")], rows=rows)
    return out.select(order, key, F.col(name).cast("long").alias(name))


def running_count(df: DataFrame, order: str = "seq", name: str = "count", rows: int | None = None) -> DataFrame:
    """Global running count over ``order``, as a single sequential counter would give.

    Chunks of the order range are counted independently and the small table of chunk counts
    supplies each chunk's offset, so no task sees more than one chunk.
    """
    out = keyed_scan(df, [], [order], [Running(name, "count")], rows=rows)
    return out.select(order, F.col(name).cast("long").alias(name))


def keyed_history(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature") -> DataFrame:
    """Final list state per key: all values in arrival order, with no cap, and the length.

    ``collect_list`` is aggregated partially on the map side; the sort by ``order`` happens
    once per key on the merged list.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return (df.groupBy(key).agg(pairs.alias("_pairs"))
            .select(key, F.size("_pairs").cast("long").alias("n"),
                    F.transform("_pairs", lambda p: p["v"]).alias("temps")))


def keyed_map_state(df: DataFrame, key: str = "id", order: str = "seq", map_key: str = "band",
                    value: str = "temperature", clear_each: bool = True, rows: int | None = None) -> DataFrame:
    """Per-key map state that each row reads at ``map_key``, writes, and optionally clears.

    For every row: ``previous``, the value the map held for the row's ``map_key`` before the
    row (null if absent), and ``entries``, the number of entries after the row. With
    ``clear_each`` the map is emptied after every row, so ``previous`` is always null and
    ``entries`` always 0; without it ``previous`` is the last value written under the same
    map key and ``entries`` the number of distinct map keys written so far.
    """
    if clear_each:
        return df.select(order, key, map_key, value, F.lit(None).cast("double").alias("previous"),
                         F.lit(0).cast("long").alias("entries"))
    chunks = plan_chunks(df, order, rows)
    prev = keyed_scan(df, [key, map_key], [order], [Running("previous", "lag", F.col(value)),
                                                    Running("_nth", "count")], chunking=chunks)
    first_use = F.when(F.col("_nth") == 1, 1).otherwise(0)
    shared_dir(df.sparkSession)
    out = keyed_scan(prev.withColumn("_new", first_use).checkpoint(), [key], [order],
                     [Running("entries", "sum", F.col("_new"))], chunking=chunks)
    return out.select(order, key, map_key, value, "previous", F.col("entries").cast("long").alias("entries"))
