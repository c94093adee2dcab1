"""Ordered per-key scans (running max, counts, previous and next values) that stay parallel
when one key holds a large share of all rows.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one task. With a hot
key that can hold a third of the data, that task would sort a third of the table. The scan
here cuts the order column into ranges ("chunks") of bounded size and works in two levels:

1. Within each ``(key, chunk)`` a window computes the local running values.
2. ``groupBy(key, chunk)`` reduces each chunk to one summary row (partial aggregation keeps
   the exchange small); a window over the small summary table carries the values of all
   earlier chunks of the key, which are joined back and combined with the local values.

The chunk count comes from one cheap aggregate over the order column (min, max, count). The
plan is the same for every number of chunks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorkit.session import shared_dir

CHUNK = "_chunk"
DEFAULT_ROWS_PER_CHUNK = 4_000_000
ROWS_PER_CHUNK_CONF = "sensorkit.scan.rowsPerChunk"


@dataclass(frozen=True)
class Running:
    """One value computed per row from the rows of the same key in scan order.

    kind:
      ``max`` / ``min``: largest / smallest of ``value`` over earlier rows (and this row when
      ``inclusive``); structs compare field by field, so ``struct(temp, seq)`` breaks ties.
      ``sum`` / ``count``: running sum of ``value`` / running number of rows.
      ``lag`` / ``lead``: ``value`` of the previous / next row of the key, null at the ends.
      ``first``: ``value`` of the key's first row.

    With ``whole`` a ``max`` / ``min`` / ``sum`` / ``count`` covers all rows of the key
    instead of the rows up to this one.
    """

    name: str
    kind: str
    value: Column | None = None
    inclusive: bool = True
    whole: bool = False


def rows_per_chunk(df: DataFrame, override: int | None = None) -> int:
    if override:
        return int(override)
    conf = df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_CHUNK


def _frame(w, spec: Running):
    if spec.whole:
        return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if spec.inclusive else -1)


def _local(spec: Running, w) -> Column:
    if spec.kind == "max":
        return F.max(spec.value).over(_frame(w, spec))
    if spec.kind == "min":
        return F.min(spec.value).over(_frame(w, spec))
    if spec.kind == "sum":
        return F.sum(spec.value).over(_frame(w, spec))
    if spec.kind == "count":
        return F.count(F.lit(1)).over(_frame(w, spec))
    if spec.kind == "lag":
        return F.lag(spec.value).over(w)
    if spec.kind == "lead":
        return F.lead(spec.value).over(w)
    if spec.kind == "first":
        return F.first(spec.value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    raise ValueError(f"unknown running kind {spec.kind!r}")


def _summary(spec: Running, order_key: Column) -> Column:
    if spec.kind == "max":
        return F.max(spec.value)
    if spec.kind == "min":
        return F.min(spec.value)
    if spec.kind == "sum":
        return F.sum(spec.value)
    if spec.kind == "count":
        return F.count(F.lit(1))
    if spec.kind == "lag":
        return F.max_by(spec.value, order_key)
    if spec.kind in ("lead", "first"):
        return F.min_by(spec.value, order_key)
    raise ValueError(spec.kind)


def _carry(spec: Running, col: str, ws) -> Column:
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    if spec.whole:
        everything = ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        agg = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}[spec.kind]
        return agg(col).over(everything)
    if spec.kind == "max":
        return F.max(col).over(before)
    if spec.kind == "min":
        return F.min(col).over(before)
    if spec.kind in ("sum", "count"):
        return F.sum(col).over(before)
    if spec.kind == "lag":
        return F.lag(col).over(ws)
    if spec.kind == "lead":
        return F.lead(col).over(ws)
    if spec.kind == "first":
        return F.first(col).over(ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    raise ValueError(spec.kind)


def _combine(spec: Running, local: Column, carry: Column, first_in_chunk: Column,
             last_in_chunk: Column) -> Column:
    if spec.whole:
        return carry
    if spec.kind == "max":
        return F.greatest(local, carry)
    if spec.kind == "min":
        return F.least(local, carry)
    if spec.kind == "sum":
        return F.when(local.isNull(), carry).when(carry.isNull(), local).otherwise(local + carry)
    if spec.kind == "count":
        return local + F.coalesce(carry, F.lit(0))
    if spec.kind == "lag":
        return F.when(first_in_chunk, carry).otherwise(local)
    if spec.kind == "lead":
        return F.when(last_in_chunk, carry).otherwise(local)
    if spec.kind == "first":
        return carry
    raise ValueError(spec.kind)


@dataclass(frozen=True)
class Chunking:
    """Ranges of the numeric column ``column``: chunk = (column - low) div width."""

    column: str
    low: int
    width: int
    count: int

    def expr(self) -> Column:
        offset = (F.col(self.column) - F.lit(self.low)).cast("double")
        return F.floor(offset / F.lit(float(self.width))).cast("long")


def plan_chunks(df: DataFrame, column: str, rows: int | None = None) -> Chunking:
    """Choose chunk ranges so that a chunk holds about ``rows`` rows on average."""
    target = rows_per_chunk(df, rows)
    low, high, n = df.agg(F.min(column), F.max(column), F.count(F.lit(1))).first()
    if not n or low is None:
        return Chunking(column, 0, 1, 1)
    count = max(1, math.ceil(n / target))
    span = int(high) - int(low) + 1
    width = max(1, math.ceil(span / count))
    return Chunking(column, int(low), width, math.ceil(span / width))


def keyed_scan(df: DataFrame, keys: list[str], order: list[str], specs: list[Running],
               chunking: Chunking | None = None, rows: int | None = None) -> DataFrame:
    """Add one column per ``Running`` spec, computed per ``keys`` in ``order``.

    ``order`` must be unique within a key for lag, lead and tie-free running values. The
    first order column must be numeric; it defines the chunk ranges.
    """
    if chunking is None:
        chunking = plan_chunks(df, order[0], rows)
    order_cols = [F.col(c) for c in order]
    # Keys are replaced by (value or a typed default, is-null flag) so that null keys stay one
    # group while every partitioning column is non-null: the window, the summary and the
    # join then share one hash partitioning and the large side is shuffled once.
    dfc = df.withColumn(CHUNK, chunking.expr())
    part = []
    for i, k in enumerate(keys):
        dfc = (dfc.withColumn(f"_kv{i}", F.coalesce(F.col(k), _default(df.schema[k].dataType)))
               .withColumn(f"_kn{i}", F.col(k).isNull()))
        part += [f"_kv{i}", f"_kn{i}"]
    group = list(part)
    part.append(CHUNK)
    wl = Window.partitionBy(*part).orderBy(*order_cols)
    local = dfc.select(
        "*",
        *[_local(s, wl).alias(f"_l_{s.name}") for s in specs],
        F.lag(F.lit(True)).over(wl).isNull().alias("_first_in_chunk"),
        F.lead(F.lit(True)).over(wl).isNull().alias("_last_in_chunk"),
    )
    order_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    summary = dfc.groupBy(*part).agg(*[_summary(s, order_key).alias(f"_s_{s.name}") for s in specs])
    ws = Window.partitionBy(*group).orderBy(CHUNK) if group else Window.orderBy(CHUNK)
    carry = summary.select(*part, *[_carry(s, f"_s_{s.name}", ws).alias(f"_c_{s.name}") for s in specs])
    joined = local.join(carry, part, "left")
    return joined.select(
        *df.columns,
        *[_combine(s, F.col(f"_l_{s.name}"), F.col(f"_c_{s.name}"), F.col("_first_in_chunk"),
                   F.col("_last_in_chunk")).alias(s.name) for s in specs],
    )


def _default(data_type: T.DataType) -> Column:
    """A non-null stand-in of the given type (only paired with an is-null flag)."""
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, T.BinaryType):
        return F.lit(bytearray())
    if isinstance(data_type, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast(data_type)
    raise TypeError(f"unsupported key type {data_type.simpleString()}")


def global_rank(df: DataFrame, order: list[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in ``order`` over the whole DataFrame, in parallel.

    Rows are range-partitioned and sorted on ``order``; the row's position inside its partition
    comes from ``monotonically_increasing_id`` (partition index in the upper bits, position in
    the lower 33). The ranged rows are checkpointed, so that positions and counts come from the
    same partitions. Each partition counts its rows, and the small table of counts (one row per
    partition, so its size is bounded by the partition count) is broadcast as offsets.
    """
    shared_dir(df.sparkSession)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).alias(name)))
