"""Exact de-duplication by content sort.

Texts are equal when they are identical after every white-space character is deleted. The
rows are range-partitioned by their normalised text (Spark samples the splitters), sorted on
disk where memory runs short, and each row is compared in full with its neighbour, so equal
texts form runs. The sort key starts with the first characters and a hash of the whole text;
long shared openings therefore do not pile up in one task, and splitters stay small.

A text with more copies than one task's fair share of the rows is not sorted: its copies are
aggregated where they lie, and the one-row result goes back to them. There are fewer such
texts than partitions, which bounds what is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.llm.tables import WHITE_SPACE, shuffle_partitions

HEAD_CHARS = 16


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rows_per_task: int | None = None) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Returns ``row`` (the whole input row), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text). The longest original text stays, then the
    smallest id; null ids come last. A null text counts as empty, and empty texts are equal.
    Of repeated rows exactly one is kept. An empty table gives an empty result.

    ``rows_per_task``: copies of one text beyond this number are aggregated in place. By
    default the number of rows divided by the number of shuffle partitions.
    """
    partitions = shuffle_partitions(docs.sparkSession)
    rows_per_task = rows_per_task or max(1, docs.count() // partitions)
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    rows = docs.select(F.struct("*").alias("row"))
    keyed = rows.select("row", F.xxhash64(_normalised(text)).alias("content"))

    frequent = (keyed.groupBy("content").count()
                .where(F.col("count") > rows_per_task).select("content"))
    frequent = F.broadcast(frequent)  # fewer rows than partitions: each holds a task's share
    order = [F.length(text).desc(), F.col("row")[id_col].asc_nulls_last()]

    return (_sorted_runs(keyed.join(frequent, "content", "left_anti"), text, order, id_col, partitions)
            .unionByName(_frequent_texts(keyed.join(frequent, "content", "left_semi"), text, id_col)))


def _normalised(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE + "+", "")


def _sorted_runs(keyed: DataFrame, text: Column, order: list[Column], id_col: str,
                 partitions: int) -> DataFrame:
    key = ["head", "content"]
    ranged = (keyed.withColumn("head", F.substring(_normalised(text), 1, HEAD_CHARS))
              .repartitionByRange(partitions, *key)
              .withColumn("normalised", _normalised(text)))
    neighbours = Window.partitionBy(*key).orderBy("normalised", *order)
    starts = ~F.col("normalised").eqNullSafe(F.lag("normalised").over(neighbours))
    run = Window.partitionBy(*key, "run").orderBy(*order)
    whole_run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (ranged
            .withColumn("starts", starts.cast("int"))
            .withColumn("run", F.sum("starts").over(neighbours.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("text_sha256", F.sha2(F.encode("normalised", "UTF-8"), 256))
            .select("row",
                    F.first(F.col("row")[id_col]).over(whole_run).alias("keep_id"),
                    F.count(F.lit(1)).over(whole_run).alias("group_size"),
                    (F.row_number().over(run) == 1).alias("kept"),
                    "text_sha256"))


def _frequent_texts(keyed: DataFrame, text: Column, id_col: str) -> DataFrame:
    """The same columns for texts with very many copies, without gathering the copies."""
    ident = F.col("row")[id_col]
    copies = keyed.select("row", _normalised(text).alias("normalised"))
    best = F.min(F.struct((-F.length(text)).alias("chars"), ident.isNull().alias("last"), ident.alias("id")))
    groups = (copies.groupBy("normalised").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
              .select(F.sha2(F.encode("normalised", "UTF-8"), 256).alias("text_sha256"), "group_size", "best"))
    same_id = Window.partitionBy("text_sha256", ident).orderBy(F.length(text).desc())
    return (copies.select("row", F.sha2(F.encode("normalised", "UTF-8"), 256).alias("text_sha256"))
            .join(F.broadcast(groups), "text_sha256")
            .select("row", F.col("best.id").alias("keep_id"), "group_size",
                    (ident.eqNullSafe(F.col("best.id")) & (F.row_number().over(same_id) == 1)).alias("kept"),
                    "text_sha256"))
