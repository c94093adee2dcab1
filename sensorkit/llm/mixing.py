"""Mix sources to target weights by exact word budgets.

Every document gets a pseudo-random key from its id. Within a source the documents are taken
in key order until the source's budget is spent; a budget beyond the source's size takes the
source whole first, once or more. The running word count that finds the cut is a distributed
prefix sum: keys are uniform, so equal key ranges hold equal shares of a source, each range
is summed on its own, and only the range totals are accumulated across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.llm.tables import WHITE_SPACE, shuffle_partitions, stored, text_key

WORD = "[^" + WHITE_SPACE[1:-1] + "]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``, in words.

    ``sizes`` holds ``source`` and ``size``. Sources in code-point order, null last, take the
    weights in turn. Together they share ``share`` times all words, but none gets more than
    ``max_epochs`` times its size; what it cannot use is shared out again by weight. That rule
    has one solution: each target is the smaller of the source's limit and weight x level,
    with one level for all. The level is found from running sums over the sources sorted by
    limit per weight. Only one row per source goes through these steps.
    """
    if share > max_epochs:
        raise ValueError("the share asked for exceeds what all sources may give")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") % len(weights) + 1)
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("turn", (F.row_number().over(in_order) - 1).cast("int"))
            .withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
            .withColumn("wanted", F.sum("source_size").over(whole) * F.lit(float(share)))
            # The level if exactly the sources before this one are at their limits.
            .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level"))).over(whole))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target")))


def mixed_documents(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that a plan of ``mix_sources`` takes, one row each time one is taken.

    Adds ``pass`` (0, 1, ...) to the columns of ``docs``. Where the budget ends within a
    document, its last pass holds only the words that are taken. Documents that are not taken
    at all are left out. Rows that repeat an id and text share one plan.
    """
    own = (plan.dropDuplicates(["doc_id", "text_key"])
           .select(F.struct("doc_id", "text_key", "size", "epochs", "extra_words").alias("plan")))
    passes = F.col("plan.epochs") + (F.col("plan.extra_words") > 0).cast("int")
    cut = (F.col("pass") == F.col("plan.epochs")) & (F.col("plan.extra_words") < F.col("plan.size"))
    pieces = F.regexp_extract_all(F.col("row")[text_col], F.lit(WHITE_SPACE + "*" + WORD), 0)
    begin = F.array_join(F.slice(pieces, 1, F.col("plan.extra_words").cast("int")), "")
    text = F.when(cut, begin).otherwise(F.col("row")[text_col])
    return (docs.select(F.struct("*").alias("row"))
            .join(own, (text_key(F.col("row")[text_col]) == F.col("plan.text_key"))
                  & F.col("row")[id_col].eqNullSafe(F.col("plan.doc_id")))
            .where(passes > 0)
            .withColumn("pass", F.explode(F.sequence(F.lit(0), (passes - 1).cast("int"))))
            .select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns], "pass"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``text_key``, ``source``, ``size`` (words), ``source_size``, ``target`` (of the
    source), ``epochs`` (times the document is taken whole), ``extra_words`` (its first words
    that are taken once more; below ``size`` only where the budget ends within the document)
    and ``taken`` = epochs x size + extra_words. A source's taken words are its target rounded
    down. Null and empty texts have size 0 and take nothing; a null source is a source; rows
    that repeat an id are separate documents. The same input and seed give the same mix.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        text_key(text_col).alias("text_key"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("key")), "mix-sizes")

    ranges = 2 ** max(0, (4 * shuffle_partitions(docs.sparkSession) - 1).bit_length())
    part = F.shiftright("key", 64 - (ranges.bit_length() - 1)) if ranges > 1 else F.lit(0)
    ranged = sizes.withColumn("part", part.cast("long"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy("source", "part").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("s"), F.col("part").alias("p"),
                      F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    targets = source_targets(sizes, weights, share, max_epochs).withColumnRenamed("source", "t")
    within = (Window.partitionBy("source", "part").orderBy("key", "doc_id", "text_key")
              .rowsBetween(Window.unboundedPreceding, 0))
    budget = F.floor("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.expr("floor(target) div source_size")).otherwise(F.lit(0)).cast("long")
    start = F.col("offset") + F.col("through") - F.col("size")
    return (ranged.withColumn("through", F.sum("size").over(within))
            .join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .join(targets, F.col("source").eqNullSafe(F.col("t")))
            .withColumn("epochs", epochs)
            .withColumn("extra_words", F.greatest(F.lit(0), F.least(
                F.col("size"), budget - F.col("epochs") * F.col("source_size") - start)))
            .select("doc_id", "text_key", "source", "size", "source_size", "target", "epochs", "extra_words",
                    (F.col("epochs") * F.col("size") + F.col("extra_words")).alias("taken")))
