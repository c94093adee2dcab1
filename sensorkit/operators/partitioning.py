"""Redistributing rows across partitions.

Each operator reports the partition a row landed in, so its invariants (rows kept, a key in
one partition, balance) can be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def by_key(df: DataFrame, partitions: int, key: str = "id") -> DataFrame:
    """Hash-partition on ``key``: all rows of a key share a partition."""
    return with_partition(df.repartition(partitions, F.col(key)))


def shuffled(df: DataFrame, partitions: int, seed: int = 42, order: str = "seq") -> DataFrame:
    """Spread rows by a hash of (order, seed): random-looking, but the same on every run and
    task retry, unlike a random number generator."""
    return with_partition(df.repartition(partitions, F.col(order), F.lit(seed)))


def rebalanced(df: DataFrame, partitions: int) -> DataFrame:
    """Round-robin redistribution: partition sizes differ by at most the number of input partitions."""
    return with_partition(df.repartition(partitions))


def single(df: DataFrame) -> DataFrame:
    """Everything in one partition, for a small result that needs one global, ordered step.

    Large ordered steps should use ``sensorkit.plans.scan`` instead, which stays parallel.
    """
    return with_partition(df.repartition(1))
