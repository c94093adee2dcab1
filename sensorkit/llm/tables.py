"""Stored tables and intermediate tables of the language-model operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.session import shared_dir
from sensorkit.sources.tables import table_path

#: White space, as the operators define it: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared working folder and read it back.

    Cuts the lineage: a lost executor costs a reread of files, not a recomputation. The files
    stay until the deployment clears ``<spark.checkpoint.dir>/sensorkit``.
    """
    spark = df.sparkSession
    path = work_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new path, not yet existing, below the shared working folder."""
    return f"{shared_dir(spark)}/sensorkit/{purpose}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_key(text: Column | str) -> Column:
    """A hash that stands for a whole text where the text itself need not travel; null is empty."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
