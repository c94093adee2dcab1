"""Readers for the stored tables a sensorkit deployment keeps, one Parquet dataset per table.

All readers take the folder that holds the tables and read with an explicit schema, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit import schema
from sensorkit.functions.numbers import is_usable


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings in arrival order: seq, id, timestamp (epoch s), temperature, proc_time."""
    return spark.read.schema(schema.READINGS_TABLE).parquet(table_path(data_dir, "readings"))


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings that pass ingest: temperature neither null nor NaN."""
    return readings.where(is_usable(F.col("temperature")))


def read_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of landed reading files: file, line_no, line (files may be delivered twice)."""
    return spark.read.schema(schema.LANDED_LINE).parquet(table_path(data_dir, "sensor_log"))


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of text files: file, line_no, line."""
    return spark.read.schema(schema.LANDED_LINE).parquet(table_path(data_dir, "text_lines"))


def read_topic(spark: SparkSession, data_dir: str, name: str = "sensor_topic") -> DataFrame:
    """A stored copy of a message topic: partition, offset, ts, key, value."""
    return spark.read.schema(schema.TOPIC_RECORD).parquet(table_path(data_dir, name))


def read_sensor_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed target table of latest temperatures: id (unique), temp."""
    return spark.read.schema(schema.SENSOR_TEMP).parquet(table_path(data_dir, "sensor_temp"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no): a file delivered twice is read once.

    Copies of a (file, line_no) are identical, so any copy may be kept; the aggregate is
    partial on the map side, and a key has at most a few copies, so no group is hot.
    """
    return lines.dropDuplicates(["file", "line_no"])
