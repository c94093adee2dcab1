"""In-memory sources: rows, scalars and text lines given by the caller (small inputs only)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit import schema


def from_elements(spark: SparkSession, values: Iterable, type_name: str = "int") -> DataFrame:
    """Scalars as a one-column DataFrame ``value``."""
    return spark.createDataFrame([(v,) for v in values], f"value {type_name}")


def from_lines(spark: SparkSession, lines: Sequence[str], file: str = "memory") -> DataFrame:
    """Text lines as (file, line_no, line), numbered from 1."""
    return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)], schema.LANDED_LINE)


def readings_frame(spark: SparkSession, rows: Sequence[Sequence], first_seq: int = 1) -> DataFrame:
    """Readings (id, timestamp, temperature) in arrival order, as the readings table: seq
    numbers the rows from ``first_seq`` and proc_time is the event time."""
    data = [(first_seq + i, r[0], int(r[1]), None if r[2] is None else float(r[2])) for i, r in enumerate(rows)]
    frame = spark.createDataFrame(data, "seq long, id string, timestamp long, temperature double")
    return frame.withColumn("proc_time", F.timestamp_seconds("timestamp"))
