"""Row-wise maps, flat maps and filters over lines and readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorkit.functions.numbers import integer_text, java_text
from sensorkit.functions.text import code_points, split_dropping_trailing, starts_with


def line_lengths(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Length of each line in code points, spaces and carriage returns counted."""
    return lines.select(*keep, code_points(F.col(line)).alias("length"))


def line_fields(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """One row per comma-separated field (no quoting, no trimming, trailing empties dropped)."""
    return lines.select(*keep, F.posexplode(split_dropping_trailing(F.col(line), ",")).alias("pos", "field"))


def prefix_filter(df: DataFrame, prefix: str = "sensor_1", column: str = "line") -> DataFrame:
    """Rows whose ``column`` begins with ``prefix`` exactly (case-sensitive, no wildcards)."""
    return df.where(starts_with(F.col(column), prefix))


def id_lengths(df: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Each row's id and its length in code points."""
    return df.select(order, key, code_points(F.col(key)).alias("id_length"))


def select_sensor(df: DataFrame, sensor: str, columns: tuple[str, ...] = ("seq", "id", "temperature"),
                  key: str = "id") -> DataFrame:
    """Projection and exact equality filter, in the fluent form."""
    return df.select(*columns).where(F.col(key) == F.lit(sensor))


def reading_text(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """``SensorReading(id=…, timestamp=…, temperature=…)`` with numbers in Java text."""
    return F.concat(F.lit("SensorReading(id="), id_col, F.lit(", timestamp="), integer_text(ts_col),
                    F.lit(", temperature="), java_text(temp_col), F.lit(")"))


def csv_text(*cols: Column) -> Column:
    """A CSV line from columns; doubles in Java text, no quoting."""
    return F.concat_ws(",", *cols)


def print_lines(df: DataFrame, label: str | None = None) -> DataFrame:
    """Rows as text lines, null as ``null``, prefixed ``label> `` when a label is given (the print
    sink's format)."""
    text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns])
    line = F.concat(F.lit(f"{label}> "), text) if label else text
    return df.select(line.alias("value"))
