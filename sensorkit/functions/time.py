"""Event-time and processing-time columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}


def event_time(epoch: Column, unit: str = "s") -> Column:
    """A timestamp from an epoch number in seconds, milliseconds or microseconds."""
    return _UNITS[unit](epoch)


def with_event_time(df: DataFrame, column: str = "timestamp", unit: str = "s", name: str = "event_time",
                    delay: str | None = None) -> DataFrame:
    """Add an event-time column; with ``delay`` it is also declared the watermark column
    (bounded out-of-orderness; ``"0 seconds"`` for ascending times). Batch frames ignore the
    watermark."""
    out = df.withColumn(name, event_time(F.col(column), unit))
    return out.withWatermark(name, delay) if delay else out


def with_processing_time(df: DataFrame, name: str = "pt", arrival: str | None = "proc_time") -> DataFrame:
    """Add a processing-time column: the micro-batch clock on a stream, or the stored
    ``arrival`` column when replaying stored rows."""
    if df.isStreaming or arrival is None:
        return df.withColumn(name, F.current_timestamp())
    return df.withColumn(name, F.col(arrival))
