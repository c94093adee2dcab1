"""Running checkpointed queries to the end of the available input, and reading their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from sensorkit.session import expose_package
from sensorkit.sinks.files import epoch_writer, read_epochs


def to_epochs(stream: DataFrame, output: str, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    """A writer that stores each micro-batch under ``output/_epoch=<id>``, idempotently."""
    expose_package(stream.sparkSession)
    return (stream.writeStream.outputMode(mode).foreachBatch(epoch_writer(output))
            .option("checkpointLocation", checkpoint))


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Process everything available now in as many micro-batches as the source allows, then stop.

    The checkpoint keeps source positions and state, so a later run continues where this one ended.
    A run takes as long as its input needs, unless ``timeout_s`` is given.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"stream did not finish within {timeout_s} s")
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def appended(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """All rows an append-mode query wrote, without the batch column."""
    return read_epochs(spark, output, schema).drop("_epoch")


def latest_updates(spark: SparkSession, output: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The final state of an update-mode query: per key, the row of the latest batch."""
    rows = read_epochs(spark, output, schema)
    others = [f.name for f in schema.fields if f.name not in key]
    last = F.max_by(F.struct(*others), "_epoch")
    return rows.groupBy(*key).agg(last.alias("_s")).select(*key, *[F.col(f"_s.{c}").alias(c) for c in others])
