"""File sinks: headerless CSV folders and idempotent per-batch table writes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep values exactly as they are: no trimming, NaN spelled out, nulls empty.
CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "nullValue": "",
}


class UpdatingResultError(ValueError):
    """An updating (aggregated) stream was sent to an append-only sink."""


def write_csv(df: DataFrame, path: str, checkpoint: str | None = None):
    """Write rows as headerless CSV; columns bind by position.

    A batch DataFrame is written at once. A stream is written in append mode, which Spark
    refuses at start, before writing anything, when the stream's result would have to be
    updated (an aggregate without a watermark).
    """
    if not df.isStreaming:
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        return None
    if checkpoint is None:
        raise ValueError("a streaming CSV sink needs a checkpoint folder")
    try:
        return (df.writeStream.format("csv").options(**CSV_OPTIONS).option("path", path)
                .option("checkpointLocation", checkpoint).outputMode("append").start())
    except Exception as error:
        if "append output mode not supported" in str(error).lower() or "aggregation" in str(error).lower():
            raise UpdatingResultError(str(error)) from error
        raise


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV written by ``write_csv`` with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def epoch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each micro-batch to ``path/_epoch=<id>``.

    A replayed batch overwrites its own folder, so retries add nothing. Readers see the
    ``_epoch`` column, which orders the batches.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/_epoch={epoch_id}")

    return write


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything ``epoch_writer`` wrote, with the ``_epoch`` column."""
    full = T.StructType([*schema.fields, T.StructField("_epoch", T.LongType())])
    return spark.read.schema(full).parquet(path)


def write_outputs(outputs: dict[str, DataFrame], path: str, epoch_id: int = 0) -> None:
    """Write each named output to a sink of its own, ``path/<name>``, idempotently per batch."""
    for name, rows in outputs.items():
        epoch_writer(f"{path}/{name}")(rows, epoch_id)


def read_outputs(spark: SparkSession, path: str, schema: T.StructType,
                 names: tuple[str, ...] = ("main", "lowTemp")) -> DataFrame:
    """Everything the sinks hold, with an ``output`` column that names the sink."""
    held = [read_epochs(spark, f"{path}/{name}", schema).drop("_epoch").withColumn("output", F.lit(name))
            for name in names]
    return reduce(DataFrame.unionByName, held)
