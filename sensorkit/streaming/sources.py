"""Stream sources: landed file folders and message topics, always with an explicit schema.

File sources remember the files they have read in the query's checkpoint, so a restarted
query reads only new files, and a file delivered again under the same name is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorkit import schema
from sensorkit.sources.files import raw_lines


def landed_table_stream(spark: SparkSession, folder: str, table_schema: T.StructType = schema.READINGS_TABLE,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files landed in ``folder``, oldest first, ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(table_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def list_many_files(spark: SparkSession) -> None:
    """List folders of many small files with as many tasks as the cluster has cores.

    Spark otherwise starts a task for nearly every file, each time a stream starts or takes a batch. The
    files' hosts are left out, since they only make the lists longer. The settings apply to streams
    built afterwards.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(spark.sparkContext.defaultParallelism))
    spark.conf.set("spark.sql.sources.ignoreDataLocality", "true")


def landed_lines_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files landed in ``folder`` or below it, exactly as stored, with their file.

    Large files are read by several tasks. Jobs that need line numbers add them to each
    micro-batch with ``sensorkit.sources.files.number_lines``.
    """
    list_many_files(spark)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return raw_lines(reader, folder)


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as records with the schema of ``sensorkit.schema.TOPIC_RECORD``.

    With no committed position the query starts at ``starting_offsets``; afterwards the
    offsets live in the checkpoint.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").cast("int").alias("partition"), F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("ts"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def stored_topic_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored copy of a topic (Parquet files of topic records) read as a stream."""
    return landed_table_stream(spark, folder, schema.TOPIC_RECORD, files_per_batch)
