"""Publishing to message topics and printing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sensorkit.sinks.services import for_each_task


def publish(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Write the ``value`` (and ``key`` if present) column to a Kafka topic.

    Batch frames are written at once; streams need a checkpoint and run until stopped.
    Kafka delivery is at least once, so consumers should tolerate repeats.
    """
    cols = [c for c in ("key", "value") if c in df.columns]
    out = df.selectExpr(*[f"CAST({c} AS STRING) AS {c}" for c in cols])
    if not df.isStreaming:
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return None
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def message_sender(topic: str, make_producer: Callable[[], object]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes the ``value`` column from the executors.

    Each message names its source record (partition:offset) in the header ``source``. A replayed batch
    sends the same messages again, and consumers drop those whose source they have seen.
    """

    def send(batches: Iterator[pa.RecordBatch], producer) -> None:
        for batch in batches:
            for partition, offset, value in zip(*(batch[name].to_pylist() for name in ("partition", "offset", "value"))):
                producer.send(topic, value=value.encode(), headers=[("source", f"{partition}:{offset}".encode())])
            producer.flush()

    def write(messages: DataFrame, epoch_id: int) -> None:
        for_each_task(messages.select("partition", "offset", "value"), make_producer, send)

    return write


def console(df: DataFrame, label: str | None = None):
    """Print every row, or start a console sink for a stream, prefixed with ``label> `` when given.

    Rows reach this process one partition at a time.
    """
    from sensorkit.operators.transforms import print_lines

    lines = print_lines(df, label)
    if not df.isStreaming:
        for row in lines.toLocalIterator():
            print(row.value)
        return None
    return lines.writeStream.format("console").option("truncate", "false").option("numRows", 2**31 - 1).start()
