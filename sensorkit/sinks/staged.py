"""Writers whose rows become visible all at once, as Spark data sources.

The tasks of a write fill a place of their own in the target service. The commit publishes it in one step; if
the write fails, that place is discarded, and readers never see part of a result. Register a source
under a name once, then write to it:

    spark.dataSource.register(staged_source("sensor_temps", HashSnapshot(redis_factory(), "sensor_temp")))
    latest.write.format("sensor_temps").mode("append").save()
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Protocol

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from sensorkit.sinks.services import check_bulk


class Target(Protocol):
    """Where staged rows go. A task that is tried again stages its rows again, so staging a row twice must
    leave it once."""

    def stage(self, place: str, batches: Iterator[pa.RecordBatch]) -> None:
        """Called by every task with its rows."""

    def publish(self, place: str) -> None:
        """Called once, after all tasks have staged their rows."""

    def discard(self, place: str) -> None:
        """Called instead of ``publish`` if a task has failed for good."""


class StagedWriter(DataSourceArrowWriter):
    def __init__(self, target: Target):
        self.target, self.place = target, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        self.target.stage(self.place, iterator)
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self.target.publish(self.place)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self.target.discard(self.place)


def staged_source(format_name: str, target: Target) -> type[DataSource]:
    """A data source that writes to ``target``, for ``spark.dataSource.register``."""

    class StagedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def writer(self, schema: T.StructType, overwrite: bool) -> StagedWriter:
            return StagedWriter(target)

    return StagedSource


class HashSnapshot:
    """Replaces the hash ``name`` by the rows' fields and values. Rows without a field or value are left out,
    as a hash can't hold them."""

    def __init__(self, make_client: Callable[[], object], name: str, field: str = "id", value: str = "temp"):
        self.make_client, self.name, self.field, self.value = make_client, name, field, value

    def _staged(self, place: str) -> str:
        return f"{{{self.name}}}:{place}"  # the braces keep both hashes on one node of a cluster

    def stage(self, place: str, batches: Iterator[pa.RecordBatch]) -> None:
        with closing(self.make_client()) as client:
            for batch in batches:
                pairs = zip(batch[self.field].to_pylist(), batch[self.value].to_pylist())
                fields = {field: value for field, value in pairs if field is not None and value is not None}
                if fields:
                    client.hset(self._staged(place), mapping=fields)

    def publish(self, place: str) -> None:
        with closing(self.make_client()) as client:
            if client.exists(self._staged(place)):
                client.rename(self._staged(place), self.name)
            else:
                client.delete(self.name)

    def discard(self, place: str) -> None:
        with closing(self.make_client()) as client:
            client.delete(self._staged(place))


class IndexSnapshot:
    """Indexes the rows of ``sensorkit.sinks.services.bulk_lines`` in a new search index, then lets the alias
    ``name`` point to it. The rows need document ids. Indexes that the alias pointed to before stay."""

    def __init__(self, make_client: Callable[[], object], name: str, batch_size: int = 1000):
        self.make_client, self.name, self.batch_size = make_client, name, batch_size

    def _staged(self, place: str) -> str:
        return f"{self.name}-{place}"

    def stage(self, place: str, batches: Iterator[pa.RecordBatch]) -> None:
        with closing(self.make_client()) as client:
            for batch in batches:
                for at in range(0, len(batch), self.batch_size):
                    lines = batch["lines"].slice(at, self.batch_size).to_pylist()
                    check_bulk(client.bulk(index=self._staged(place), body="\n".join(lines) + "\n"))

    def publish(self, place: str) -> None:
        with closing(self.make_client()) as client:
            client.indices.create(index=self._staged(place), ignore=400)  # exists already unless there were no rows
            client.indices.refresh(index=self._staged(place))
            client.indices.update_aliases(body={"actions": [
                {"remove": {"index": f"{self.name}-*", "alias": self.name, "must_exist": False}},
                {"add": {"index": self._staged(place), "alias": self.name}}]})

    def discard(self, place: str) -> None:
        with closing(self.make_client()) as client:
            client.indices.delete(index=self._staged(place), ignore_unavailable=True)
