"""Staged writers with stand-in services that keep their state as files: nothing is visible before the commit
or after a failed write, and writing again leaves every row once."""

from __future__ import annotations

import json
import os
import shutil
import sys
import tempfile
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sensorkit.session import expose_package
from sensorkit.sinks.staged import HashSnapshot, staged_source


@pytest.fixture(scope="module", autouse=True)
def send_this_module():
    """Workers can't import this file, so its classes travel with the tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    yield
    cloudpickle.unregister_pickle_by_value(sys.modules[__name__])


class Store:
    """A stand-in client for a hash store and a search index: one folder per hash, index or alias."""

    def __init__(self, folder: str):
        self.folder, self.indices = folder, self

    def close(self):
        pass

    def _path(self, name):
        return os.path.join(self.folder, name)

    def _add(self, name, rows):
        if any("broken" in row.values() for row in rows):
            raise ConnectionError("the service has gone")
        os.makedirs(self._path(name), exist_ok=True)
        with open(os.path.join(self._path(name), uuid.uuid4().hex), "w", encoding="utf-8") as out:
            json.dump(rows, out)

    def rows(self, name):
        files = os.listdir(self._path(name)) if os.path.isdir(self._path(name)) else []
        return [row for f in files for row in json.load(open(os.path.join(self._path(name), f), encoding="utf-8"))]

    def hset(self, name, mapping):
        self._add(name, [{"field": field, "value": value} for field, value in mapping.items()])

    def exists(self, name):
        return os.path.isdir(self._path(name))

    def rename(self, old, new):
        self.delete(new)
        os.rename(self._path(old), self._path(new))

    def delete(self, name=None, index=None, ignore_unavailable=True):
        shutil.rmtree(self._path(name or index), ignore_errors=True)

    def bulk(self, index, body):
        lines = [json.loads(line) for line in body.splitlines()]
        self._add(index, [action["index"] | document for action, document in zip(lines[::2], lines[1::2])])
        return {"errors": False, "items": []}

    def create(self, index, ignore):
        os.makedirs(self._path(index), exist_ok=True)

    def refresh(self, index):
        assert self.exists(index)

    def update_aliases(self, body):
        with open(self._path("aliases"), "w", encoding="utf-8") as out:
            json.dump({"name": body["actions"][1]["add"]["index"]}, out)

    def aliased(self):
        if not os.path.exists(self._path("aliases")):
            return None
        return self.rows(json.load(open(self._path("aliases"), encoding="utf-8"))["name"])


@pytest.fixture
def folder(spark):
    expose_package(spark)
    return tempfile.mkdtemp(prefix="sensorkit-staged-test-")


def _temps(spark, n, broken=False):
    rows = spark.range(n, numPartitions=4).select(F.format_string("s%d", "id").alias("id"), F.lit("20.5").alias("temp"))
    return rows.withColumn("temp", F.when(F.col("id") == f"s{n - 1}", "broken").otherwise(F.col("temp"))) if broken else rows


def test_hash_changes_only_with_a_whole_write(spark, folder):
    store = Store(folder)
    spark.dataSource.register(staged_source("temps_hash", HashSnapshot(lambda: Store(folder), "temps")))
    write = lambda rows: rows.write.format("temps_hash").mode("append").save()
    held = lambda: sorted(row["field"] for row in store.rows("temps"))
    with pytest.raises(Exception, match="the service has gone"):
        write(_temps(spark, 40, broken=True))
    assert os.listdir(folder) == []
    for n in (40, 40, 8):
        write(_temps(spark, n))
        assert held() == sorted(f"s{i}" for i in range(n))
    with pytest.raises(Exception, match="the service has gone"):
        write(_temps(spark, 40, broken=True))
    assert len(held()) == 8 and os.listdir(folder) == ["temps"]
    write(_temps(spark, 3).withColumn("temp", F.lit(None).cast("string")))
    assert held() == []
