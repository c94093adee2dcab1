"""Sinks: CSV round trip, refusal of updating results, hash and index writers with stand-in
clients, the upsert merge and idempotent per-batch writes."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from sensorkit.sinks import files


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="sensorkit-sink-test-")


def test_csv_refuses_updating_stream(spark):
    folder = _tmp()
    spark.range(3).write.parquet(os.path.join(folder, "in"))
    stream = spark.readStream.schema("id long").parquet(os.path.join(folder, "in"))
    counts = stream.groupBy((F.col("id") % 2).alias("k")).count()
    with pytest.raises(files.UpdatingResultError):
        files.write_csv(counts, os.path.join(folder, "out"), os.path.join(folder, "ckpt"))
    written = [name for _, _, names in os.walk(os.path.join(folder, "out")) for name in names]
    assert written == []


def _hash_contents(folder):
    table = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as handle:
            for line in handle:
                key, field, value = json.loads(line)
                table[(key, field)] = value
    return table


def test_epoch_writer_replay_adds_nothing(spark):
    folder = _tmp()
    write = files.epoch_writer(folder)
    batch = spark.range(5).withColumnRenamed("id", "x")
    write(batch, 0)
    write(batch, 1)
    write(batch, 1)
    assert spark.read.parquet(folder).count() == 10
