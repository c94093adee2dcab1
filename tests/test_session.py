"""The shared working folder: taken from the session and given a fresh subfolder per job."""

from __future__ import annotations

import os

from sensorkit.session import DEFAULT_CONF, new_work_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == configured.rstrip("/")


def test_work_dirs_are_new_and_under_the_shared_dir(spark):
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
    assert os.path.isdir(a.removeprefix("file:"))


def test_defaults_pin_time_zone_and_state_store():
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
    assert DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
