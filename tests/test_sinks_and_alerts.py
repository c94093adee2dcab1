"""Sinks that must not lose rows, and the live rising-temperature alert past its deadline."""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import duck, same_rows
from sensorkit.plans import sensor_jobs
from sensorkit.sinks.topics import console
from sensorkit.streaming.processors import RisingAlert


def test_console_prints_every_row(spark, capsys):
    console(spark.range(50).selectExpr("id", "CASE WHEN id > 0 THEN id END AS other"), "rows")
    assert capsys.readouterr().out.splitlines() == ["rows> 0,null"] + [f"rows> {i},{i}" for i in range(1, 50)]


class Store:
    """A stand-in for the state store, its timers and the clock."""

    def __init__(self):
        self.value, self.timers, self.now = None, set(), 0
        self.registerTimer, self.deleteTimer = self.timers.add, self.timers.discard

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def getCurrentProcessingTimeInMs(self):
        return self.now


def test_a_fall_after_the_deadline_still_alerts():
    store, alert = Store(), RisingAlert(10_000)
    alert.init(store)
    found = []
    for now, temperature in ((0, 20.0), (10_500, 19.0), (11_000, 21.0), (12_000, 20.0), (30_000, 20.0)):
        store.now = now
        rows = pd.DataFrame({"seq": [now], "temperature": [temperature]})
        found += [r for frame in alert.handleInputRows(("s",), iter([rows]), store) for r in frame.values.tolist()]
    assert found == [["s", pd.Timestamp(10_000, unit="ms"), 20.0]] and not store.timers


@pytest.mark.parametrize("job,sql", [(sensor_jobs.select_sensor_rows_sql, sensor_jobs.SELECT_SENSOR_ROWS_SQL),
                                     (sensor_jobs.group_count_avg_sql, sensor_jobs.GROUP_COUNT_AVG_SQL)])
def test_sql_forms(spark, small_dir, job, sql):
    same_rows([tuple(r) for r in job(spark, small_dir).collect()], duck(small_dir, sql))


def test_described_schema_is_the_stored_one(spark, small_dir):
    assert [tuple(r) for r in sensor_jobs.describe_reading_schema(spark, small_dir).orderBy("position").collect()] == [
        (1, "seq", "bigint"), (2, "id", "string"), (3, "timestamp", "bigint"), (4, "temperature", "double"),
        (5, "proc_time", "timestamp")]


def test_bands_and_warnings_read_the_table_once(spark, small_dir):
    for job in (sensor_jobs.band_union, sensor_jobs.warning_comap):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1
