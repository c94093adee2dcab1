"""Stream jobs fed landed files in several runs with a stop in between must give the batch
results: nothing lost or repeated across batch boundaries or the restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import same_rows
from sensorkit.operators import alerts, changelog, late, rolling, windows
from sensorkit.sources.tables import read_readings, usable_readings
from sensorkit.streaming import jobs, processors
from sensorkit.streaming.runner import appended, latest_updates, run_available
from sensorkit.streaming.sources import landed_table_stream


def _land_parts(readings, folder, parts):
    """Write ``parts`` Parquet files of consecutive seq ranges, one sub-write per part so the
    files land one after another."""
    bounds = readings.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("seq") <= edges[i + 1])
        readings.where(cond).coalesce(1).write.mode("append").parquet(folder)
        yield i


def _two_runs(spark, small_dir, build):
    work = tempfile.mkdtemp(prefix="sensorkit-stream-test-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    readings = read_readings(spark, small_dir)
    steps = _land_parts(readings, landing, 4)
    for _ in range(2):
        next(steps)
        next(steps)
        run_available(build(landed_table_stream(spark, landing, files_per_batch=1), out, ckpt))
    return out


def test_jump_alerts_across_restart(spark, small_dir):
    out = _two_runs(spark, small_dir, jobs.jump_alerts)
    expected = alerts.temp_jump_alert(usable_readings(read_readings(spark, small_dir)))
    same_rows([tuple(r) for r in appended(spark, out, processors.JUMP_ALERT_OUTPUT).collect()],
              [tuple(r) for r in expected.collect()])


def test_count_window_across_restart(spark, small_dir):
    out = _two_runs(spark, small_dir, jobs.count_window_averages)
    expected = windows.count_window_avg(usable_readings(read_readings(spark, small_dir)))
    same_rows([tuple(r) for r in appended(spark, out, processors.COUNT_WINDOW_OUTPUT).collect()],
              [tuple(r) for r in expected.collect()])


def test_changelog_across_restart(spark, small_dir):
    out = _two_runs(spark, small_dir, jobs.retract_changelog)
    expected = changelog.retract_changelog(usable_readings(read_readings(spark, small_dir)))
    same_rows([tuple(r) for r in appended(spark, out, processors.CHANGELOG_OUTPUT).collect()],
              [tuple(r) for r in expected.collect()])


def test_rolling_states_across_restart(spark, small_dir):
    out = appended(spark, _two_runs(spark, small_dir, jobs.rolling_states), processors.ROLLING_STATE_OUTPUT)
    readings = usable_readings(read_readings(spark, small_dir))
    same_rows([tuple(r) for r in out.select("seq", "id", "max_seq", "max_timestamp", "max_temp").collect()],
              [tuple(r) for r in rolling.rolling_extreme_by(readings, "max").collect()])
    same_rows([tuple(r) for r in out.select("seq", "id", "count").collect()],
              [tuple(r) for r in rolling.keyed_running_count(readings).collect()])


def test_update_mode_aggregate(spark, small_dir):
    out = _two_runs(spark, small_dir, jobs.group_count_avg_updates)
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("cnt", T.LongType()),
                           T.StructField("avgTemp", T.DoubleType())])
    expected = usable_readings(read_readings(spark, small_dir)).groupBy("id").agg(
        F.count("id"), F.avg("temperature"))
    same_rows([tuple(r) for r in latest_updates(spark, out, schema, ["id"]).collect()],
              [tuple(r) for r in expected.collect()])


def _write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))


# Made-up text files: empty lines, spaces, a tab, a carriage return, a non-BMP character.
FILES = {
    "a/one.txt": ["hello world", "", "  hello  ", "tab\there", "end\r"],
    "a/two.txt": ["world \U0001F600", "   ", "hello"],
    "b/three.txt": ["", "", "x"],
}


def test_late_windows_across_restart(spark, small_dir):
    """The stream ends with its last windows open; the batch job emits these too."""
    out = _two_runs(spark, small_dir, jobs.late_window_minimums)
    usable = usable_readings(read_readings(spark, small_dir))
    passed = usable.agg(F.max("timestamp")).first()[0] - 3
    expected = late.event_window_min_late(usable).where((F.col("kind") != "on_time") | (F.col("window_end") <= passed))
    got = appended(spark, f"{out}/data", jobs.LATE_WINDOW_OUTPUT)
    same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert {r.kind for r in got.select("kind").distinct().collect()} == {"on_time", "late_update", "too_late"}


def test_timer_log_stream_fires_every_key(spark, small_dir):
    import time

    work = tempfile.mkdtemp(prefix="sensorkit-timer-test-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    readings = usable_readings(read_readings(spark, small_dir))
    readings.coalesce(1).write.parquet(landing)
    query = jobs.timer_log(landed_table_stream(spark, landing, files_per_batch=None), out, ckpt,
                           delay_ms=1000).trigger(processingTime="1 second").start()
    try:
        deadline = time.time() + 120
        keys = readings.select("id").distinct().count()
        while time.time() < deadline:
            time.sleep(2)
            try:
                rows = appended(spark, out, processors.TIMER_LOG_OUTPUT)
                if rows.where("kind = 'timer'").select("id").distinct().count() == keys:
                    break
            except Exception as error:
                if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER" not in str(error):
                    raise
        settle_by = time.time() + 20
        while query.status["isTriggerActive"] and time.time() < settle_by:
            time.sleep(0.05)
    finally:
        query.stop()
    rows = appended(spark, out, processors.TIMER_LOG_OUTPUT)
    elements = rows.where("kind = 'element'")
    assert elements.count() == readings.count()
    assert elements.where(F.col("id_length") != F.length("id")).count() == 0
    assert rows.where("kind = 'timer'").select("id").distinct().count() == keys


def test_history_list_state_across_restart(spark, small_dir):
    from sensorkit.operators.rolling import keyed_history

    out = _two_runs(spark, small_dir, jobs.history_lists)
    final = latest_updates(spark, out, processors.HISTORY_OUTPUT, ["id"])
    expected = keyed_history(usable_readings(read_readings(spark, small_dir)))
    same_rows([(r.id, r.n, r.last_temp) for r in final.collect()],
              [(r.id, r.n, r.temps[-1]) for r in expected.collect()])


def test_map_state_across_restart(spark, small_dir):
    from sensorkit.operators.rolling import keyed_map_state
    from sensorkit.operators.routing import band_split

    banded = band_split(usable_readings(read_readings(spark, small_dir)))
    for clear_each in (False, True):
        out = _two_runs(spark, small_dir, lambda s, o, c: jobs.band_maps(s, o, c, clear_each))
        expected = keyed_map_state(banded, map_key="band", clear_each=clear_each)
        same_rows([tuple(r) for r in appended(spark, out, processors.MAP_STATE_OUTPUT).collect()],
                  [tuple(r) for r in expected.collect()])
