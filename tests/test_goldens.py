"""Small worked examples with known results: seven sensor lines, four text lines, a
twenty-reading late-data trace and a rising-temperature trace."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorkit.operators import alerts, changelog, late, rolling, routing, transforms, windows
from sensorkit.sources.collection import from_lines, readings_frame
from sensorkit.streaming import jobs
from sensorkit.streaming.runner import appended, run_available
from sensorkit.streaming.sources import landed_table_stream

SENSOR_LINES = [
    "sensor_1,1547718199,35.8",
    "sensor_6,1547718201,15.4",
    "sensor_7,1547718202,6.7",
    "sensor_10,1547718205,38.1",
    "sensor_1,1547718207,36.3",
    "sensor_1,1547718209,32.8",
    "sensor_1,1547718212,37.1",
]

TEXT_LINES = ["rain falls on the hill", "the brook takes the rain", "hill and brook", "rain"]

BASE = 1547718000


@pytest.fixture()
def readings(spark):
    return readings_frame(spark, [tuple(line.split(",")) for line in SENSOR_LINES])


def test_map_length_and_fields(spark):
    lines = from_lines(spark, SENSOR_LINES)
    lengths = [r.length for r in transforms.line_lengths(lines).orderBy("line_no").collect()]
    assert lengths == [24, 24, 23, 25, 24, 24, 24]
    assert transforms.line_fields(lines).count() == 21
    assert transforms.prefix_filter(lines, "sensor_1").count() == 5


def test_select_and_bands(readings):
    assert transforms.select_sensor(readings, "sensor_1").count() == 4
    assert [tuple(r) for r in transforms.select_sensor(readings, "sensor_6", ("id", "temperature")).collect()] \
        == [("sensor_6", 15.4)]
    bands = {r.band: r["count"] for r in routing.band_split(readings).groupBy("band").count().collect()}
    assert bands == {"high": 5, "middle": 1, "low": 1}
    comap = routing.warning_comap(readings)
    assert comap.where(F.col("status") == "high warning").count() == 5
    assert comap.where(F.col("status") == "normal").count() == 2
    streams = routing.band_streams(readings)
    assert routing.union_all(*streams.values()).count() == 7


def test_rolling_sensor_1(readings):
    one = F.col("id") == "sensor_1"
    got = [(r.timestamp - BASE, r.temperature) for r in
           rolling.rolling_extreme(readings, "max").where(one).orderBy("seq").collect()]
    assert got == [(199, 35.8), (199, 36.3), (199, 36.3), (199, 37.1)]
    got = [(r.timestamp - BASE, r.temperature) for r in
           rolling.rolling_extreme_by(readings, "max").where(one).orderBy("seq").collect()]
    assert got == [(199, 35.8), (207, 36.3), (207, 36.3), (212, 37.1)]
    got = [(r.timestamp - BASE, r.temperature) for r in
           rolling.rolling_reduce(readings).where(one).orderBy("seq").collect()]
    assert got == [(199, 35.8), (207, 36.3), (209, 36.3), (212, 37.1)]


def test_counts_changelog_and_jumps(readings):
    counts = [r["count"] for r in rolling.keyed_running_count(readings).orderBy("seq").collect()]
    assert counts == [1, 1, 1, 1, 2, 3, 4]
    assert [r["count"] for r in rolling.running_count(readings).orderBy("seq").collect()] == list(range(1, 8))
    log = changelog.retract_changelog(readings)
    assert log.count() == 10 and log.where(~F.col("is_add")).count() == 3
    final = {r.id: (r.cnt, round(r.avgTemp, 6)) for r in changelog.apply_changelog(log).collect()}
    assert final["sensor_1"] == (4, 35.5)
    assert alerts.temp_jump_alert(readings, 10).count() == 0


# (id, t, temperature) in arrival order; event time is BASE + t.
LATE_TRACE = [
    ("sensor_6", 201, 15.4), ("sensor_7", 202, 6.7), ("sensor_10", 205, 38.1), ("sensor_1", 199, 39.8),
    ("sensor_1", 207, 36.3), ("sensor_1", 210, 21.1), ("sensor_1", 209, 32.8), ("sensor_1", 211, 20.11),
    ("sensor_1", 212, 30.23), ("sensor_1", 206, 11.8), ("sensor_1", 213, 11.23), ("sensor_1", 205, 10.5),
    ("sensor_1", 214, 19.23), ("sensor_1", 215, 32.23), ("sensor_1", 224, 8.23), ("sensor_1", 225, 7.23),
    ("sensor_1", 227, 7.23), ("sensor_1", 228, 2.23), ("sensor_1", 328, 2.23), ("sensor_1", 204, 1.8),
]


@pytest.fixture()
def trace(spark):
    return readings_frame(spark, [(i, BASE + t, v) for i, t, v in LATE_TRACE])


LATE_RESULTS = {
    ("on_time", "sensor_6", 195, 201, 15.4), ("on_time", "sensor_7", 195, 202, 6.7),
    ("on_time", "sensor_10", 195, 205, 38.1), ("on_time", "sensor_1", 195, 206, 11.8),
    ("late_update", "sensor_1", 195, 205, 10.5), ("on_time", "sensor_1", 210, 224, 8.23),
    ("on_time", "sensor_1", 225, 228, 2.23), ("on_time", "sensor_1", 315, 328, 2.23),
    ("too_late", "sensor_1", 195, 204, 1.8),
}


def _late_rows(out):
    return {(r.kind, r.id, r.window_start - BASE, r.timestamp - BASE, r.temperature) for r in out.collect()}


def test_late_data_trace(trace):
    out = late.event_window_min_late(trace, 15, 3, 60)
    assert _late_rows(out) == LATE_RESULTS
    at = {(r.kind, r.window_start - BASE): r.at_seq for r in out.where(F.col("id") == "sensor_1").collect()}
    assert at[("late_update", 195)] == 12 and at[("too_late", 195)] == 20


def test_late_data_trace_as_stream(spark, trace):
    """Also with cuts inside windows. One more reading, far in the future, closes the open windows."""
    work = tempfile.mkdtemp(prefix="sensorkit-late-test-")
    end = readings_frame(spark, [("sensor_9", BASE + 100_000, 0.0)], first_seq=21)
    for first, last in ((1, 1), (2, 11), (12, 19), (20, 21)):
        part = trace.unionByName(end).where(F.col("seq").between(first, last))
        part.coalesce(1).write.mode("append").parquet(f"{work}/landing")
    run_available(jobs.late_window_minimums(landed_table_stream(spark, f"{work}/landing"), f"{work}/out", f"{work}/ckpt"))
    assert _late_rows(appended(spark, f"{work}/out/data", jobs.LATE_WINDOW_OUTPUT)) == LATE_RESULTS


def test_count_window_and_jumps_on_trace(trace):
    one = F.col("id") == "sensor_1"
    avgs = [round(r.avg_temp, 6) for r in windows.count_window_avg(trace, 10, 2).where(one).orderBy("seq").collect()]
    assert avgs == [38.05, 32.5, 30.056667, 25.42125, 23.31, 19.746, 15.802, 11.214]
    seqs = [r.seq for r in alerts.temp_jump_alert(trace, 10).where(one).orderBy("seq").collect()]
    assert seqs == [6, 7, 8, 9, 10, 14, 15]


def _rising(spark, temps, clock):
    rows = [("sensor_1", 207 + 10 * i, float(v), clock(i)) for i, v in enumerate(temps)]
    frame = spark.createDataFrame(rows, "id string, timestamp long, temperature double, proc_time timestamp")
    return frame.withColumn("seq", F.monotonically_increasing_id() + 1)


def _alerts(frame):
    out = alerts.rising_temp_alert(frame).select(F.unix_seconds("alert_time").alias("t"), "last_temp")
    return sorted((r.t, r.last_temp) for r in out.collect())


def test_rising_alert_on_arrival_clock(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def clock(i):
        return start + dt.timedelta(seconds=i)

    zero = int(start.timestamp())
    assert _alerts(_rising(spark, [36, 37, 38, 39, 40], clock)) == [(zero + 10, 40.0)]
    assert _alerts(_rising(spark, [36, 37, 38, 39, 40, 25], clock)) == []


def test_rising_alert_on_event_clock(spark):
    def clock(i):
        return None

    for temps, expected in (([36, 37, 38, 39, 40], [(217, 37.0), (237, 39.0), (257, 40.0)]),
                            ([36, 37, 38, 39, 40, 25], [(217, 37.0), (237, 39.0)])):
        frame = _rising(spark, temps, clock).withColumn("proc_time", F.timestamp_seconds("timestamp"))
        if len(temps) == 6:
            frame = frame.withColumn("timestamp", F.when(F.col("temperature") == 25, 247).otherwise(F.col("timestamp")))
            frame = frame.withColumn("proc_time", F.timestamp_seconds("timestamp"))
        assert _alerts(frame) == expected


def test_rising_alert_over_one_long_rise(spark):
    """20,000 rises one second apart: a deadline every eleventh second, and the last one pending."""
    rising = spark.range(20_000).selectExpr("id AS seq", "'s' AS id", "CAST(id + 1 AS DOUBLE) AS temperature",
                                            "timestamp_seconds(id) AS proc_time")
    found = [(r.t, r.last_temp) for r in alerts.rising_temp_alert(rising).select(
        F.unix_seconds("alert_time").alias("t"), "last_temp").orderBy("t").collect()]
    starts = range(0, 20_000, 11)
    assert found == [(t + 10, min(t + 11, 20_000.0)) for t in starts]


def test_sessions_with_a_clock_in_milliseconds(spark):
    times = [0, 59, 119, 120, 181, 1_700_000_000_000, -61, -1]
    df = spark.createDataFrame([(i, "s", t) for i, t in enumerate(times)], "seq long, id string, timestamp long")
    found = sorted((r.session_start, r.session_end, r["count"]) for r in windows.session_windows(df, 60).collect())
    assert found == [(-61, 180, 6), (181, 241, 1), (1_700_000_000_000, 1_700_000_000_060, 1)]
