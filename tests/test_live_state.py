"""Stream jobs with state of their own kind, against plain models on made-up readings: records from a
history, two connected feeds, sessions that late readings join, the highest mean, stored state."""

from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from sensorkit import schema
from sensorkit.operators import alerts
from sensorkit.operators.leaders import highest_over_time
from sensorkit.plans.scan import ROWS_PER_CHUNK_CONF
from sensorkit.streaming import jobs, processors
from sensorkit.streaming.runner import appended, run_available
from sensorkit.streaming.sources import landed_table_stream, stored_topic_stream

START = datetime(2026, 3, 1)
CLOSING = timedelta(days=1)


def made_up_readings(spark, count=240, seed=4):
    rng = random.Random(seed)
    rows = []
    for seq in range(1, count + 1):
        late = rng.choice([0, 0, 0, 90, 400])
        temperature = rng.choice([None, float("nan")]) if rng.random() < 0.05 else float(rng.randrange(0, 40))
        rows.append((seq * 3, rng.choice(["a", "a", "a", "b", "c", ""]), 1_000_000 + seq * 20 - late, temperature,
                     START + timedelta(seconds=seq // 2)))
    return rows


def usable(rows):
    return [r for r in rows if r[3] is not None and r[3] == r[3]]


def run_in_deliveries(spark, rows, build, cuts, table=schema.READINGS_TABLE):
    """Land ``rows`` up to each cut, and run the job to its end after each."""
    work = tempfile.mkdtemp(prefix="sensorkit-live-test-")
    for low, high in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[low:high], table).write.mode("append").parquet(f"{work}/landing")
        run_available(build(landed_table_stream(spark, f"{work}/landing", table, None), f"{work}/out", f"{work}/state"))
    return work


@pytest.mark.parametrize("history", [1, 150])
def test_records_continue_from_a_history(spark, history):
    rows = made_up_readings(spark)
    expected, best = [], {}
    for seq, key, _, temp, _ in usable(rows):
        if key in best and temp > best[key][0]:
            expected.append((seq, key, *best[key], temp))
        if key not in best or temp > best[key][0]:
            best[key] = (temp, seq)
    past = spark.createDataFrame(usable(rows[:history]), schema.READINGS_TABLE)
    work = run_in_deliveries(spark, rows[history:],
                             lambda s, o, c: jobs.record_highs(s, alerts.records(past), o, c), [30])
    got = alerts.record_highs(past).unionByName(appended(spark, f"{work}/out", processors.RECORD_OUTPUT))
    same_rows([tuple(r) for r in got.collect()], expected)


@pytest.mark.parametrize("cuts", [([80], [10]), ([10], [150])])
def test_readings_meet_the_newest_topic_record(spark, cuts):
    rng = random.Random(2)
    rows = made_up_readings(spark)
    rows.append((9999, "closing", 0, 0.0, rows[-1][4] + CLOSING))
    sent = sorted((START + timedelta(seconds=rng.randrange(-5, 120)), rng.randrange(3), i) for i in range(200))
    topic = [(p, i, ts, None, rng.choice(["a", "b", "c"]) + rng.choice([f", 7 ,{rng.randrange(40)}", ",7", ",x,1"]))
             for ts, p, i in sent]
    expected = []
    for seq, key, _, temp, at in usable(rows):
        known = [(r[2], r[0], r[1], float(r[4].split(",")[2])) for r in topic
                 if r[4].count(",") == 2 and "x" not in r[4] and r[4][0] == key and r[2] <= at]
        if known and abs(temp - max(known)[3]) >= 10:
            expected.append((seq, key, max(known)[3], temp))
    topic.append((0, 999, rows[-1][4] + CLOSING, None, "closing,0,0"))
    work = tempfile.mkdtemp(prefix="sensorkit-live-test-")
    for i in range(2):
        for name, table, own, (cut,) in (("readings", schema.READINGS_TABLE, rows, cuts[0]),
                                         ("topic", schema.TOPIC_RECORD, topic, cuts[1])):
            part = own[:cut] if i == 0 else own[cut:]
            spark.createDataFrame(part, table).write.mode("append").parquet(f"{work}/{name}")
        run_available(jobs.feed_divergence(landed_table_stream(spark, f"{work}/readings", files_per_batch=None),
                                           stored_topic_stream(spark, f"{work}/topic"), f"{work}/out", f"{work}/state"))
    assert expected
    same_rows([tuple(r) for r in appended(spark, f"{work}/out", processors.DIVERGENCE_OUTPUT).collect()], expected)
    held = spark.read.parquet(f"{work}/state/held/{max(map(int, os.listdir(f'{work}/state/held')))}")
    assert sorted((r.id, r.seq) for r in held.collect()) == [(key, None) for key in ("a", "b", "c", "closing")]


def test_sessions_are_taken_back_and_joined(spark):
    rows = made_up_readings(spark)
    expected, times = [], defaultdict(list)

    def sessions(key):
        found = []
        for t in sorted(times[key]):
            if found and t - found[-1][1] <= 60:
                found[-1] = (found[-1][0], t, found[-1][2] + 1)
            else:
                found.append((t, t, 1))
        return {(a, b + 60, n) for a, b, n in found}

    for seq, key, time, _, _ in usable(rows):
        before = sessions(key)
        times[key].append(time)
        expected += [(seq, False, key, *s) for s in before - sessions(key)]
        expected += [(seq, True, key, *s) for s in sessions(key) - before]
    work = run_in_deliveries(spark, rows, jobs.session_changelog, [50, 51])
    same_rows([tuple(r) for r in appended(spark, f"{work}/out", processors.SESSION_OUTPUT).collect()], expected)


class HeldState(dict):
    """A state store in memory, for one key: a value under None, or a map."""

    def exists(self):
        return None in self

    def get(self):
        return self[None]

    def update(self, value):
        self[None] = value

    containsKey, getValue, updateValue, removeKey = dict.__contains__, dict.__getitem__, dict.__setitem__, dict.pop


def test_changes_of_a_busy_key_leave_in_slices():
    sessions = processors.SessionChangelog()
    sessions.sessions, sessions.longest = HeldState(), HeldState()
    count = 3 * sessions.SLICE + 5
    rows = pd.DataFrame({"seq": range(count), "id": "a", "timestamp": range(count), "temperature": 1.0})
    halves = iter([rows[count // 2:], rows[:count // 2]])
    frames = list(sessions.handleInputRows(("a",), halves, None))
    assert len(frames) == 4 and max(map(len, frames)) <= 3 * sessions.SLICE
    added = pd.concat(frames).query("is_add")
    assert added["seq"].tolist() == list(range(count)) and added["count"].tolist() == list(range(1, count + 1))
    assert sessions.longest.get() == (count - 1,)


@pytest.mark.parametrize("chunk", ["4000000", "11"])
def test_highest_mean_rises_and_falls(spark, chunk):
    rows = made_up_readings(spark)
    expected, held = [], defaultdict(list)
    for seq, key, _, temp, _ in usable(rows):
        held[key].append(temp)
        expected.append((seq, max(sum(v) / len(v) for v in held.values())))
    spark.conf.set(ROWS_PER_CHUNK_CONF, chunk)
    try:
        work = run_in_deliveries(spark, rows, lambda s, o, c: jobs.highest_means(s, o, c, span=2), [40, 90, 91, 200])
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
    got = spark.read.parquet(f"{work}/out/data")
    same_rows([(r.seq, r.avgTemp) for r in got.collect()], expected)
    assert any(b < a for (_, a), (_, b) in zip(expected, expected[1:]))


def test_resting_keys_count_in_every_chunk(spark):
    changes = spark.createDataFrame([(1, "a", 5.0), (40, "b", 1.0), (70, "b", 2.0), (99, "a", 0.5)],
                                    "seq long, id string, value double")
    start = spark.createDataFrame([("z", 3.0), ("b", 9.0)], "id string, value double")
    got = sorted(map(tuple, highest_over_time(changes, start, rows=1).collect()))
    assert got == [(1, "b", 9.0), (40, "a", 5.0), (70, "a", 5.0), (99, "z", 3.0)]


def test_stopped_stream_shows_its_state(spark):
    rows = made_up_readings(spark)
    work = run_in_deliveries(spark, rows, jobs.count_window_averages, [100])
    held = defaultdict(list)
    for _, key, _, temp, _ in usable(rows):
        held[key].append(temp)
    got = {r.id: (r.readings, r.last_temps, r.waiting) for r in jobs.count_window_state(spark, f"{work}/state").collect()}
    assert got == {key: (len(v), v[-10:], len(v) % 2 == 1) for key, v in held.items()}
