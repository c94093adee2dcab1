"""Operators against small sequential models on generated inputs: ties, disorder, equal
times, several keys, and the chunked (hot-key split) plan against the plain one."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorkit.operators import alerts, late, rolling, windows
from sensorkit.plans.scan import ROWS_PER_CHUNK_CONF

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

readings_lists = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 120), st.sampled_from([5.0, 10.0, 20.0, 20.0, 31.5])),
    min_size=1, max_size=40)


def frame(spark, rows, clock_step=3):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    data = [(i + 1, k, 1_000 + t, v, start + dt.timedelta(seconds=clock_step * i // 2))
            for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, id string, timestamp long, temperature double, proc_time timestamp")


def chunked(spark, fn):
    """Run ``fn`` with tiny chunks (the hot-key path) and with the default plan."""
    spark.conf.set(ROWS_PER_CHUNK_CONF, "3")
    try:
        small = fn()
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
    return small, fn()


def by_key(rows):
    keys = {}
    for i, (k, t, v) in enumerate(rows):
        keys.setdefault(k, []).append((i + 1, t, v))
    return keys


@SETTINGS
@given(rows=readings_lists)
def test_rolling_max_by_and_jumps(spark, rows):
    df = frame(spark, rows)
    expected_by, expected_jump = set(), set()
    for k, items in by_key(rows).items():
        best = None
        prev = None
        for seq, _, v in items:
            if best is None or v > best[1]:
                best = (seq, v)
            expected_by.add((seq, k, best[0], best[1]))
            if prev is not None and abs(v - prev) >= 10:
                expected_jump.add((seq, k, prev, v))
            prev = v
    for result in chunked(spark, lambda: rolling.rolling_extreme_by(df, "max").collect()):
        assert {(r.seq, r.id, r.max_seq, r.temperature) for r in result} == expected_by
    for result in chunked(spark, lambda: alerts.temp_jump_alert(df, 10).collect()):
        assert {(r.seq, r.id, r.last_temp, r.temperature) for r in result} == expected_jump


@SETTINGS
@given(rows=readings_lists)
def test_count_window(spark, rows):
    df = frame(spark, rows)
    expected = set()
    for k, items in by_key(rows).items():
        for n, (seq, _, _) in enumerate(items, start=1):
            if n % 2 == 0:
                window = [v for _, _, v in items[max(0, n - 10):n]]
                expected.add((seq, k, round(sum(window) / len(window), 9)))
    spark.conf.set(ROWS_PER_CHUNK_CONF, "3")
    try:
        small = windows.count_window_avg(df, 10, 2, block=4).collect()
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
    for result in (small, windows.count_window_avg(df, 10, 2).collect()):
        assert {(r.seq, r.id, round(r.avg_temp, 9)) for r in result} == expected


@SETTINGS
@given(rows=readings_lists)
def test_sessions(spark, rows):
    df = frame(spark, rows)
    expected = set()
    for k, items in by_key(rows).items():
        times = sorted(1_000 + t for _, t, _ in items)
        start, last, count = times[0], times[0], 0
        for t in times:
            if t - last > 20:
                expected.add((k, start, last + 20, count))
                start, count = t, 0
            last, count = t, count + 1
        expected.add((k, start, last + 20, count))
    for result in chunked(spark, lambda: windows.session_windows(df, gap=20).collect()):
        assert {(r.id, r.session_start, r.session_end, r["count"]) for r in result} == expected


def rising_model(rows, clock_step, interval_s=10):
    out = set()
    for k, items in by_key(rows).items():
        last, deadline = 4.9e-324, None
        for seq, _, v in items:
            c = clock_step * (seq - 1) // 2
            if deadline is not None and deadline < c:
                out.add((k, deadline, last))
                deadline = None
            if v > last and deadline is None:
                deadline = c + interval_s
            elif v < last and deadline is not None:
                deadline = None
            last = v
        if deadline is not None:
            out.add((k, deadline, last))
    return out


@SETTINGS
@given(rows=readings_lists, step=st.sampled_from([1, 3, 9]))
def test_rising_alert(spark, rows, step):
    df = frame(spark, rows, step)
    zero = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    expected = rising_model(rows, step)

    def run():
        out = alerts.rising_temp_alert(df).select(
            "id", (F.unix_seconds("alert_time") - zero).alias("d"), "last_temp")
        return {(r.id, r.d, r.last_temp) for r in out.collect()}

    for result in chunked(spark, run):
        assert result == expected


def late_model(rows, size=15, delay=3, lateness=60):
    """Sequential three-tier model: on-time results from on-time rows only; late updates see
    on-time and earlier late rows of their window."""
    out = set()
    seen = None
    on_time = {}
    accepted = {}
    for seq, (k, t, v) in enumerate(rows, start=1):
        ts = 1_000 + t
        wm = None if seen is None else seen - delay
        start = ts - ts % size
        end = start + size
        key = (k, start)
        cand = (v, seq, ts)
        if wm is None or wm < end:
            best, _ = on_time.get(key, (None, None))
            on_time[key] = (cand if best is None or cand < best else best, seq)
            prev = accepted.get(key)
            accepted[key] = cand if prev is None or cand < prev else prev
        elif wm < end + lateness:
            prev = accepted.get(key)
            accepted[key] = cand if prev is None or cand < prev else prev
            out.add(("late_update", k, start, seq, accepted[key][1]))
        else:
            out.add(("too_late", k, start, seq, seq))
        seen = ts if seen is None else max(seen, ts)
    for (k, start), (best, at) in on_time.items():
        out.add(("on_time", k, start, at, best[1]))
    return out


@SETTINGS
@given(rows=readings_lists)
def test_three_tier_late_data(spark, rows):
    df = frame(spark, rows)

    def run():
        return {(r.kind, r.id, r.window_start, r.at_seq, r.seq) for r in late.event_window_min_late(df).collect()}

    for result in chunked(spark, run):
        assert result == late_model(rows)


def timer_model(rows, delay_s=10):
    """Sequential event-time timers: before each reading, timers at or below the watermark
    (largest earlier event time) fire; then the key's pending timer is deleted and a new one
    registered at (time + delay) seconds, in milliseconds."""
    out, pending, stored, seen = set(), {}, {}, None
    for seq, (k, t, _) in enumerate(rows, start=1):
        ts = 1_000 + t
        if seen is not None:
            for (key, reg), when in list(pending.items()):
                if when <= seen * 1000:
                    out.add(("fire", key, reg, when))
                    del pending[(key, reg)]
        old = stored.get(k)
        if old is not None and old in pending:
            out.add(("delete", k, seq, pending.pop(old)))
        pending[(k, seq)] = (ts + delay_s) * 1000
        stored[k] = (k, seq)
        out.add(("register", k, seq, (ts + delay_s) * 1000))
        seen = ts if seen is None else max(seen, ts)
    for (key, reg), when in pending.items():
        out.add(("fire", key, reg, when))
    return out


@SETTINGS
@given(rows=readings_lists)
def test_event_timer_log(spark, rows):
    from sensorkit.operators import timers

    df = frame(spark, rows)

    def run():
        return {(r.kind, r.id, r.seq, r.timer_ms) for r in timers.event_timer_log(df, 10).collect()}

    for result in chunked(spark, run):
        assert result == timer_model(rows)
