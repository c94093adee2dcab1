"""Stateful processors for ``transformWithStateInPandas``: per-key state kept in the state
store (RocksDB) and checkpointed with the query.

A key's rows of one micro-batch may arrive in several Arrow chunks and in any order, so each
handler concatenates the chunks and sorts by arrival order first. Order across micro-batches
is the source's: files are read oldest first, topic partitions in offset order.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from sensorkit.operators.alerts import SMALLEST_POSITIVE_DOUBLE


def _rows(chunks: Iterator[pd.DataFrame], order: str) -> pd.DataFrame:
    frame = pd.concat(list(chunks), ignore_index=True)
    return frame.sort_values(order, kind="stable").reset_index(drop=True)


JUMP_ALERT_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("last_temp", T.DoubleType()), T.StructField("temperature", T.DoubleType()),
])


class JumpAlert(StatefulProcessor):
    """Alert when a key's temperature moves at least ``threshold`` from its previous reading.
    State: the previous temperature."""

    def __init__(self, threshold: float = 10.0):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "temp double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _rows(rows, "seq")
        seq, temp = frame["seq"].to_numpy(), frame["temperature"].to_numpy()
        previous = np.append(self.last.get()[0] if self.last.exists() else np.nan, temp[:-1])
        jump = np.abs(temp - previous) >= self.threshold  # never true for the key's first reading
        self.last.update((float(temp[-1]),))
        yield pd.DataFrame({"seq": seq[jump], "id": key[0], "last_temp": previous[jump], "temperature": temp[jump]})

    def close(self) -> None:
        pass


COUNT_WINDOW_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("avg_temp", T.DoubleType()),
])


class CountWindowAverage(StatefulProcessor):
    """On every ``slide``-th reading of a key, the mean of its last ``size`` readings.
    State: the number of readings and the last ``size`` temperatures."""

    def __init__(self, size: int = 10, slide: int = 2):
        self.size, self.slide = size, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("window", "readings long, last_temps array<double>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _rows(rows, "seq")
        before, recent = self.state.get() if self.state.exists() else (0, [])
        temps = pd.Series(np.concatenate([np.array(recent, float), frame["temperature"].to_numpy()]))
        number = np.arange(before + 1, before + len(frame) + 1)
        emits = number % self.slide == 0
        windows = np.lib.stride_tricks.sliding_window_view(np.append(np.full(self.size - 1, np.nan), temps), self.size)
        means = np.nanmean(windows[len(recent):][emits], axis=1) if emits.any() else np.zeros(0)
        self.state.update((int(number[-1]), temps.iloc[-self.size:].tolist()))
        yield pd.DataFrame({"seq": frame["seq"].to_numpy()[emits], "id": key[0], "avg_temp": means})

    def close(self) -> None:
        pass


CHANGELOG_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("is_add", T.BooleanType()),
    T.StructField("id", T.StringType()), T.StructField("cnt", T.LongType()),
    T.StructField("avgTemp", T.DoubleType()),
])


class RetractChangelog(StatefulProcessor):
    """Per-key count and mean as retract/add pairs. State: count and sum."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("agg", "cnt long, total double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _rows(rows, "seq")
        before, total = self.state.get() if self.state.exists() else (0, 0.0)
        cnt = np.arange(before, before + len(frame) + 1)
        total = np.cumsum(np.append(total, frame["temperature"].to_numpy()))
        mean = total / np.maximum(cnt, 1)
        self.state.update((int(cnt[-1]), float(total[-1])))
        # Each reading takes back the row before it and adds its own.
        out = pd.DataFrame({"seq": np.repeat(frame["seq"].to_numpy(), 2), "is_add": np.tile([False, True], len(frame)),
                            "id": key[0], "cnt": np.stack([cnt[:-1], cnt[1:]], 1).ravel(),
                            "avgTemp": np.stack([mean[:-1], mean[1:]], 1).ravel()})
        yield out[out["cnt"] > 0]

    def close(self) -> None:
        pass


ROLLING_STATE_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()), T.StructField("count", T.LongType()),
    T.StructField("first_timestamp", T.LongType()), T.StructField("max_temp", T.DoubleType()),
    T.StructField("max_seq", T.LongType()), T.StructField("max_timestamp", T.LongType()),
])


class RollingState(StatefulProcessor):
    """For every reading, its key's state so far: the number of readings, the first one's
    timestamp, and the largest temperature with the earliest reading that holds it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(
            "rolling", "n long, first_timestamp long, max_temp double, max_seq long, max_timestamp long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _rows(rows, "seq")
        seq, time, temp = (frame[c].to_numpy() for c in ("seq", "timestamp", "temperature"))
        if self.state.exists():
            n, first, best, best_seq, best_time = self.state.get()
        else:
            n, first, best, best_seq, best_time = 0, time[0], temp[0], seq[0], time[0]
        highest = np.maximum.accumulate(np.append(best, temp))
        raised = np.where(temp > highest[:-1], np.arange(len(temp)), -1)
        holder = np.maximum.accumulate(raised)  # -1: still the reading held before this batch
        out = pd.DataFrame({
            "seq": seq, "id": key[0], "timestamp": time, "count": np.arange(n + 1, n + 1 + len(temp)),
            "first_timestamp": first, "max_temp": highest[1:],
            "max_seq": np.where(holder < 0, best_seq, seq[holder]),
            "max_timestamp": np.where(holder < 0, best_time, time[holder])})
        last = out.iloc[-1]
        self.state.update((int(last["count"]), int(first), float(last["max_temp"]), int(last["max_seq"]),
                           int(last["max_timestamp"])))
        yield out

    def close(self) -> None:
        pass


RECORD_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("record_temp", T.DoubleType()), T.StructField("record_seq", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])


class RecordHigh(StatefulProcessor):
    """Readings that beat their key's record. State: the record and the first reading that held it.

    Records found elsewhere, with columns record_temp and record_seq, may be the state to start from.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("record", "temp double, seq long")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        for temp, seq in zip(initialState["record_temp"].tolist(), initialState["record_seq"].tolist()):
            self.state.update((temp, seq))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _rows(rows, "seq")
        seq, temp = frame["seq"].to_numpy(), frame["temperature"].to_numpy()
        known = self.state.exists()
        record, holder = self.state.get() if known else (temp[0], seq[0])
        highest = np.maximum.accumulate(np.append(record, temp))
        beats = np.flatnonzero(temp > highest[:-1])
        holders = np.append(holder, seq[beats])
        self.state.update((float(highest[-1]), int(holders[-1])))
        yield pd.DataFrame({"seq": seq[beats], "id": key[0], "record_temp": highest[beats],
                            "record_seq": holders[:-1], "temperature": temp[beats]})

    def close(self) -> None:
        pass


DIVERGENCE_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("topic_temp", T.DoubleType()), T.StructField("temperature", T.DoubleType()),
])


SESSION_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("is_add", T.BooleanType()), T.StructField("id", T.StringType()),
    T.StructField("session_start", T.LongType()), T.StructField("session_end", T.LongType()),
    T.StructField("count", T.LongType()),
])


class SessionChangelog(StatefulProcessor):
    """The sessions of a key as a changelog: each reading takes back the sessions it changes, also when it
    joins two, and adds the one that now holds it. Readings may be late by any time.

    State: per stretch of ``STRETCH`` seconds the sessions that begin in it. Only the stretches near a
    batch's readings are read and written, however long the key's history is.
    """

    STRETCH = 86_400
    SLICE = 10_000

    def __init__(self, gap: int = 60):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sessions = handle.getMapState("sessions", "stretch long", "begin array<long>, last array<long>, n array<long>")
        # The longest session so far tells how far back a session that reaches a reading can begin.
        self.longest = handle.getValueState("longest", "seconds long")

    def _load(self, times: np.ndarray, reach: int) -> tuple[list[list[int]], dict[int, int]]:
        known = {}
        first, last = (times - reach) // self.STRETCH, (times + self.gap) // self.STRETCH
        spans = np.unique(np.stack([first, last], 1), axis=0).tolist()
        wanted = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in spans]))
        held = []
        for stretch in wanted.tolist():
            if self.sessions.containsKey((stretch,)):
                columns = self.sessions.getValue((stretch,))
                known[stretch] = len(columns[0])
                held += [list(row) for row in zip(*columns)]
        return sorted(held), known

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # A busy key can have millions of rows in a batch: only two numbers of each are held, and the
        # changes leave in slices.
        seqs, times = np.concatenate([chunk[["seq", "timestamp"]].to_numpy(np.int64) for chunk in rows]).T
        order = np.argsort(seqs, kind="stable")
        seqs, times = seqs[order], times[order]
        longest = self.longest.get()[0] if self.longest.exists() else 0
        held, known = self._load(times, longest + self.gap)
        for i in range(0, len(seqs), self.SLICE):
            out = []
            for seq, time in zip(seqs[i:i + self.SLICE].tolist(), times[i:i + self.SLICE].tolist()):
                # Sessions don't touch, so those within the gap are the last to begin before and the first after.
                at = bisect_right(held, [time, math.inf])
                low = at - 1 if at and held[at - 1][1] >= time - self.gap else at
                high = at + 1 if at < len(held) and held[at][0] <= time + self.gap else at
                merged = [time, time, 1]
                for begin, last, n in held[low:high]:
                    out.append((seq, False, key[0], begin, last + self.gap, n))
                    merged = [min(begin, merged[0]), max(last, merged[1]), n + merged[2]]
                held[low:high] = [merged]
                longest = max(longest, merged[1] - merged[0])
                out.append((seq, True, key[0], merged[0], merged[1] + self.gap, merged[2]))
            yield pd.DataFrame(out, columns=[f.name for f in SESSION_OUTPUT.fields])
        self._store(held, known)
        self.longest.update((longest,))

    def _store(self, held: list[list[int]], known: dict[int, int]) -> None:
        stretches: dict[int, list[list[int]]] = {stretch: [] for stretch in known}
        for session in held:
            stretches.setdefault(session[0] // self.STRETCH, []).append(session)
        for stretch, sessions in stretches.items():
            if sessions:
                self.sessions.updateValue((stretch,), tuple(map(list, zip(*sessions))))
            else:
                self.sessions.removeKey((stretch,))

    def close(self) -> None:
        pass


RISING_ALERT_OUTPUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("alert_time", T.TimestampType()),
    T.StructField("last_temp", T.DoubleType()),
])


class RisingAlert(StatefulProcessor):
    """Alert when a key's temperature rises and does not fall for ``interval_ms`` of wall clock.

    State: the last temperature (starting at the smallest positive double) and the pending
    deadline. A rise with no deadline registers a processing-time timer; a fall deletes it. New
    rows are handled before expired timers, so a deadline that has passed alerts first.
    """

    def __init__(self, interval_ms: int = 10_000):
        self.interval_ms = interval_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rising", "last double, deadline long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _rows(rows, "seq")
        last, deadline = SMALLEST_POSITIVE_DOUBLE, None
        if self.state.exists():
            stored = self.state.get()
            last, deadline = float(stored[0]), (None if stored[1] is None or pd.isna(stored[1]) else int(stored[1]))
        now = timerValues.getCurrentProcessingTimeInMs()
        if deadline is not None and deadline <= now:
            self.handle.deleteTimer(deadline)
            yield self._alert(key, deadline, last)
            deadline = None
        for temp in frame["temperature"].tolist():
            if temp > last and deadline is None:
                deadline = now + self.interval_ms
                self.handle.registerTimer(deadline)
            elif temp < last and deadline is not None:
                self.handle.deleteTimer(deadline)
                deadline = None
            last = temp
        self.state.update((last, deadline))

    def _alert(self, key, at: int, last: float) -> pd.DataFrame:
        return pd.DataFrame({"id": [key[0]], "alert_time": [pd.Timestamp(at, unit="ms")], "last_temp": [last]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired = expiredTimerInfo.getExpiryTimeInMs()
        last = float(self.state.get()[0]) if self.state.exists() else math.nan
        self.state.update((last, None))
        yield self._alert(key, fired, last)

    def close(self) -> None:
        pass


class RisingReplay(StatefulProcessor):
    """The same alert on the readings' own arrival clock, so that stored readings give the alerts
    they gave when they arrived, however they are cut into batches.

    State: the last temperature and the pending deadline in microseconds. The next reading
    of the key settles a deadline; a timer on the watermark settles it if none comes.
    """

    def __init__(self, interval_ms: int = 10_000):
        self.interval = interval_ms * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rising", "last double, deadline long")

    def _load(self) -> tuple[float, int | None]:
        if not self.state.exists():
            return SMALLEST_POSITIVE_DOUBLE, None
        last, deadline = self.state.get()
        return float(last), None if deadline is None or pd.isna(deadline) else int(deadline)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _rows(rows, "seq")
        last, before = self._load()
        deadline, found = before, []
        for clock, temp in zip(frame["clock"].tolist(), frame["temperature"].tolist()):
            if deadline is not None and deadline < clock:
                found.append((deadline, last))
                deadline = None
            if temp > last and deadline is None:
                deadline = clock + self.interval
            elif temp < last:
                deadline = None
            last = temp
        if deadline != before:
            if before is not None:
                self.handle.deleteTimer(self._timer(before))
            if deadline is not None:
                self.handle.registerTimer(self._timer(deadline))
        self.state.update((last, deadline))
        if found:
            yield self._alerts(key, found)

    def _timer(self, deadline: int) -> int:
        return deadline // 1000 + 1

    def _alerts(self, key, found: list[tuple[int, float]]) -> pd.DataFrame:
        return pd.DataFrame({"id": [key[0]] * len(found),
                             "alert_time": pd.to_datetime([at for at, _ in found], unit="us"),
                             "last_temp": [last for _, last in found]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, deadline = self._load()
        self.state.update((last, None))
        if deadline is not None:
            yield self._alerts(key, [(deadline, last)])

    def close(self) -> None:
        pass


TIMER_LOG_OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("id_length", T.IntegerType()),
    T.StructField("fire_ms", T.LongType()),
])


class TimerLog(StatefulProcessor):
    """Per reading, an 'element' row with the id's length and a processing-time timer
    ``delay_ms`` after the batch clock; each firing is logged as a 'timer' row. Timers of
    one key at the same time collapse into one firing."""

    def __init__(self, delay_ms: int = 5000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _rows(rows, "seq")
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.delay_ms)
        yield pd.DataFrame({"kind": "element", "id": key[0], "seq": frame["seq"],
                            "id_length": len(key[0]), "fire_ms": None})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"kind": ["timer"], "id": [key[0]], "seq": [None], "id_length": [None],
                            "fire_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


HISTORY_OUTPUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("last_temp", T.DoubleType()),
])


class HistoryList(StatefulProcessor):
    """Per-key list state that appends every reading's temperature in arrival order; after
    each micro-batch a key emits the list's length and its newest value. The list itself
    stays in the state store (appends never rewrite it)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.temps = handle.getListState("temps", "temp double")
        self.size = handle.getValueState("size", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _rows(rows, "seq")
        values = frame["temperature"].tolist()
        self.temps.appendList([(v,) for v in values])
        n = (int(self.size.get()[0]) if self.size.exists() else 0) + len(values)
        self.size.update((n,))
        yield pd.DataFrame({"id": [key[0]], "n": [n], "last_temp": [values[-1]]})

    def close(self) -> None:
        pass


MAP_STATE_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("band", T.StringType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("previous", T.DoubleType()), T.StructField("entries", T.LongType()),
])


class BandMap(StatefulProcessor):
    """Per-key map state from temperature band to the band's latest temperature. Each reading
    reads its band's entry, writes its own value and, with ``clear_each``, clears the map;
    it emits the value read and the number of entries afterwards."""

    def __init__(self, clear_each: bool = True):
        self.clear_each = clear_each

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.bands = handle.getMapState("bands", "band string", "temp double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _rows(rows, "seq")
        entries = {k[0]: v[0] for k, v in self.bands.iterator()} if self.bands.exists() else {}
        out = []
        for seq, band, temp in zip(frame["seq"].tolist(), frame["band"].tolist(), frame["temperature"].tolist()):
            previous = entries.get(band)
            entries[band] = temp
            if self.clear_each:
                entries = {}
            out.append((seq, key[0], band, temp, previous, len(entries)))
        self.bands.clear()
        for band, temp in entries.items():
            self.bands.updateValue((band,), (temp,))
        yield pd.DataFrame(out, columns=[f.name for f in MAP_STATE_OUTPUT.fields])

    def close(self) -> None:
        pass
