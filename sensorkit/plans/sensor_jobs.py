"""Jobs over the readings table. Each takes (spark, data_dir) and returns a DataFrame.

Most jobs first drop readings whose temperature is null or NaN, as ingest rejects them, and
treat ids as exact strings. Where a job's result can be stated in SQL, the statement sits
beside it as a ``*_SQL`` constant (DuckDB dialect, tables as views under their names).
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.operators import (alerts, changelog, dedup, late, partitioning, rolling, routing, timers,
                                 transforms, udfs, windows)
from sensorkit.session import new_work_dir
from sensorkit.sinks.files import read_outputs, write_outputs
from sensorkit.sources.tables import read_readings, usable_readings, table_path

USABLE = "temperature IS NOT NULL AND NOT isnan(temperature)"


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_readings(read_readings(spark, data_dir))


# ---------------------------------------------------------------- rolling aggregates

def rolling_max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum temperature per sensor; timestamp frozen at the sensor's first reading."""
    return rolling.rolling_extreme(_usable(spark, data_dir), "max")


ROLLING_MAX_TEMP_SQL = f"""
SELECT seq, id,
       first(timestamp ORDER BY seq) OVER (PARTITION BY id) AS timestamp,
       max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS temperature
FROM readings WHERE {USABLE}
"""


def rolling_min_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum temperature per sensor; timestamp frozen at the sensor's first reading."""
    return rolling.rolling_extreme(_usable(spark, data_dir), "min")


ROLLING_MIN_TEMP_SQL = ROLLING_MAX_TEMP_SQL.replace("max(temperature)", "min(temperature)")


def rolling_max_by_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole reading holding each sensor's running maximum; the earliest wins ties."""
    return rolling.rolling_extreme_by(_usable(spark, data_dir), "max")


ROLLING_MAX_BY_TEMP_SQL = f"""
WITH r AS (SELECT * FROM readings WHERE {USABLE}),
best AS (
  SELECT seq, id,
         max({{'v': temperature, 't': -seq, 'ts': timestamp}}) OVER
           (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM r)
SELECT seq, id, -b.t AS max_seq, b.ts AS timestamp, b.v AS temperature FROM best
"""


def rolling_min_by_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole reading holding each sensor's running minimum; the earliest wins ties."""
    return rolling.rolling_extreme_by(_usable(spark, data_dir), "min")


ROLLING_MIN_BY_TEMP_SQL = f"""
WITH r AS (SELECT * FROM readings WHERE {USABLE}),
best AS (
  SELECT seq, id,
         min({{'v': temperature, 't': seq, 'ts': timestamp}}) OVER
           (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM r)
SELECT seq, id, b.t AS min_seq, b.ts AS timestamp, b.v AS temperature FROM best
"""


def rolling_reduce_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fold: the maximum temperature so far with the latest reading's timestamp."""
    return rolling.rolling_reduce(_usable(spark, data_dir))


ROLLING_REDUCE_TEMP_SQL = f"""
SELECT seq, id, timestamp,
       max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS temperature
FROM readings WHERE {USABLE}
"""


def reduced_state_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final reduced state per sensor: readings folded, last timestamp, maximum temperature."""
    return rolling.reduced_state(_usable(spark, data_dir))


REDUCED_STATE_PER_SENSOR_SQL = f"""
SELECT id, count(*) AS readings, arg_max(timestamp, seq) AS timestamp, max(temperature) AS temperature
FROM readings WHERE {USABLE} GROUP BY id
"""


def keyed_history_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor list state: all temperatures in arrival order, uncapped."""
    return rolling.keyed_history(_usable(spark, data_dir))


KEYED_HISTORY_LIST_SQL = f"""
SELECT id, count(*) AS n, list(temperature ORDER BY seq) AS temps
FROM readings WHERE {USABLE} GROUP BY id
"""


def keyed_map_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor map state keyed by temperature band, read, written and cleared per reading."""
    banded = routing.band_split(_usable(spark, data_dir))
    return rolling.keyed_map_state(banded, map_key="band", clear_each=True)


def keyed_map_state_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same map state without clearing: the previous value per band and the entry count."""
    banded = routing.band_split(_usable(spark, data_dir))
    return rolling.keyed_map_state(banded, map_key="band", clear_each=False)


KEYED_MAP_STATE_KEPT_SQL = f"""
WITH r AS (SELECT *, CASE WHEN temperature > 30 THEN 'high' WHEN temperature > 10 THEN 'middle' ELSE 'low' END
                  AS band FROM readings WHERE {USABLE}),
f AS (SELECT *, lag(temperature) OVER (PARTITION BY id, band ORDER BY seq) AS previous,
             CASE WHEN row_number() OVER (PARTITION BY id, band ORDER BY seq) = 1 THEN 1 ELSE 0 END AS new_key
      FROM r)
SELECT seq, id, band, temperature, previous,
       sum(new_key) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS entries
FROM f
"""


def keyed_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, how many readings its sensor has had so far."""
    return rolling.keyed_running_count(_usable(spark, data_dir))


KEYED_RUNNING_COUNT_SQL = f"""
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq)::BIGINT AS count
FROM readings WHERE {USABLE}
"""


def operator_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of all readings in arrival order, null temperatures and replays included."""
    return rolling.running_count(read_readings(spark, data_dir))


OPERATOR_RUNNING_COUNT_SQL = "SELECT seq, row_number() OVER (ORDER BY seq)::BIGINT AS count FROM readings"


# ---------------------------------------------------------------- alerts

def temp_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings whose temperature moved at least ``threshold`` from the sensor's previous one."""
    return alerts.temp_jump_alert(_usable(spark, data_dir), threshold)


TEMP_JUMP_ALERT_SQL = f"""
WITH p AS (SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS last_temp
           FROM readings WHERE {USABLE})
SELECT seq, id, last_temp, temperature FROM p
WHERE last_temp IS NOT NULL AND abs(temperature - last_temp) >= 10
"""


def rising_temp_alert(spark: SparkSession, data_dir: str, interval_seconds: float = 10.0) -> DataFrame:
    """Alerts when a sensor's temperature rises and does not fall for ``interval_seconds``."""
    return alerts.rising_temp_alert(_usable(spark, data_dir), interval_seconds)


# The sequential fold of the rising alert, as a recursive query: one step per reading.
RISING_TEMP_ALERT_SQL = f"""
WITH RECURSIVE r AS (
  SELECT id, temperature AS v, epoch_us(proc_time) AS c,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS k
  FROM readings WHERE {USABLE}),
walk(id, k, last, pending, fired_d, fired_last) AS (
  SELECT id, k, v,
         CASE WHEN v > 4.9e-324 THEN c + 10000000 END,
         NULL::BIGINT, NULL::DOUBLE
  FROM r WHERE k = 1
  UNION ALL
  SELECT r.id, r.k, r.v,
         CASE WHEN w.pending IS NOT NULL AND w.pending < r.c THEN
                CASE WHEN r.v > w.last THEN r.c + 10000000 END
              WHEN w.pending IS NULL THEN CASE WHEN r.v > w.last THEN r.c + 10000000 END
              WHEN r.v < w.last THEN NULL
              ELSE w.pending END,
         CASE WHEN w.pending IS NOT NULL AND w.pending < r.c THEN w.pending END,
         CASE WHEN w.pending IS NOT NULL AND w.pending < r.c THEN w.last END
  FROM walk w JOIN r ON r.id = w.id AND r.k = w.k + 1),
ends AS (SELECT id, max(k) AS k FROM r GROUP BY id)
SELECT id, make_timestamp(fired_d) AS alert_time, fired_last AS last_temp FROM walk WHERE fired_d IS NOT NULL
UNION ALL
SELECT w.id, make_timestamp(w.pending), w.last FROM walk w JOIN ends e ON w.id = e.id AND w.k = e.k
WHERE w.pending IS NOT NULL
"""


# ---------------------------------------------------------------- routing

def band_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable reading tagged high (> 30), middle ((10, 30]) or low (<= 10)."""
    return routing.band_split(_usable(spark, data_dir)).select("seq", "id", "timestamp", "temperature", "band")


BAND_SPLIT_SQL = f"""
SELECT seq, id, timestamp, temperature,
       CASE WHEN temperature > 30 THEN 'high' WHEN temperature > 10 THEN 'middle' ELSE 'low' END AS band
FROM readings WHERE {USABLE}
"""


def band_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The low, middle and high bands merged back, duplicates kept, in one read of the table."""
    tagged = routing.band_split(_usable(spark, data_dir))
    return tagged.where(F.col("band").isin("low", "middle", "high")).select("seq", "id", "timestamp", "temperature")


BAND_UNION_SQL = f"SELECT seq, id, timestamp, temperature FROM readings WHERE {USABLE}"


def side_output_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings above 30 to the main sink, the rest to the lowTemp sink; returns what both hold."""
    out = new_work_dir(spark, "side-output")
    readings = _usable(spark, data_dir).select("seq", "id", "timestamp", "temperature")
    write_outputs(routing.side_output_streams(readings), out)
    return read_outputs(spark, out, readings.schema)


SIDE_OUTPUT_SPLIT_SQL = f"""
SELECT seq, id, timestamp, temperature, CASE WHEN temperature > 30 THEN 'main' ELSE 'lowTemp' END AS output
FROM readings WHERE {USABLE}
"""


def warning_comap(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as warnings with their temperature, the others as 'normal' statuses."""
    return routing.warning_comap(_usable(spark, data_dir))


WARNING_COMAP_SQL = f"""
SELECT seq, id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'high warning' ELSE 'normal' END AS status
FROM readings WHERE {USABLE}
"""


def split_select_labels(spark: SparkSession, data_dir: str, labels: tuple[str, ...] = ("high", "low")) -> DataFrame:
    """Readings labelled high or low, keeping the requested labels."""
    return routing.split_select(_usable(spark, data_dir), labels).select("seq", "id", "temperature", "label")


SPLIT_SELECT_LABELS_SQL = f"""
SELECT seq, id, temperature, CASE WHEN temperature <= 30 THEN 'low' ELSE 'high' END AS label
FROM readings WHERE {USABLE}
"""


# ---------------------------------------------------------------- maps and filters

def id_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's id and the id's length in code points."""
    return transforms.id_lengths(read_readings(spark, data_dir))


ID_LENGTHS_SQL = "SELECT seq, id, length(id)::INTEGER AS id_length FROM readings"


def _log_start(task: dict) -> None:
    task["log"] = logging.getLogger(__name__)
    task["log"].info("task %s begins", task["task"])


def _log_end(task: dict) -> None:
    task["log"].info("task %s ends", task["task"])


def id_with_task_index(spark: SparkSession, data_dir: str, setup: Callable[[dict], None] = _log_start,
                       teardown: Callable[[dict], None] = _log_end) -> DataFrame:
    """Every reading's id and the index of the task that mapped it. ``setup`` runs before a task's first
    row and ``teardown`` after its last; by default they log the task."""
    return udfs.with_task_index(read_readings(spark, data_dir), setup=setup, teardown=teardown)


def select_sensor_rows(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """seq, id, temperature of one sensor's readings, through the fluent API."""
    return transforms.select_sensor(read_readings(spark, data_dir), sensor)


def select_sensor_rows_sql(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """The same selection as SQL text over a registered view."""
    read_readings(spark, data_dir).createOrReplaceTempView("readings")
    return spark.sql("SELECT seq, id, temperature FROM readings WHERE id = :sensor", args={"sensor": sensor})


SELECT_SENSOR_ROWS_SQL = "SELECT seq, id, temperature FROM readings WHERE id = 'sensor_1'"


def sql_select_sensor(spark: SparkSession, data_dir: str, sensor: str = "sensor_6") -> DataFrame:
    """SQL over the readings registered as a table (id, timestamp, temp)."""
    table = read_readings(spark, data_dir).select("id", "timestamp", F.col("temperature").alias("temp"))
    table.createOrReplaceTempView("sensor_table")
    return spark.sql("SELECT id, temp FROM sensor_table WHERE id = :sensor", args={"sensor": sensor})


SQL_SELECT_SENSOR_SQL = "SELECT id, temperature AS temp FROM readings WHERE id = 'sensor_6'"


def describe_reading_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the readings as stored, under a name, and report the columns: position, name, type."""
    spark.read.parquet(table_path(data_dir, "readings")).createOrReplaceTempView("readings")
    described = spark.table("readings").schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(described.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def rowtime_readings(spark: SparkSession, data_dir: str, delay: str = "2 seconds") -> DataFrame:
    """Readings with event-time column ts (from epoch seconds), watermarked ``delay`` behind."""
    readings = read_readings(spark, data_dir)
    return (readings.select("id", F.timestamp_seconds("timestamp").alias("ts"), F.col("temperature").alias("temp"))
            .withWatermark("ts", delay))


ROWTIME_READINGS_SQL = "SELECT id, make_timestamp(timestamp * 1000000) AS ts, temperature AS temp FROM readings"


def proctime_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with processing-time column pt; on stored readings pt is the arrival time."""
    readings = read_readings(spark, data_dir)
    pt = F.current_timestamp() if readings.isStreaming else F.col("proc_time")
    return readings.select("id", "timestamp", "temperature", pt.alias("pt"))


PROCTIME_READINGS_SQL = "SELECT id, timestamp, temperature, proc_time AS pt FROM readings"


def group_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean temperature per sensor id (fluent form)."""
    return (_usable(spark, data_dir).groupBy("id")
            .agg(F.count("id").alias("cnt"), F.avg("temperature").alias("avgTemp")))


def group_count_avg_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same aggregate as SQL text."""
    _usable(spark, data_dir).createOrReplaceTempView("usable_readings")
    return spark.sql("SELECT id, count(id) AS cnt, avg(temperature) AS avgTemp FROM usable_readings GROUP BY id")


GROUP_COUNT_AVG_SQL = f"""
SELECT id, count(id) AS cnt, avg(temperature) AS avgTemp FROM readings WHERE {USABLE} GROUP BY id
"""


def retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor count and mean as a retract changelog, one or two rows per reading."""
    return changelog.retract_changelog(_usable(spark, data_dir))


RETRACT_CHANGELOG_SQL = f"""
WITH r AS (
  SELECT seq, id, temperature,
         count(*) OVER w AS cnt, sum(temperature) OVER w AS total
  FROM readings WHERE {USABLE}
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, true AS is_add, id, cnt, total / cnt AS avgTemp FROM r
UNION ALL
SELECT seq, false, id, cnt - 1, (total - temperature) / (cnt - 1) FROM r WHERE cnt > 1
"""


def dedup_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without at-least-once replays; the first arrival of each reading is kept."""
    return dedup.first_arrivals(read_readings(spark, data_dir))


DEDUP_REPLAYS_SQL = """
SELECT seq, id, timestamp, temperature, proc_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id, timestamp, temperature ORDER BY seq) AS k FROM readings)
WHERE k = 1
"""


# ---------------------------------------------------------------- partitioning

def partition_by_key(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Readings hash-partitioned by id; each id in one partition."""
    return partitioning.by_key(read_readings(spark, data_dir).select("seq", "id"), partitions)


def partition_shuffle(spark: SparkSession, data_dir: str, partitions: int = 4, seed: int = 42) -> DataFrame:
    """Readings spread by a repeatable hash of (seq, seed)."""
    return partitioning.shuffled(read_readings(spark, data_dir).select("seq", "id"), partitions, seed)


def partition_rebalance(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Readings spread round-robin over ``partitions``."""
    return partitioning.rebalanced(read_readings(spark, data_dir).select("seq", "id"), partitions)


def partition_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings in one partition."""
    return partitioning.single(read_readings(spark, data_dir).select("seq", "id"))


# ---------------------------------------------------------------- windows

def tumble_count_proc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor per 15-second processing-time window."""
    return windows.tumble_count(_usable(spark, data_dir))


TUMBLE_COUNT_PROC_SQL = f"""
SELECT id, make_timestamp(w * 15000000) AS window_start, make_timestamp((w + 1) * 15000000) AS window_end,
       count(*) AS count
FROM (SELECT id, floor(epoch_us(proc_time) / 15000000)::BIGINT AS w FROM readings WHERE {USABLE})
GROUP BY id, w
"""


def tumble_full_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, window end in ms, count) per 15-second processing-time window."""
    return windows.tumble_full_window(_usable(spark, data_dir))


TUMBLE_FULL_WINDOW_SQL = f"""
SELECT id, (w + 1) * 15000 AS window_end_ms, count(*)::INTEGER AS count
FROM (SELECT id, floor(epoch_us(proc_time) / 15000000)::BIGINT AS w FROM readings WHERE {USABLE})
GROUP BY id, w
"""


def tumble_sum_proc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sum per sensor per 15-second processing-time window, first reading's timestamp."""
    return windows.tumble_sum(_usable(spark, data_dir))


TUMBLE_SUM_PROC_SQL = f"""
SELECT id, make_timestamp(w * 15000000) AS window_start, make_timestamp((w + 1) * 15000000) AS window_end,
       arg_min(timestamp, seq) AS timestamp, sum(temperature) AS temperature
FROM (SELECT *, floor(epoch_us(proc_time) / 15000000)::BIGINT AS w FROM readings WHERE {USABLE})
GROUP BY id, w
"""


def count_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every second reading of a sensor: the mean of its last ten readings."""
    return windows.count_window_avg(_usable(spark, data_dir), 10, 2)


COUNT_WINDOW_AVG_SQL = f"""
SELECT seq, id, avg_temp FROM (
  SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS k,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
  FROM readings WHERE {USABLE})
WHERE k % 2 = 0
"""


def event_tumble_stats(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """count, min, max, mean temperature per sensor and event-time window."""
    return windows.event_tumble_stats(_usable(spark, data_dir), size)


EVENT_TUMBLE_STATS_SQL = f"""
SELECT id, ws AS window_start, ws + 15 AS window_end, count(*) AS count, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM (SELECT *, timestamp - ((timestamp % 15) + 15) % 15 AS ws FROM readings WHERE {USABLE})
GROUP BY id, ws
"""


def event_window_min_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest reading per sensor per 15-second event-time window over all readings."""
    return windows.event_window_min(_usable(spark, data_dir), 15)


EVENT_WINDOW_MIN_CORRECTED_SQL = f"""
SELECT id, ws AS window_start, ws + 15 AS window_end, b.o AS seq, b.t AS timestamp, b.v AS temperature,
       count AS count
FROM (SELECT id, ws, min({{'v': temperature, 'o': seq, 't': timestamp}}) AS b, count(*) AS count
      FROM (SELECT *, timestamp - ((timestamp % 15) + 15) % 15 AS ws FROM readings WHERE {USABLE})
      GROUP BY id, ws)
"""


def session_window_counts(spark: SparkSession, data_dir: str, gap: int = 60) -> DataFrame:
    """Event-time sessions per sensor (gap 60 s): start, end, readings."""
    return windows.session_windows(_usable(spark, data_dir), gap)


SESSION_WINDOW_COUNTS_SQL = f"""
WITH p AS (SELECT id, timestamp, lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp, seq) AS prev
           FROM readings WHERE {USABLE}),
s AS (SELECT id, timestamp,
             max(CASE WHEN prev IS NULL OR timestamp - prev > 60 THEN timestamp END)
               OVER (PARTITION BY id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
      FROM p)
SELECT id, st AS session_start, max(timestamp) + 60 AS session_end, count(*) AS count FROM s GROUP BY id, st
"""


def high_temp_episodes(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Stretches of event time in which a sensor stays above ``threshold``, one row each."""
    return windows.high_episodes(_usable(spark, data_dir), threshold)


HIGH_TEMP_EPISODES_SQL = f"""
WITH r AS (SELECT *, temperature > 30 AS high,
                  sum(CASE WHEN temperature > 30 THEN 0 ELSE 1 END) OVER (
                    PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lows
           FROM readings WHERE {USABLE})
SELECT first(seq ORDER BY timestamp, seq) AS first_seq, id, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS readings, max(temperature) AS max_temp
FROM r WHERE high GROUP BY id, lows
"""


def _late_sql(delay: int) -> str:
    return f"""
WITH r AS (SELECT seq, id, timestamp, temperature FROM readings WHERE {USABLE}),
t AS (SELECT *, timestamp - ((timestamp % 15) + 15) % 15 AS ws,
             max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm
      FROM r),
k AS (SELECT *, ws + 15 AS we,
             CASE WHEN wm IS NULL OR wm < ws + 15 THEN 'on_time'
                  WHEN wm < ws + 75 THEN 'late_update' ELSE 'too_late' END AS kind FROM t),
ontime AS (SELECT id, ws, we, max(seq) AS at_seq, min({{'v': temperature, 'o': seq, 't': timestamp}}) AS b
           FROM k WHERE kind = 'on_time' GROUP BY id, ws, we),
upd AS (SELECT k.id, k.ws, k.we, k.seq AS at_seq,
               least(min({{'v': temperature, 'o': seq, 't': timestamp}}) OVER
                       (PARTITION BY k.id, k.ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     coalesce(o.b, {{'v': 'Infinity'::DOUBLE, 'o': 0::BIGINT, 't': 0::BIGINT}})) AS b
        FROM k LEFT JOIN ontime o ON k.id = o.id AND k.ws = o.ws WHERE kind = 'late_update')
SELECT 'on_time' AS kind, id, ws AS window_start, we AS window_end, at_seq, b.o AS seq, b.t AS timestamp,
       b.v AS temperature FROM ontime
UNION ALL
SELECT 'late_update', id, ws, we, at_seq, b.o, b.t, b.v FROM upd
UNION ALL
SELECT 'too_late', id, ws, we, seq, seq, timestamp, temperature FROM k WHERE kind = 'too_late'
"""


def event_window_min_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest reading per sensor per 15 s event-time window; 3 s watermark, 60 s lateness."""
    return late.event_window_min_late(_usable(spark, data_dir), 15, 3, 60)


EVENT_WINDOW_MIN_LATE_SQL = _late_sql(3)


def event_window_min_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same window job with a zero-delay watermark for ascending timestamps."""
    return late.event_window_min_late(_usable(spark, data_dir), 15, 0, 60)


EVENT_WINDOW_MIN_ASCENDING_SQL = _late_sql(0)


_SEEN_SQL = f"""
WITH t AS (SELECT *, timestamp - ((timestamp % 15) + 15) % 15 AS ws,
                  max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM readings WHERE {USABLE})
"""


def late_window_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 s window minima whose published value changes when the too-late readings are merged in."""
    return late.late_window_merge(_usable(spark, data_dir), 15, 3, 60)


LATE_WINDOW_MERGE_SQL = _SEEN_SQL + """
SELECT id, ws AS window_start, ws + 15 AS window_end,
       min(temperature) FILTER (seen IS NULL OR seen - 3 < ws + 75) AS published_temp,
       min(temperature) AS temperature, count(*) FILTER (seen - 3 >= ws + 75) AS late_count
FROM t GROUP BY id, ws
HAVING published_temp IS NULL OR min(temperature) < published_temp
"""


def watermark_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per watermark delay they need to be on time in 15 s event-time windows."""
    return late.watermark_delay_profile(_usable(spark, data_dir), 15)


WATERMARK_DELAY_PROFILE_SQL = _SEEN_SQL + """
, d AS (SELECT greatest(0, coalesce(seen - (ws + 15) + 1, 0)) AS delay FROM t)
SELECT delay, count(*) AS readings,
       (sum(count(*)) OVER (ORDER BY delay) / sum(count(*)) OVER ())::DOUBLE AS on_time_share
FROM d GROUP BY delay
"""


# ---------------------------------------------------------------- timers

def keyed_timer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element rows with id lengths, and processing-time timers five seconds later."""
    return timers.keyed_timer_log(_usable(spark, data_dir), 5000)


KEYED_TIMER_LOG_SQL = f"""
SELECT 'element' AS kind, id, seq, length(id)::INTEGER AS id_length, NULL::BIGINT AS fire_ms
FROM readings WHERE {USABLE}
UNION ALL
SELECT DISTINCT 'timer', id, NULL::BIGINT, NULL::INTEGER, floor(epoch_us(proc_time) / 1000)::BIGINT + 5000
FROM readings WHERE {USABLE}
"""


def event_timer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time timers ten seconds after each reading, replacing the sensor's previous one."""
    return timers.event_timer_log(_usable(spark, data_dir), 10)


def late_side_output_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive after the 15 s window's 60 s lateness (3 s watermark), unchanged."""
    return late.late_side_output(_usable(spark, data_dir), 15, 3, 60)


LATE_SIDE_OUTPUT_ROWS_SQL = f"""
WITH t AS (SELECT *, timestamp - ((timestamp % 15) + 15) % 15 AS ws,
                  max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
           FROM readings WHERE {USABLE})
SELECT seq, id, timestamp, temperature, proc_time FROM t WHERE wm >= ws + 15 + 60
"""
