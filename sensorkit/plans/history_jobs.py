"""One clean history from two deliveries of the same sensors: landed files (backfill) and the
message topic (live)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.functions.parse import parse_readings
from sensorkit.session import new_work_dir
from sensorkit.sources.tables import distinct_lines, read_sensor_log, read_topic

FIRST_MILLISECOND_TIME = 100_000_000_000  # as seconds, this would be the year 5138


def epoch_seconds(timestamp: Column) -> Column:
    """Device times in seconds: those large enough to be milliseconds are divided, rounding down."""
    in_seconds = F.floor(timestamp.cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.when(timestamp >= FIRST_MILLISECOND_TIME, in_seconds).otherwise(timestamp)


def unify_readings(lines: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history, quarantine) of reading lines (file, line_no, line) and topic records.

    The history has one row per distinct (id, timestamp in seconds, temperature) and counts the
    file lines and topic records that gave it; a file delivered again adds nothing. The
    quarantine keeps what does not parse, with its position and the reason.
    """
    from_files, bad_lines = parse_readings(lines, "line", keep=("file", "line_no"))
    from_topic, bad_records = parse_readings(records, "value", keep=("partition", "offset"))
    # Lines are parsed before copies are removed, so that only the narrow fields are shuffled.
    every = (distinct_lines(from_files).select("id", "timestamp", "temperature", F.lit(1).alias("_file"),
                                               F.lit(0).alias("_topic"))
             .unionByName(from_topic.select("id", "timestamp", "temperature", F.lit(0).alias("_file"),
                                            F.lit(1).alias("_topic"))))
    history = (every.groupBy("id", epoch_seconds(F.col("timestamp")).alias("timestamp"),
                             (F.col("temperature") + F.lit(0.0)).alias("temperature"))  # -0.0 becomes 0.0
               .agg(F.sum("_file").alias("file_count"), F.sum("_topic").alias("topic_count")))
    quarantine = distinct_lines(bad_lines).withColumnRenamed("line", "value").unionByName(
        bad_records, allowMissingColumns=True)
    return history, quarantine


def unified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged history and the quarantine of the landed files and the topic; return the history."""
    history, quarantine = unify_readings(read_sensor_log(spark, data_dir), read_topic(spark, data_dir))
    out = new_work_dir(spark, "unified-readings")
    history.write.parquet(f"{out}/history")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.schema(history.schema).parquet(f"{out}/history")


UNIFIED_READINGS_SQL = r"""
WITH given AS (
  SELECT line AS v, 1 AS f, 0 AS t FROM (SELECT DISTINCT file, line_no, line FROM sensor_log)
  UNION ALL SELECT value, 0, 1 FROM sensor_topic WHERE value IS NOT NULL),
p AS (SELECT string_split(v, ',') AS x, f, t FROM given),
q AS (SELECT x[1] AS id, regexp_replace(x[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS ts,
             regexp_replace(x[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS temp, f, t
      FROM p WHERE len(x) >= 3),
n AS (SELECT id, TRY_CAST(ts AS BIGINT) AS ts, TRY_CAST(temp AS DOUBLE) + 0.0 AS temp, f, t FROM q
      WHERE regexp_full_match(ts, '[+-]?[0-9]+')
        AND regexp_full_match(temp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT id, CASE WHEN ts >= 100000000000 THEN ts // 1000 ELSE ts END AS timestamp, temp AS temperature,
       sum(f)::BIGINT AS file_count, sum(t)::BIGINT AS topic_count
FROM n WHERE ts IS NOT NULL AND isfinite(temp) GROUP BY ALL
"""


def daily_report(history: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Temperatures per sensor and UTC day: id, day_start (epoch seconds), readings, min_temp, max_temp,
    avg_temp, high_readings (those above ``threshold``)."""
    day = F.col("timestamp") - F.pmod("timestamp", F.lit(86_400))
    return history.groupBy("id", day.alias("day_start")).agg(
        F.count("*").alias("readings"), F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp"), F.count_if(F.col("temperature") > threshold).alias("high_readings"))


def daily_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report over the merged history of landed files and topic; repeated readings count once."""
    return daily_report(unify_readings(read_sensor_log(spark, data_dir), read_topic(spark, data_dir))[0])


DAILY_SENSOR_REPORT_SQL = f"""
SELECT id, timestamp - ((timestamp % 86400) + 86400) % 86400 AS day_start, count(*) AS readings,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp,
       count(*) FILTER (temperature > 30) AS high_readings
FROM ({UNIFIED_READINGS_SQL}) GROUP BY ALL
"""
