"""Jobs over the sensor message topic: raw ingest, parsing and topic-to-topic republishing.

The jobs are written against the topic's record schema (partition, offset, ts, key, value).
``sensorkit.sources.topics`` maps a live Kafka topic to that schema; a stored copy of the
topic, as here, is read directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.functions.numbers import java_text
from sensorkit.functions.parse import parse_readings
from sensorkit.operators.transforms import reading_text
from sensorkit.sources.tables import read_topic


def ingest_raw(records: DataFrame) -> DataFrame:
    """Every record as text, exactly as stored: partition, offset, value."""
    return records.select("partition", "offset", "value")


def parse_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed readings, rejected records with a reason); the message key is ignored."""
    return parse_readings(records, "value", keep=("partition", "offset"))


def filtered_csv(records: DataFrame, sensor: str = "sensor_6") -> DataFrame:
    """Messages ``<id>,<temperature>`` for the valid records of one sensor."""
    valid, _ = parse_records(records)
    return (valid.where(F.col("id") == F.lit(sensor))
            .select("partition", "offset", F.concat_ws(",", "id", java_text(F.col("temperature"))).alias("value")))


def reading_texts(records: DataFrame) -> DataFrame:
    """Messages ``SensorReading(id=…, timestamp=…, temperature=…)`` for every valid record."""
    valid, _ = parse_records(records)
    return valid.select("partition", "offset",
                        reading_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("value"))


def topic_ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw copy of every topic record: partition, offset, value."""
    return ingest_raw(read_topic(spark, data_dir))


TOPIC_INGEST_RAW_SQL = "SELECT partition, \"offset\", value FROM sensor_topic"


def parse_topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings parsed from the topic's CSV messages: partition, offset, id, timestamp, temperature."""
    return parse_records(read_topic(spark, data_dir))[0]


PARSE_TOPIC_READINGS_SQL = r"""
WITH p AS (SELECT partition, "offset", string_split(value, ',') AS f FROM sensor_topic WHERE value IS NOT NULL),
t AS (SELECT partition, "offset", f[1] AS id,
             regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS ts_txt,
             regexp_replace(f[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS temp_txt
      FROM p WHERE len(f) >= 3)
SELECT partition, "offset", id, TRY_CAST(ts_txt AS BIGINT) AS timestamp, TRY_CAST(temp_txt AS DOUBLE) AS temperature
FROM t
WHERE regexp_full_match(ts_txt, '[+-]?[0-9]+') AND TRY_CAST(ts_txt AS BIGINT) IS NOT NULL
  AND regexp_full_match(temp_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(temp_txt AS DOUBLE))
"""


def topic_filter_republish(spark: SparkSession, data_dir: str, sensor: str = "sensor_6") -> DataFrame:
    """The messages republished for one sensor: partition, offset, value '<id>,<temp>'."""
    return filtered_csv(read_topic(spark, data_dir), sensor)


# Valid topic readings, as in PARSE_TOPIC_READINGS_SQL, rendered as messages. DuckDB renders
# these test temperatures (one or two decimals, below 10^7) as Java does.
_VALID_TOPIC_SQL = PARSE_TOPIC_READINGS_SQL

TOPIC_FILTER_REPUBLISH_SQL = f"""
SELECT partition, "offset", id || ',' || CAST(temperature AS VARCHAR) AS value
FROM ({_VALID_TOPIC_SQL}) WHERE id = 'sensor_6'
"""


def topic_reformat_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid message rendered as a reading text: partition, offset, value."""
    return reading_texts(read_topic(spark, data_dir))


TOPIC_REFORMAT_REPUBLISH_SQL = f"""
SELECT partition, "offset",
       'SensorReading(id=' || id || ', timestamp=' || CAST(timestamp AS VARCHAR) || ', temperature='
         || CAST(temperature AS VARCHAR) || ')' AS value
FROM ({_VALID_TOPIC_SQL})
"""
