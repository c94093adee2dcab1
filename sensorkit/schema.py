"""Schemas of the tables and records sensorkit reads and writes. Nothing is inferred from data."""

from pyspark.sql import types as T

# A sensor reading as devices send it: id, event time in epoch seconds, temperature.
READING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])

# A reading as stored: arrival position and arrival (processing) time added.
READINGS_TABLE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("proc_time", T.TimestampType()),
])

# One raw line of a landed file.
LANDED_LINE = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# One record of a message topic.
TOPIC_RECORD = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The keyed target table of latest temperatures.
SENSOR_TEMP = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])
