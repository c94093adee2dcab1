"""Sources (generator, landed files, CSV tables), time helpers and user-function operators."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorkit.functions.time import event_time, with_event_time, with_processing_time
from sensorkit.operators import udfs
from sensorkit.operators.transforms import print_lines, reading_text
from sensorkit.sources.collection import from_elements, readings_frame
from sensorkit.sources.generator import random_walk


def test_random_walk_is_repeatable_and_walks(spark):
    a = random_walk(spark, sensors=4, ticks=50, seed=3)
    b = random_walk(spark, sensors=4, ticks=50, seed=3, rows=7)
    rows_a = sorted(map(tuple, a.select("seq", "id", "timestamp", "temperature").collect()))
    rows_b = sorted(map(tuple, b.select("seq", "id", "timestamp", "temperature").collect()))
    assert len(rows_a) == 200 and [r[:3] for r in rows_a] == [r[:3] for r in rows_b]
    assert all(abs(x[3] - y[3]) < 1e-9 for x, y in zip(rows_a, rows_b))
    w = Window.partitionBy("id").orderBy("timestamp")
    steps = (a.withColumn("d", F.col("temperature") - F.lag("temperature").over(w))
             .where(F.col("d").isNotNull()).agg(F.avg("d"), F.stddev("d")).first())
    assert abs(steps[0]) < 0.5 and 0.7 < steps[1] < 1.3
    assert {r.id for r in a.select("id").distinct().collect()} == {f"sensor_{i}" for i in range(1, 5)}


def test_time_helpers(spark):
    df = spark.createDataFrame([(1_547_718_199, 1_547_718_199_500)], "s long, ms long")
    row = df.select(F.unix_micros(event_time(F.col("s"))).alias("a"),
                    F.unix_micros(event_time(F.col("ms"), "ms")).alias("b")).first()
    assert (row.a, row.b) == (1_547_718_199_000_000, 1_547_718_199_500_000)
    readings = readings_frame(spark, [("sensor_1", 1_547_718_199, 35.8)])
    assert "event_time" in with_event_time(readings, delay="2 seconds").columns
    assert with_processing_time(readings).select("pt").first()[0] == readings.select("proc_time").first()[0]


def test_mergeable_aggregate_matches_builtin(spark, small_dir):
    from sensorkit.sources.tables import read_readings, usable_readings

    readings = usable_readings(read_readings(spark, small_dir)).repartition(5)
    got = udfs.mergeable_aggregate(
        readings, ["id"], "temperature",
        create=lambda: (0, 0.0), add=lambda acc, v: (acc[0] + 1, acc[1] + v),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), result=lambda acc: acc[1] / acc[0])
    expected = {r.id: r.m for r in readings.groupBy("id").agg(F.avg("temperature").alias("m")).collect()}
    rows = got.collect()
    assert len(rows) == len(expected)
    assert all(abs(r.result - expected[r.id]) < 1e-9 for r in rows)


def test_grouped_fold_sorts_each_group(spark):
    df = spark.createDataFrame([("a", 3, 1.0), ("a", 1, 5.0), ("b", 2, 2.0), ("a", 2, 3.0)], "k string, o long, v double")

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "order": [",".join(str(x) for x in pdf["o"])]})

    out = udfs.grouped_fold(df, ["k"], "o", fold, T.StructType([T.StructField("k", T.StringType()),
                                                                 T.StructField("order", T.StringType())]))
    assert sorted(map(tuple, out.collect())) == [("a", "1,2,3"), ("b", "2")]


def test_print_format_and_reading_text(spark):
    values = from_elements(spark, [1, 2, 3])
    assert [r.value for r in print_lines(values, "ints").orderBy("value").collect()] == ["ints> 1", "ints> 2", "ints> 3"]
    readings = readings_frame(spark, [("sensor_1", 1547718199, 35.8), ("sensor_2", 1, 1e7)])
    texts = sorted(r.t for r in readings.select(reading_text(F.col("id"), F.col("timestamp"),
                                                             F.col("temperature")).alias("t")).collect())
    assert texts == ["SensorReading(id=sensor_1, timestamp=1547718199, temperature=35.8)",
                     "SensorReading(id=sensor_2, timestamp=1, temperature=1.0E7)"]
