"""Column functions: Java-style splitting, number text, code points and line validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorkit.functions.numbers import java_text
from sensorkit.functions.text import code_points, split_dropping_trailing, starts_with


@pytest.mark.parametrize("text,sep,expected", [
    ("", ",", [""]),
    (",,,", ",", []),
    ("a,,b,,", ",", ["a", "", "b"]),
    (",a", ",", ["", "a"]),
    ("a,\r", ",", ["a", "\r"]),
    ("   ", " ", []),
    (" a  b ", " ", ["", "a", "", "b"]),
    (" \t ", " ", ["", "\t"]),
    ("x\ny", " ", ["x\ny"]),
])
def test_split_dropping_trailing(spark, text, sep, expected):
    row = spark.createDataFrame([(text,)], "s string").select(split_dropping_trailing(F.col("s"), sep)).first()
    assert row[0] == expected


def test_java_text(spark):
    values = [36.0, 1e7, 0.001, 0.0001, 12.345, 9999999.0, -0.0, 33.62]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(java_text(F.col("x"))).collect()] == \
        ["36.0", "1.0E7", "0.001", "1.0E-4", "12.345", "9999999.0", "-0.0", "33.62"]


def test_code_points_and_prefix(spark):
    # Made-up ids for the test: one outside the Basic Multilingual Plane, one decomposed accent.
    df = spark.createDataFrame([("sensor_\U0001F600",), ("é",), (" sensor_1",), ("sensor_1x",)], "s string")
    rows = df.select(code_points(F.col("s")).alias("n"), starts_with(F.col("s"), "sensor_1").alias("p")).collect()
    assert [r.n for r in rows] == [8, 2, 9, 9]
    assert [r.p for r in rows] == [False, False, False, True]


# Made-up CSV lines covering every rejection rule and the accepted variants.
LINES = [
    ("sensor_1,1772323206,33.3", True),
    ("sensor_1,1772323206,33.3,extra", True),
    ("sensor_1,1772323206,33.3,", True),
    ("SENSOR_1, 1772323206 , 33.3\r", True),
    ('"sensor_1",1772323206,1e1', True),
    ("sensor_1,1772323206123,-.5", True),
    ("sensor_1,+17,5.", True),
    ("", False),
    ("   ", False),
    ("sensor_1,1772323206", False),
    ("sensor_1,1772323206,", False),
    ("sensor_1,1772323206,n/a", False),
    ("sensor_1,1772323206,NaN", False),
    ("sensor_1,1772323206,Infinity", False),
    ("sensor_1,1772323206,1e999", False),
    ("sensor_1,17723.5,20.0", False),
    ("sensor_1,99999999999999999999,20.0", False),
    ("id,timestamp,temperature", False),
    ("x" * 3000, False),
]
