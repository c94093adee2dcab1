"""A distributed generator of random-walk sensor readings, for load tests and demos.

Sensor ``n`` starts at ``20 * N(0, 1)`` and adds one ``N(0, 1)`` step per tick. Every
Gaussian comes from a hash of (seed, sensor, tick), so the data do not depend on how Spark
splits the work and a retried task produces the same rows. The running sum of steps is a
keyed prefix scan, so a long walk is cut into chunks like any hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.plans.scan import Running, keyed_scan


def _uniform(seed: int, *cols: Column) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of the columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def gaussian(seed: int, *cols: Column) -> Column:
    """A standard normal number from the columns, by the Box-Muller transform."""
    u1 = _uniform(seed, *cols, F.lit(1))
    u2 = _uniform(seed, *cols, F.lit(2))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def random_walk(spark: SparkSession, sensors: int = 10, ticks: int = 100, seed: int = 42,
                start_epoch_s: int = 1_547_718_199, step_s: int = 1, rows: int | None = None) -> DataFrame:
    """Readings of ``sensors`` random walks over ``ticks`` ticks, in the readings layout:
    seq, id (``sensor_<n>`` from 1), timestamp (epoch seconds), temperature, proc_time."""
    grid = spark.range(sensors * ticks).select(
        F.col("id").alias("seq"),
        (F.col("id") % sensors + 1).alias("_sensor"),
        (F.col("id") / sensors).cast("long").alias("_tick"))
    steps = grid.withColumn("_step", gaussian(seed, F.col("_sensor"), F.col("_tick")))
    walked = keyed_scan(steps, ["_sensor"], ["_tick"], [Running("_walk", "sum", F.col("_step"))], rows=rows)
    start = F.lit(20.0) * gaussian(seed, F.col("_sensor"), F.lit(-1))
    ts = F.lit(start_epoch_s) + F.col("_tick") * F.lit(step_s)
    return walked.select(
        "seq", F.concat(F.lit("sensor_"), F.col("_sensor").cast("string")).alias("id"), ts.alias("timestamp"),
        (start + F.col("_walk")).alias("temperature"), F.timestamp_seconds(ts).alias("proc_time"))
