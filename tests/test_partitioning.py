"""Laws of the redistribution operators and of per-task hooks."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorkit.operators import partitioning, udfs
from sensorkit.sources.tables import read_readings


def test_by_key_keeps_rows_and_colocates(spark, small_dir):
    readings = read_readings(spark, small_dir)
    out = partitioning.by_key(readings.select("seq", "id"), 4)
    assert out.count() == readings.count()
    assert out.groupBy("id").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    assert out.agg(F.min("partition"), F.max("partition")).first() == (0, 3)


def test_shuffle_is_repeatable_and_balanced(spark, mid_dir):
    readings = read_readings(spark, mid_dir).select("seq", "id")
    a = partitioning.shuffled(readings, 4, seed=7).select("seq", F.col("partition").alias("a"))
    b = partitioning.shuffled(readings, 4, seed=7).select("seq", F.col("partition").alias("b"))
    assert a.join(b, "seq").where("a != b").count() == 0
    sizes = [r["count"] for r in a.groupBy("a").count().collect()]
    n = readings.count()
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 0.1 * n / 4


def test_rebalance_sizes(spark, mid_dir):
    readings = read_readings(spark, mid_dir).select("seq", "id")
    out = partitioning.rebalanced(readings, 4)
    sizes = [r["count"] for r in out.groupBy("partition").count().collect()]
    n = readings.count()
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 0.01 * n / 4 + 1


def test_single(spark, small_dir):
    out = partitioning.single(read_readings(spark, small_dir).select("seq", "id"))
    assert out.where("partition != 0").count() == 0


def test_task_index_hooks(spark, small_dir):
    readings = read_readings(spark, small_dir).repartition(3)
    out = udfs.with_task_index(readings)
    rows = out.collect()
    assert len(rows) == readings.count()
    assert {r.task for r in rows} <= set(range(3))

    calls = spark.sparkContext.accumulator(0)

    def setup(ctx):
        ctx["open"] = True

    def teardown(ctx):
        assert ctx["open"]
        calls.add(1)

    udfs.with_task_index(readings, setup=setup, teardown=teardown).count()
    assert calls.value == 3
