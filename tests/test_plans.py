"""Physical plans: filters and column pruning reach the Parquet scan, grouped jobs aggregate
partially before the exchange, and the chunked scan exchanges the large side only once."""

from __future__ import annotations

import re

from sensorkit.plans import sensor_jobs
from sensorkit.plans.scan import ROWS_PER_CHUNK_CONF


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, small_dir):
    plan = _plan(sensor_jobs.temp_jump_alert(spark, small_dir))
    assert "PushedFilters: [IsNotNull(temperature)]" in plan
    assert "ReadSchema: struct<seq:bigint,id:string,temperature:double>" in plan
    plan = _plan(sensor_jobs.id_lengths(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,id:string>" in plan and "Exchange" not in plan


def test_chunked_scan_shuffles_the_large_side_once(spark, small_dir):
    spark.conf.set(ROWS_PER_CHUNK_CONF, "200")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = sensor_jobs.temp_jump_alert(spark, small_dir)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    # The window over (key, chunk) and the join use the same partitioning, so between the
    # join and the scan of the rows (its left subtree, printed first) there is one exchange.
    left = plan.split("SortMergeJoin", 1)[1].split("FileScan", 1)[0]
    assert left.count("Exchange") == 1, plan
