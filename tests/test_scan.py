"""The chunked keyed scan equals the single-window scan for every kind of running value,
null keys included, and the global rank numbers rows in order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sensorkit.plans.scan import Chunking, Running, global_rank, keyed_scan, plan_chunks


def _rows(n=300, seed=5):
    rng = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", None]
    return [(i * 7 + rng.randint(0, 3), rng.choice(keys), rng.choice([None, 1.0, 2.5, 2.5, -3.0]))
            for i in range(n)]


def specs():
    return [
        Running("mx", "max", F.col("v")),
        Running("mn_before", "min", F.col("v"), inclusive=False),
        Running("total", "sum", F.col("v")),
        Running("n", "count"),
        Running("prev", "lag", F.col("o")),
        Running("next", "lead", F.col("o")),
        Running("first_v", "first", F.col("v")),
        Running("all_max", "max", F.col("v"), whole=True),
        Running("all_n", "count", whole=True),
    ]


def test_chunked_equals_plain(spark):
    df = spark.createDataFrame(_rows(), "o long, k string, v double")
    plain = keyed_scan(df, ["k"], ["o"], specs(), chunking=Chunking("o", 0, 1, 1))
    for rows in (3, 17, 1000):
        chunked = keyed_scan(df, ["k"], ["o"], specs(), chunking=plan_chunks(df, "o", rows))
        assert sorted(map(tuple, chunked.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_global_scan(spark):
    df = spark.createDataFrame(_rows(), "o long, k string, v double")
    out = keyed_scan(df, [], ["o"], [Running("n", "count"), Running("seen", "max", F.col("o"), inclusive=False)],
                     chunking=plan_chunks(df, "o", 10))
    rows = sorted(out.collect(), key=lambda r: r.o)
    assert [r.n for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.seen is None or r.seen < r.o for r in rows)


def test_global_rank(spark):
    files = spark.createDataFrame([(f"f{i:03d}",) for i in random.Random(1).sample(range(500), 200)], "file string")
    ranked = sorted((r.file, r.rank) for r in global_rank(files, ["file"], "rank", partitions=7).collect())
    assert [r for _, r in ranked] == list(range(200))
