"""The corpus pipeline: every stage's decisions take effect, and odd rows pass through."""

from __future__ import annotations

import corpus_pipeline
from sensorkit.llm.tables import read_table, stored


def test_stages(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, mid_dir), "stage-test")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] > 0.99 * counts[0] and counts[4] < counts[3] < counts[0]


def test_odd_rows_and_empty_table(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).where("text is null").count() == 0
    docs = read_table(spark, odd_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
    assert docs.count() == 0
