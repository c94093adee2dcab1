"""Numbering lines of files that several tasks read, running totals, publishing, and number text."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from sensorkit.functions.numbers import java_text
from sensorkit.plans import sensor_jobs
from sensorkit.sinks.topics import message_sender
from sensorkit.streaming import jobs
from sensorkit.streaming.sources import landed_lines_stream


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.openCostInBytes": "16", "spark.sql.files.maxPartitionBytes": "700"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def parse_files(lines, output, checkpoint):
    return jobs.parse_landed_files(lines, f"{output}/valid", f"{output}/quarantine", checkpoint)


@pytest.mark.parametrize("job", [jobs.lines_copy, parse_files, jobs.word_count_running_updates])
def test_many_small_files_are_listed_in_few_tasks(spark, job):
    folder = tempfile.mkdtemp(prefix="sensorkit-lines-test-")
    files = 4 * spark.sparkContext.defaultParallelism + 40
    os.mkdir(f"{folder}/landing")
    for i in range(files):
        with open(f"{folder}/landing/{i}.txt", "w") as file:
            file.write(f"a b\nsensor_{i},1,2.5\n")
    stream = job(landed_lines_stream(spark, f"{folder}/landing"), f"{folder}/out", f"{folder}/state")
    query = stream.trigger(availableNow=True).start()
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for run in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(run).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) < files // 2


def test_replayed_messages_name_the_same_source(spark):
    class Producer:
        """Keeps messages in a file per flush, as no broker runs in tests."""

        def __init__(self, folder):
            self.folder, self.sent = folder, []

        def send(self, topic, value, headers):
            self.sent.append(f"{topic}|{dict(headers)['source'].decode()}|{value.decode()}\n")

        def flush(self):
            with open(f"{self.folder}/{random.SystemRandom().random()}", "w") as file:
                file.writelines(self.sent)
            self.sent = []

    folder = tempfile.mkdtemp(prefix="sensorkit-topic-test-")
    messages = spark.createDataFrame([(0, 1, "a"), (0, 2, "b"), (1, 1, "a")], "partition int, offset long, value string")
    for _ in range(2):
        message_sender("out", lambda: Producer(folder))(messages, 0)
    lines = [line for name in os.listdir(folder) for line in open(f"{folder}/{name}")]
    assert len(lines) == 6 and set(lines) == {"out|0:1|a\n", "out|0:2|b\n", "out|1:1|a\n"}


def test_doubles_print_in_their_shortest_form(spark):
    texts = {2.0e23: "2.0E23", -2.0e23: "-2.0E23", 36.0: "36.0", 1e7: "1.0E7", 1e-4: "1.0E-4", 0.001: "0.001", -0.0: "-0.0",
             9999999.999999998: "9999999.999999998", 0.1 + 0.2: "0.30000000000000004", 123456.7890123456: "123456.7890123456",
             1.7976931348623157e308: "1.7976931348623157E308", float("inf"): "Infinity", 8.41e21: "8.41E21", 5e-324: "4.9E-324"}
    frame = spark.createDataFrame([(v,) for v in texts], "v double")
    assert {r.v: r.text for r in frame.select("v", java_text(F.col("v")).alias("text")).collect()} == texts


def test_hooks_run_once_per_task_of_the_job(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="sensorkit-hooks-test-")
    note = lambda name: lambda task: open(f"{folder}/{name}-{task['task']}-{random.SystemRandom().random()}", "w").close()
    tasks = {r.task for r in sensor_jobs.id_with_task_index(spark, small_dir, note("setup"), note("teardown")).collect()}
    assert sorted(name.rsplit("-", 1)[0] for name in os.listdir(folder)) == sorted(
        f"{hook}-{task}" for hook in ("setup", "teardown") for task in tasks)
