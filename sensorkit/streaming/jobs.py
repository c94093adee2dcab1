"""Streaming jobs. Each builds a ``DataStreamWriter`` over a stream ``DataFrame``; the caller
picks the trigger (``runner.run_available`` for a bounded run, a processing-time trigger for
a live service) and the checkpoint keeps source positions and state across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from sensorkit.functions.numbers import is_usable
from sensorkit.functions.parse import parse_readings
from sensorkit.session import expose_package
from sensorkit.operators.late import classify_lateness, window_results
from sensorkit.operators.leaders import highest_over_time
from sensorkit.operators.routing import connect, side_output_streams
from sensorkit.operators.windows import proc_time_windows
from sensorkit.operators.words import tokenize, word_count
from sensorkit.operators.words import word_count_running as number_words
from sensorkit.plans.scan import Running, keyed_scan
from sensorkit.plans.topic_jobs import filtered_csv, ingest_raw, parse_records, reading_texts
from sensorkit.sinks.files import epoch_writer, write_outputs
from sensorkit.sources.files import number_lines
from sensorkit.streaming import processors as P
from sensorkit.streaming.runner import to_epochs
from sensorkit.streaming.totals import RunningTotals


BatchFunction = Callable[[DataFrame, int], None]


def _usable(readings: DataFrame) -> DataFrame:
    return readings.where(is_usable(F.col("temperature")))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Stateful processors keep their state in RocksDB (spills to disk, checkpoints
    incrementally); the setting applies to queries started afterwards. Their Python workers
    are also told where to import sensorkit from."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    expose_package(spark)


def _stateful(readings: DataFrame, processor, output_schema, time_mode: str = "None") -> DataFrame:
    use_rocksdb_state(readings.sparkSession)
    return (_usable(readings).select("seq", "id", "timestamp", "temperature")
            .groupBy("id").transformWithStateInPandas(
                statefulProcessor=processor, outputStructType=output_schema,
                outputMode="Append", timeMode=time_mode))


def jump_alerts(readings: DataFrame, output: str, checkpoint: str, threshold: float = 10.0) -> DataStreamWriter:
    """Temperature jump alerts with the previous reading per sensor kept as state."""
    return to_epochs(_stateful(readings, P.JumpAlert(threshold), P.JUMP_ALERT_OUTPUT), output, checkpoint)


def count_window_averages(readings: DataFrame, output: str, checkpoint: str, size: int = 10,
                          slide: int = 2) -> DataStreamWriter:
    """Sliding count-window means per sensor, counter and last values kept as state."""
    return to_epochs(_stateful(readings, P.CountWindowAverage(size, slide), P.COUNT_WINDOW_OUTPUT),
                     output, checkpoint)


def retract_changelog(readings: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Per-sensor count and mean as an appended retract changelog."""
    return to_epochs(_stateful(readings, P.RetractChangelog(), P.CHANGELOG_OUTPUT), output, checkpoint)


def rolling_states(readings: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """For every reading its sensor's count, first timestamp and maximum so far."""
    return to_epochs(_stateful(readings, P.RollingState(), P.ROLLING_STATE_OUTPUT), output, checkpoint)


def record_highs(readings: DataFrame, records: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Readings that beat their sensor's record. The first run starts from ``records`` (id, record_temp,
    record_seq), for example those of a history that a batch job has handled; later runs go on from the
    checkpoint."""
    use_rocksdb_state(readings.sparkSession)
    found = (_usable(readings).select("seq", "id", "temperature").groupBy("id").transformWithStateInPandas(
        statefulProcessor=P.RecordHigh(), outputStructType=P.RECORD_OUTPUT, outputMode="Append", timeMode="None",
        initialState=records.groupBy("id")))
    return to_epochs(found, output, checkpoint)


def feed_divergence(readings: DataFrame, records: DataFrame, output: str, checkpoint: str,
                    threshold: float = 10.0) -> DataStreamWriter:
    """Readings at least ``threshold`` away from what their sensor last sent to the topic before them.

    Both streams must come in the order of their times (arrival and producer time). A reading waits until the
    topic has passed its time, so the result does not depend on which stream is ahead. The waiting
    readings, and the topic records that a waiting or later reading can need, are kept per micro-batch in
    ``checkpoint/held``. A replayed batch rewrites its own folders.
    """
    sent = parse_readings(records, "value", keep=("ts", "partition", "offset"))[0]
    both = connect(
        _usable(readings).select(F.unix_micros("proc_time").alias("at"), "id", "seq", "temperature"),
        sent.select(F.unix_micros("ts").alias("at"), "id", F.col("partition").cast("long"), "offset", "temperature"))
    is_reading, at = F.col("seq").isNotNull(), F.col("at")

    def write(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id > 0:
            held = batch.sparkSession.read.schema(batch.schema).parquet(f"{checkpoint}/held/{epoch_id - 1}")
            batch = batch.unionByName(held)
        batch.persist()
        try:
            arrived, passed = batch.agg(F.max(F.when(is_reading, at)), F.max(F.when(~is_reading, at))).first()
            due = is_reading & F.coalesce(at < F.lit(passed).cast("long"), F.lit(False))
            record = F.when(~is_reading, F.struct("at", "partition", "offset", "temperature"))
            # At equal times topic records come before readings.
            met = keyed_scan(batch.withColumn("_reading", is_reading), ["id"], ["at", "_reading"],
                             [Running("_newest", "max", record)])
            topic_temp = F.col("_newest.temperature")
            (met.where(due & (F.abs(F.col("temperature") - topic_temp) >= threshold))
             .select("seq", "id", topic_temp.alias("topic_temp"), "temperature")
             .write.mode("overwrite").parquet(f"{output}/_epoch={epoch_id}"))
            # Of the records that all readings still to compare come after, only each sensor's newest counts.
            both_passed = None if arrived is None or passed is None else min(arrived, passed)
            settled = ~is_reading & F.coalesce(at <= F.lit(both_passed).cast("long"), F.lit(False))
            newest = (batch.where(settled).groupBy("id").agg(F.max(record).alias("r"))
                      .select("id", "r.*", F.lit(None).cast("long").alias("seq")))
            (batch.where(~due & ~settled).unionByName(newest)
             .write.mode("overwrite").parquet(f"{checkpoint}/held/{epoch_id}"))
        finally:
            batch.unpersist()

    expose_package(readings.sparkSession)
    return both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def session_changelog(readings: DataFrame, output: str, checkpoint: str, gap_s: int = 60) -> DataStreamWriter:
    """Each sensor's activity sessions as a changelog that late readings correct."""
    return to_epochs(_stateful(readings, P.SessionChangelog(gap_s), P.SESSION_OUTPUT), output, checkpoint)


def count_window_state(spark: SparkSession, checkpoint: str, slide: int = 2) -> DataFrame:
    """What a stopped ``count_window_averages`` stream holds: id, readings, last_temps, and waiting (whether
    the last reading is in no emitted mean yet)."""
    state = spark.read.format("statestore").option("stateVarName", "window").load(checkpoint)
    return state.select("key.id", "value.readings", "value.last_temps").withColumn(
        "waiting", F.col("readings") % slide != 0)


def tumbling_windows(readings: DataFrame, output: str, checkpoint: str, size: str = "15 seconds",
                     delay: str = "0 seconds") -> DataStreamWriter:
    """Count and temperature sum per sensor and processing-time window, each emitted once: when
    the arrival time, which never decreases, has passed the window's end."""
    timed = _usable(readings).withWatermark("proc_time", delay)
    windows = proc_time_windows(timed, size, "id", "proc_time", F.count(F.lit(1)).alias("count"),
                                F.min_by("timestamp", "seq").alias("timestamp"),
                                F.sum("temperature").alias("temperature"))
    return to_epochs(windows, output, checkpoint)


def rising_alerts(readings: DataFrame, output: str, checkpoint: str, interval_ms: int = 10_000) -> DataStreamWriter:
    """Rising-temperature alerts with processing-time timers on the wall clock."""
    use_rocksdb_state(readings.sparkSession)
    alerts = (_usable(readings).select("seq", "id", "temperature")
              .groupBy("id").transformWithStateInPandas(
                  statefulProcessor=P.RisingAlert(interval_ms), outputStructType=P.RISING_ALERT_OUTPUT,
                  outputMode="Append", timeMode="ProcessingTime"))
    return to_epochs(alerts, output, checkpoint)


def replayed_rising_alerts(readings: DataFrame, output: str, checkpoint: str,
                           interval_ms: int = 10_000) -> DataStreamWriter:
    """Rising-temperature alerts with the readings' arrival time as the clock."""
    use_rocksdb_state(readings.sparkSession)
    # Arrival times never decrease; a watermark 1 ms behind keeps readings that arrive at once.
    timed = _usable(readings).withWatermark("proc_time", "1 millisecond")
    alerts = (timed.select("seq", "id", "temperature", "proc_time", F.unix_micros("proc_time").alias("clock"))
              .groupBy("id").transformWithStateInPandas(
                  statefulProcessor=P.RisingReplay(interval_ms), outputStructType=P.RISING_ALERT_OUTPUT,
                  outputMode="Append", timeMode="EventTime"))
    return to_epochs(alerts, output, checkpoint)


LATE_WINDOW_OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("window_start", T.LongType()), T.StructField("window_end", T.LongType()),
    T.StructField("at_seq", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.LongType()), T.StructField("temperature", T.DoubleType()),
])


def late_window_minimums(readings: DataFrame, output: str, checkpoint: str, size_s: int = 15, delay_s: int = 3,
                         lateness_s: int = 60) -> DataStreamWriter:
    """Three-tier late-data window job (on time, late update, too late) on a live stream.

    Every reading meets the watermark that the readings before it have set, also within a micro-batch, so
    the rows do not depend on how the stream is cut. A window's on-time row comes with the micro-batch that
    moves the watermark past its end. Rows go to ``output/data``, the accepted readings of windows that can
    still change to ``output/open``, and the latest event time to ``output/clock``. A replayed batch
    rewrites its own folders.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, latest = batch.sparkSession, None
        if epoch_id > 0:
            latest = spark.read.schema("latest long").parquet(f"{output}/clock/{epoch_id - 1}").first()[0]
        rows = _usable(batch).select("seq", "id", "timestamp", "temperature")
        tagged = classify_lateness(rows, size_s, delay_s, lateness_s, latest=latest).withColumn("fresh", F.lit(True))
        if epoch_id > 0:
            held = spark.read.schema(tagged.schema).parquet(f"{output}/open/{epoch_id - 1}")
            tagged = tagged.unionByName(held.withColumn("fresh", F.lit(False)))
        tagged.persist()
        try:
            newest = tagged.agg(F.max("timestamp")).first()[0]
            now = max((t for t in (latest, newest) if t is not None), default=None)
            watermark = F.lit(None if now is None else now - delay_s).cast("long")
            before = F.lit(None if latest is None else latest - delay_s).cast("long")
            end = F.col("window_end")
            closes = (end <= watermark) & (before.isNull() | (end > before))
            due = F.when(F.col("kind") == "on_time", closes).otherwise(F.col("fresh"))
            (window_results(tagged, keep=("fresh",)).where(due).drop("fresh")
             .write.mode("overwrite").parquet(f"{output}/data/_epoch={epoch_id}"))
            (tagged.where((F.col("kind") != "too_late") & (end + lateness_s > watermark))
             .write.mode("overwrite").parquet(f"{output}/open/{epoch_id}"))
            spark.createDataFrame([(now,)], "latest long").write.mode("overwrite").parquet(f"{output}/clock/{epoch_id}")
        finally:
            tagged.unpersist()

    expose_package(readings.sparkSession)
    return readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def group_count_avg_updates(readings: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Count and mean per sensor in update mode: each micro-batch writes the changed rows."""
    agg = _usable(readings).groupBy("id").agg(F.count("id").alias("cnt"), F.avg("temperature").alias("avgTemp"))
    return to_epochs(agg, output, checkpoint, mode="update")


def word_count_updates(lines: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Word counts over landed text files in update mode: changed counts per micro-batch."""
    return to_epochs(word_count(tokenize(lines, keep=())), output, checkpoint, mode="update")


def word_count_running_updates(lines: DataFrame, output: str, checkpoint: str, span: int = 20) -> DataStreamWriter:
    """Per word occurrence, in (file, line_no, pos) order, the word's count so far.

    Each micro-batch numbers its own occurrences with the chunked scan and adds the counts of
    all earlier batches. Rows go to ``output/data``, the batch's own counts to ``output/totals``. A
    replayed batch rewrites its own folders.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        numbered = number_lines(batch).persist()
        try:
            tokens = tokenize(numbered)
            totals = RunningTotals(batch.sparkSession, f"{output}/totals", "word string, total long", span)
            rows = number_words(tokens).join(totals.before(epoch_id), "word", "left")
            count = F.col("count") + F.coalesce("total", F.lit(0))
            (rows.select("file", "line_no", "pos", "word", count.alias("count"))
             .write.mode("overwrite").parquet(f"{output}/data/_epoch={epoch_id}"))
            totals.add(epoch_id, word_count(tokens).withColumnRenamed("count", "total"))
        finally:
            numbered.unpersist()

    expose_package(lines.sparkSession)
    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def highest_means(readings: DataFrame, output: str, checkpoint: str, span: int = 20) -> DataStreamWriter:
    """For every reading, the highest mean temperature that any sensor has after it: seq, id, avgTemp.

    Rows go to ``output/data``, each micro-batch's counts and sums per sensor to ``output/totals``.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = _usable(batch).select("seq", "id", "temperature")
        totals = RunningTotals(batch.sparkSession, f"{output}/totals", "id string, n long, total double", span)
        before = totals.before(epoch_id)
        own = keyed_scan(rows, ["id"], ["seq"], [Running("_n", "count"), Running("_total", "sum", F.col("temperature"))])
        zero = F.lit(0)
        mean = (F.col("_total") + F.coalesce("total", zero)) / (F.col("_n") + F.coalesce("n", zero))
        highest = highest_over_time(own.join(before, "id", "left").select("seq", "id", mean.alias("avgTemp")),
                                    before.select("id", (F.col("total") / F.col("n")).alias("avgTemp")), value="avgTemp")
        highest.write.mode("overwrite").parquet(f"{output}/data/_epoch={epoch_id}")
        totals.add(epoch_id, rows.groupBy("id").agg(F.count("*").alias("n"), F.sum("temperature").alias("total")))

    expose_package(readings.sparkSession)
    return readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def lines_copy(lines: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Landed lines with their numbers appended as they arrive, each file once."""
    write = epoch_writer(output)
    expose_package(lines.sparkSession)
    return (lines.writeStream.foreachBatch(lambda batch, epoch_id: write(number_lines(batch), epoch_id))
            .option("checkpointLocation", checkpoint))


def topic_raw_copy(records: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Every topic record appended to a raw table as text."""
    return to_epochs(ingest_raw(records), output, checkpoint)


def topic_parse(records: DataFrame, output: str, rejects: str, checkpoint: str) -> DataStreamWriter:
    """Parsed readings to ``output`` and rejected records with a reason to ``rejects``, per batch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            valid, rejected = parse_records(batch)
            valid.write.mode("overwrite").parquet(f"{output}/_epoch={epoch_id}")
            rejected.write.mode("overwrite").parquet(f"{rejects}/_epoch={epoch_id}")
        finally:
            batch.unpersist()

    expose_package(records.sparkSession)
    return records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def topic_side_outputs(records: DataFrame, output: str, checkpoint: str, threshold: float = 30.0) -> DataStreamWriter:
    """Parsed readings above ``threshold`` to the sink ``output/main``, the others to ``output/lowTemp``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        valid = parse_records(batch)[0].persist()
        try:
            write_outputs(side_output_streams(valid, threshold=threshold), output, epoch_id)
        finally:
            valid.unpersist()

    expose_package(records.sparkSession)
    return records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def topic_republish_csv(records: DataFrame, send: BatchFunction, checkpoint: str,
                        sensor: str = "sensor_6") -> DataStreamWriter:
    """Publish one sensor's readings as '<id>,<temp>' messages; ``send`` delivers each micro-batch, for
    example ``sensorkit.sinks.topics.message_sender``."""
    return _republish(filtered_csv(records, sensor), send, checkpoint)


def topic_republish_text(records: DataFrame, send: BatchFunction, checkpoint: str) -> DataStreamWriter:
    """Publish every valid reading as a reading text."""
    return _republish(reading_texts(records), send, checkpoint)


def _republish(messages: DataFrame, send: BatchFunction, checkpoint: str) -> DataStreamWriter:
    expose_package(messages.sparkSession)
    return messages.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)


def running_count(readings: DataFrame, output: str, checkpoint: str, order: str = "seq") -> DataStreamWriter:
    """Global running count over arrival order, surviving restarts.

    Each micro-batch numbers its own rows with the chunked scan and adds the total of all
    earlier batches, so the counts of separate runs add up. Rows go to ``output/data`` and a
    one-row cumulative total per batch to ``output/totals``; a batch reads only the totals
    of earlier batches, and a replayed batch rewrites its own folders with the same numbers.
    """
    from sensorkit.operators.rolling import running_count as number

    data, totals = f"{output}/data", f"{output}/totals"

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        before = 0
        if epoch_id > 0:
            earlier = spark.read.schema("total long, _epoch long").parquet(totals)
            before = earlier.where(F.col("_epoch") < epoch_id).agg(F.max("total")).first()[0] or 0
        counted = number(batch.select(order)).select(order, (F.col("count") + F.lit(before)).alias("count"))
        counted.write.mode("overwrite").parquet(f"{data}/_epoch={epoch_id}")
        written = spark.read.parquet(f"{data}/_epoch={epoch_id}").count()
        spark.createDataFrame([(before + written,)], "total long").write.mode("overwrite").parquet(
            f"{totals}/_epoch={epoch_id}")

    expose_package(readings.sparkSession)
    return readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def parse_landed_files(lines: DataFrame, output: str, quarantine: str, checkpoint: str) -> DataStreamWriter:
    """Landed CSV reading files to a typed table, and lines that do not parse, with file,
    line number and reason, to a quarantine folder. A file is read once, also after a restart."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        numbered = number_lines(batch).persist()
        try:
            valid, rejected = parse_readings(numbered, "line", keep=("file", "line_no"))
            valid.write.mode("overwrite").parquet(f"{output}/_epoch={epoch_id}")
            rejected.write.mode("overwrite").parquet(f"{quarantine}/_epoch={epoch_id}")
        finally:
            numbered.unpersist()

    expose_package(lines.sparkSession)
    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def timer_log(readings: DataFrame, output: str, checkpoint: str, delay_ms: int = 5000) -> DataStreamWriter:
    """Element rows and processing-time timer firings per sensor, on the wall clock."""
    use_rocksdb_state(readings.sparkSession)
    out = (_usable(readings).select("seq", "id").groupBy("id").transformWithStateInPandas(
        statefulProcessor=P.TimerLog(delay_ms), outputStructType=P.TIMER_LOG_OUTPUT,
        outputMode="Append", timeMode="ProcessingTime"))
    return to_epochs(out, output, checkpoint)


def history_lists(readings: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Per-sensor list state of all temperatures; each micro-batch emits the changed lengths."""
    return to_epochs(_stateful(readings, P.HistoryList(), P.HISTORY_OUTPUT), output, checkpoint)


def band_maps(readings: DataFrame, output: str, checkpoint: str, clear_each: bool = True) -> DataStreamWriter:
    """Per-sensor map state by temperature band (read, write, optional clear per reading)."""
    from sensorkit.operators.routing import band_split

    use_rocksdb_state(readings.sparkSession)
    banded = band_split(_usable(readings)).select("seq", "id", "band", "temperature")
    out = banded.groupBy("id").transformWithStateInPandas(
        statefulProcessor=P.BandMap(clear_each), outputStructType=P.MAP_STATE_OUTPUT,
        outputMode="Append", timeMode="None")
    return to_epochs(out, output, checkpoint)
