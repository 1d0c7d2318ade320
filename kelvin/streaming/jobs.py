"""Streaming jobs: sources, stateful operators and exactly-once sinks.

Each ``*_stream`` function maps a streaming DataFrame to a streaming
DataFrame; each ``run_*`` function starts a query whose checkpoint (offsets,
commits and state) lives under a checkpoint folder, by default below the
cluster's ``spark.checkpoint.dir``.  Re-running a ``run_*`` function with the
same checkpoint resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvin.functions.text import java_double_text
from kelvin.operators.text import non_empty_tokens
from kelvin.plans.landed import record_text
from kelvin.session import checkpoint_root, ensure_conf
from kelvin.sources import parsing
from kelvin.sources.files import numbered_lines
from kelvin.streaming.processors import (FollowupProcessor, JumpAlertProcessor, KeyedProfileProcessor,
                                         MovingWindowProcessor, RisingAlertProcessor, RollingProcessor,
                                         RunningCountProcessor, SilenceProcessor)

JUMP_SCHEMA = "id string, seq long, previous double, current double"
RUNNING_SCHEMA = "line_id long, pos int, word string, count long"
RISING_SCHEMA = "id string, armed_at timestamp, fired_at timestamp"
PROFILE_SCHEMA = "id string, last_temp double, last_three array<double>, min_temp double, n long, last_seq long"
FOLLOWUP_SCHEMA = "id string, due long"
SILENCE_SCHEMA = "id string, silent_from long"
MOVING_SCHEMA = "seq long, id string, ts long, cnt long, avg_temp double"


def checkpoint_for(spark: SparkSession, name: str, location: str | None = None) -> str:
    """The checkpoint folder of a named query (explicit, or below ``spark.checkpoint.dir``)."""
    return location or f"{checkpoint_root(spark)}/{name}"


# Sources -------------------------------------------------------------------------------------------


def parquet_stream(spark: SparkSession, folder: str, schema, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (explicit schema, optional rate limit)."""
    ensure_conf(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landed_lines_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Newly landed text files as lines ``(file, line_no, value)``.

    Each file is read whole (one record per file) so its lines keep their
    1-based numbers; ``maxFilesPerTrigger`` bounds each micro-batch, and the
    checkpoint's file log guarantees every file is taken exactly once.
    """
    ensure_conf(spark)
    whole = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(landing, wholetext=True)
    return numbered_lines(whole)


def topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Records of a message topic as ``(partition, offset, timestamp, key, value)``, key and value as text.

    ``starting`` is ``"earliest"`` or ``"latest"``; once a query has a
    checkpoint it resumes from its committed offsets instead.  Needs the
    Kafka connector on the classpath.
    """
    ensure_conf(spark)
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select("partition", "offset", "timestamp", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


# Operators -----------------------------------------------------------------------------------------


def dedupe_stream(readings: DataFrame, clock: str = "arrival_ts", delay: str = "10 minutes") -> DataFrame:
    """Drop repeated deliveries (same ``seq``), keeping seen ids only while copies can still arrive.

    Copies of a delivery share its arrival time, so state for a ``seq`` is
    dropped once the watermark on the arrival clock passes it by ``delay``.
    """
    return readings.withWatermark(clock, delay).dropDuplicatesWithinWatermark(["seq"])


def jump_alert_stream(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Jump alerts with the previous temperature per sensor kept as state."""
    rows = readings.where(F.col("id").isNotNull() & F.col("temperature").isNotNull()).select("id", "seq", "temperature")
    return rows.groupBy("id").transformWithStateInPandas(
        JumpAlertProcessor(threshold), JUMP_SCHEMA, "Append", "None")


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """Running word counts with the count per word kept as state."""
    occ = non_empty_tokens(lines)
    return occ.groupBy("word").transformWithStateInPandas(RunningCountProcessor(), RUNNING_SCHEMA, "Append", "None")


def has_watermark(df: DataFrame, column: str) -> bool:
    """Whether ``column`` already carries an event-time watermark."""
    return "spark.watermarkDelayMs" in df.schema[column].metadata


def rising_alert_stream(readings: DataFrame, interval_s: int = 10, baseline: str = "previous") -> DataFrame:
    """Rising alerts with timers on the recorded arrival clock.

    The watermark on ``arrival_ts`` (added here unless the input already has
    one) fires timers that are still pending when no later reading arrives.
    """
    rows = (readings.where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
            .select("id", "seq", "temperature", "arrival_ts"))
    if not has_watermark(rows, "arrival_ts"):
        rows = rows.withWatermark("arrival_ts", "0 seconds")
    return rows.groupBy("id").transformWithStateInPandas(
        RisingAlertProcessor(interval_s * 1000, baseline), RISING_SCHEMA, "Append", "EventTime")


def keyed_profile_stream(readings: DataFrame) -> DataFrame:
    """Per-sensor profile (value, list and reducing state), updated after each micro-batch."""
    rows = readings.where(F.col("id").isNotNull() & F.col("temperature").isNotNull()).select("id", "seq", "temperature")
    return rows.groupBy("id").transformWithStateInPandas(KeyedProfileProcessor(3), PROFILE_SCHEMA, "Append", "None")


def followup_stream(readings: DataFrame, delay_s: int = 60, watermark_delay: str = "0 seconds") -> DataFrame:
    """Event-time follow-ups ``delay_s`` after each reading, fired when the watermark passes them."""
    rows = (readings.where(F.col("id").isNotNull())
            .select("id", "ts", F.timestamp_seconds("ts").alias("event_time"))
            .withWatermark("event_time", watermark_delay))
    return rows.groupBy("id").transformWithStateInPandas(
        FollowupProcessor(delay_s * 1000), FOLLOWUP_SCHEMA, "Append", "EventTime")


def moving_window_stream(readings: DataFrame, before: int = 2, watermark_delay: str = "3 seconds") -> DataFrame:
    """Count and mean of each reading and the ``before`` ones ahead of it in event-time order, per sensor.

    A reading comes out once the watermark, ``watermark_delay`` behind the largest event
    time, has passed it, so readings that late still find their place.  Spark drops later
    ones.  Readings without an id or a temperature take no part.
    """
    rows = (readings.where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
            .select("id", "seq", "ts", "temperature", F.timestamp_seconds("ts").alias("event_time"))
            .withWatermark("event_time", watermark_delay))
    return rows.groupBy("id").transformWithStateInPandas(
        MovingWindowProcessor(before), MOVING_SCHEMA, "Append", "EventTime")


def silence_stream(readings: DataFrame, limit_s: int = 60, watermark_delay: str = "0 seconds") -> DataFrame:
    """Silence alerts raised when the event-time watermark passes ``silent_from + limit_s``.

    Each gap is reported, also one that ended before the watermark passed it.
    Readings that arrive behind the watermark are dropped by the event-time operator,
    so with a short ``watermark_delay`` a gap may be reported that the whole-table job would close.
    """
    rows = (readings.where(F.col("id").isNotNull())
            .select("id", "ts", F.timestamp_seconds("ts").alias("event_time"))
            .withWatermark("event_time", watermark_delay))
    return rows.groupBy("id").transformWithStateInPandas(
        SilenceProcessor(limit_s * 1000), SILENCE_SCHEMA, "Append", "EventTime")


def topic_ingest_stream(records: DataFrame, retry_horizon: str = "1 hour") -> DataFrame:
    """Parse topic records into readings, dropping producer retries seen within ``retry_horizon``.

    A retry repeats the key and value of an earlier record of the same
    partition; the state that recognises it is kept for ``retry_horizon`` of
    the broker clock.  Output keeps ``valid`` and ``reason`` so one
    ``foreachBatch`` can append readings and quarantine the rest.
    """
    deduped = (records.withWatermark("timestamp", retry_horizon)
               .dropDuplicatesWithinWatermark(["partition", "key", "value"]))
    return parsing.parse_lines(deduped, keep=("partition", "offset"), keep_value=True)


def rolling_stream(readings: DataFrame, kind: str) -> DataFrame:
    """Running aggregate per sensor in arrival order (``RollingProcessor`` kinds), one row per reading.

    ``changelog`` counts every reading, null ids included; the other kinds
    skip readings without an id or a temperature.
    """
    if kind == "changelog":
        rows = readings.select("id", "seq", F.lit(0).cast("long").alias("ts"), F.lit(0.0).alias("temperature"))
    else:
        rows = (readings.where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
                .select("id", "seq", "ts", "temperature"))
    return rows.groupBy("id").transformWithStateInPandas(
        RollingProcessor(kind), RollingProcessor.SCHEMAS[kind], "Append", "None")


def append_stream(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """An insert-only result (readings above ``threshold``) as an append-only stream of typed rows."""
    return readings.where(F.col("temperature") > F.lit(threshold)).select("seq", "id", "ts", "temperature")


def run_append_stream(readings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append the insert-only result to parquet files; the file sink commits each batch once."""
    return (append_stream(readings).writeStream.outputMode("append").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_count_upserts(counts: DataFrame, client_factory, checkpoint: str,
                      index: str = "sensor_count") -> StreamingQuery:
    """Keep running counts ``(id, cnt)`` upserted as documents keyed by id.

    The aggregate runs in update mode; each micro-batch upserts the changed
    counts, and replaying a batch rewrites the same documents.
    """
    from kelvin.sinks import search

    def upsert(batch: DataFrame, batch_id: int) -> None:
        search.write_documents(search.documents(batch, F.col("id"), ["id", "cnt"]), index, client_factory)

    return (counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def event_windows_stream(readings: DataFrame, size_s: int = 10, slide_s: int | None = None,
                         delay: str = "3 seconds") -> DataFrame:
    """Per-sensor event-time windows on a stream: count, minimum and last-arrived time.

    Windows are emitted once (append mode) when the watermark, ``delay``
    behind the largest event time seen, passes their end; rows behind the
    watermark are dropped by Spark (the late-data job keeps them instead).
    """
    rows = (readings.where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
            .withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay))
    slide = f"{slide_s} seconds" if slide_s else None
    win = F.window("event_time", f"{size_s} seconds", slide) if slide else F.window("event_time", f"{size_s} seconds")
    return (rows.groupBy("id", win.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_temp"),
                 F.max_by("ts", "seq").alias("last_ts"))
            .select("id", F.unix_seconds(F.col("w.end")).alias("window_end"), "n", "min_temp", "last_ts"))


def session_stream(readings: DataFrame, gap_s: int = 10, delay: str = "3 seconds") -> DataFrame:
    """Per-sensor event-time sessions on a stream, emitted when the watermark passes their end."""
    rows = (readings.where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
            .withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay))
    return (rows.groupBy("id", F.session_window("event_time", f"{gap_s} seconds").alias("s"))
            .agg(F.min("ts").alias("session_start"), (F.max("ts") + F.lit(gap_s)).alias("session_end"),
                 F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_temp"))
            .select("id", "session_start", "session_end", "n", "min_temp"))


def record_text_stream(records: DataFrame) -> DataFrame:
    """Topic records as ``SensorReading(id,ts,temperature)`` text, with invalid records kept apart.

    Output: partition, offset, valid, value (the record text for valid
    records, the original value otherwise) and reason.  Publishing takes the
    valid rows; the rest go to a report.
    """
    parsed = parsing.parse_lines(records, keep=("partition", "offset"), keep_value=True)
    return parsed.select("partition", "offset", "valid",
                         F.when(F.col("valid"), record_text()).otherwise(F.col("value")).alias("value"), "reason")


def sensor_csv_stream(records: DataFrame, sensor: str = "sensor_1") -> DataFrame:
    """Topic values read as a three-field CSV table; one sensor's ``id,temp`` as CSV messages."""
    table = parsing.valid_readings(records, keep=("partition", "offset"), exact_fields=True)
    kept = table.where(F.col("id") == F.lit(sensor))
    return kept.select("partition", "offset", "id", F.col("temperature").alias("temp"),
                       F.concat(F.col("id"), F.lit(","), java_double_text("temperature")).alias("value"))


def run_topic_to_topic(spark: SparkSession, servers: str, in_topic: str, out_topic: str, report: str,
                       checkpoint: str | None = None, starting: str = "earliest"):
    """Read sensor messages, publish their record text to ``out_topic`` and report invalid records.

    Two queries share the parsed stream: one publishes valid records, one
    appends invalid ones to the ``report`` folder.  Each keeps its offsets in
    its own checkpoint, so a restart resumes after the last committed
    micro-batch.  Needs the Kafka connector on the classpath.
    """
    from kelvin.sinks import topics

    parsed = record_text_stream(topic_stream(spark, servers, in_topic, starting))
    root = checkpoint_for(spark, f"topic_to_topic_{out_topic}", checkpoint)
    published = topics.publish_stream(parsed.where("valid").select("value"), servers, out_topic, f"{root}/publish")
    reported = (parsed.where("NOT valid").writeStream.format("parquet").option("path", report)
                .option("checkpointLocation", f"{root}/report").start())
    return published, reported


def group_count_stream(readings: DataFrame) -> DataFrame:
    """Continuously updated count per sensor (write with output mode ``update``)."""
    return readings.groupBy("id").agg(F.count(F.lit(1)).alias("count"))


# Sink-side jobs ------------------------------------------------------------------------------------


def run_text_sink(spark: SparkSession, landing: str, out: str, checkpoint: str | None = None,
                  max_files_per_trigger: int = 100) -> StreamingQuery:
    """Append ``SensorReading(id,ts,temperature)`` lines of landed files to part files in ``out``.

    The file sink records each committed micro-batch in its log, so a restart
    neither loses nor repeats lines.
    """
    lines = landed_lines_stream(spark, landing, max_files_per_trigger)
    text = parsing.valid_readings(lines, keep=("file", "line_no")).select(record_text().alias("value"))
    return (text.writeStream.format("text").option("path", out)
            .option("checkpointLocation", checkpoint_for(spark, "text_sink", checkpoint))
            .trigger(availableNow=True).start())


def run_incremental_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str | None = None,
                           max_files_per_trigger: int = 100) -> StreamingQuery:
    """Ingest newly landed files into a readings table and a quarantine, exactly once.

    One parquet file sink, partitioned by ``outcome``: ``outcome=reading``
    holds (file, line_no, id, ts, temperature) and ``outcome=rejected`` holds
    (file, line_no, value, reason).  The sink's log commits each micro-batch
    once, so a restart neither loses nor repeats lines and nothing written
    before is ever replaced.
    """
    lines = landed_lines_stream(spark, landing, max_files_per_trigger)
    parsed = parsing.parse_lines(lines, keep=("file", "line_no"), keep_value=True)
    rows = parsed.select(
        "file", "line_no", "id", "ts", "temperature",
        F.when(F.col("valid"), F.lit(None).cast("string")).otherwise(F.col("value")).alias("value"), "reason",
        F.when(F.col("valid"), F.lit("reading")).otherwise(F.lit("rejected")).alias("outcome"))
    return (rows.writeStream.format("parquet").partitionBy("outcome").option("path", out)
            .option("checkpointLocation", checkpoint_for(spark, "incremental_ingest", checkpoint))
            .trigger(availableNow=True).start())


def ingested_readings(spark: SparkSession, out: str) -> DataFrame:
    """The readings table written by ``run_incremental_ingest``."""
    return (spark.read.parquet(out).where(F.col("outcome") == "reading")
            .select("file", "line_no", "id", "ts", "temperature"))


def ingested_rejections(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine written by ``run_incremental_ingest``."""
    return spark.read.parquet(out).where(F.col("outcome") == "rejected").select("file", "line_no", "value", "reason")


def run_resumable_jump_alerts(spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
                              max_files_per_trigger: int = 1, schema=None) -> StreamingQuery:
    """Jump alerts over reading files arriving in ``source``, resumable after any stop.

    Source offsets and the per-sensor state are checkpointed together; the
    parquet file sink commits each micro-batch exactly once, so no alert is
    lost or written twice across restarts.  Repeated deliveries are dropped
    first (state bounded by the arrival watermark).
    """
    if schema is None:
        schema = "seq long, id string, ts long, temperature double, arrival_ts timestamp"
    readings = parquet_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    alerts = jump_alert_stream(dedupe_stream(readings))
    return (alerts.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint_for(spark, "resumable_jump_alerts", checkpoint))
            .trigger(availableNow=True).start())
