"""Jobs over landed sensor files (``sensor_files``) and the sensor topic (``sensor_topic``).

Lines and messages are parsed by ``kelvin.sources.parsing``; the jobs here
shape the parsed readings for each sink.  The ``*_frame`` results are what a
sink receives; ``kelvin.sinks`` does the writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions.text import java_double_text
from kelvin.operators import transforms
from kelvin.operators.upsert import merge_latest
from kelvin.session import ensure_conf
from kelvin.sources import parsing, tables
from kelvin.plans.duckdb_text import jvm_double_text, parsed_lines


def _files(spark: SparkSession, folder: str) -> DataFrame:
    ensure_conf(spark)
    return tables.file_lines(spark, folder, "file", "line_no", "value")


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    ensure_conf(spark)
    return tables.topic_records(spark, folder, "partition", "offset", "key", "value")


def record_text(id_col: str = "id", ts_col: str = "ts", temp_col: str = "temperature"):
    """``SensorReading(id,ts,temperature)`` with JVM number text."""
    return F.concat(F.lit("SensorReading("), F.col(id_col), F.lit(","), F.col(ts_col).cast("string"),
                    F.lit(","), java_double_text(temp_col), F.lit(")"))


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line as a typed reading or a rejection with a reason (lenient mode)."""
    return parsing.parse_lines(_files(spark, folder), keep=("file", "line_no")).select(
        "file", "line_no", "valid", "id", "ts", "temperature", "reason")


def file_readings_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings of the landed files, ready for the headerless CSV sink."""
    return parsing.valid_readings(_files(spark, folder), keep=("file", "line_no"))


def file_readings_to_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings of the landed files as ``SensorReading(...)`` text lines."""
    r = parsing.valid_readings(_files(spark, folder), keep=("file", "line_no"))
    return r.select("file", "line_no", record_text().alias("value"))


def csv_table(lines: DataFrame, names: tuple[str, str, str] = ("id", "timestamp", "temperature"),
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines read as a headerless CSV table with three declared columns; other lines are skipped."""
    r = parsing.valid_readings(lines, keep=keep, exact_fields=True)
    return r.select(*keep, F.col("id").alias(names[0]), F.col("ts").alias(names[1]),
                    F.col("temperature").alias(names[2]))


def csv_table_select_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The landed files as a CSV table; sensor_1's id and temperature for a CSV output table."""
    table = csv_table(_files(spark, folder))
    table.createOrReplaceTempView("sensor_csv")
    return spark.table("sensor_csv").select("id", "temperature").where(F.col("id") == F.lit("sensor_1"))


def _last_per_id(readings: DataFrame, order: list[str]) -> DataFrame:
    """The last arrival per id (arrival order given by ``order``)."""
    return readings.groupBy("id").agg(F.max_by(F.col("temperature"), F.struct(*order)).alias("temperature"))


def file_readings_latest_to_kv(spark: SparkSession, folder: str) -> DataFrame:
    """Per id, the temperature of its last valid line (file, then line order), as text."""
    r = parsing.valid_readings(_files(spark, folder), keep=("file", "line_no"))
    last = _last_per_id(r, ["file", "line_no"])
    return last.select("id", java_double_text("temperature").alias("value"))


def file_readings_to_doc_index(spark: SparkSession, folder: str) -> DataFrame:
    """One search document per valid line, identified by file and line number; all text fields."""
    r = parsing.valid_readings(_files(spark, folder), keep=("file", "line_no"))
    return r.select("file", "line_no", "id", java_double_text("temperature").alias("temperature"),
                    F.col("ts").cast("string").alias("ts"))


def file_count_to_doc_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per id of the landed files read as a CSV table (id, ts, temp)."""
    table = csv_table(_files(spark, folder), ("id", "ts", "temp"))
    return table.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


def incremental_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table after ingesting every landed file (batch form of the file stream)."""
    return parsing.valid_readings(_files(spark, folder), keep=("file", "line_no"))


def topic_value_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record from the earliest offsets, value as text (null stays null)."""
    return _topic(spark, folder).select("partition", "offset", F.col("value").cast("string").alias("value"))


def topic_ingest_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the topic without producer retries.

    A retry repeats the key and value of an earlier record of the same
    partition; the first copy is kept.  Finding it is one aggregate per
    (partition, key, value), combined map-side.
    """
    t = _topic(spark, folder)
    first = (t.groupBy("partition", "key", "value").agg(F.min("offset").alias("offset")))
    return parsing.valid_readings(first, keep=("partition", "offset")).select(
        "partition", "offset", "id", "ts", "temperature")


def topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Non-retry topic records that do not parse: partition, offset, value, reason."""
    t = _topic(spark, folder)
    first = t.groupBy("partition", "key", "value").agg(F.min("offset").alias("offset"))
    return parsing.rejected_lines(first, keep=("partition", "offset"))


def topic_readings_to_record_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Valid topic records as ``SensorReading(...)`` text for the output topic."""
    r = parsing.valid_readings(_topic(spark, folder), keep=("partition", "offset"))
    return r.select("partition", "offset", record_text().alias("value"))


def topic_csv_filter_to_csv_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as a CSV table; sensor_1's id and temp as two-field CSV messages."""
    table = csv_table(_topic(spark, folder), ("id", "ts", "temp"), keep=("partition", "offset"))
    kept = table.where(F.col("id") == F.lit("sensor_1"))
    return kept.select("partition", "offset", "id", "temp",
                       F.concat(F.col("id"), F.lit(","), java_double_text("temp")).alias("value"))


def topic_count_to_doc_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per id of the topic read as a CSV table; retries count again."""
    table = csv_table(_topic(spark, folder), ("id", "ts", "temp"))
    return table.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


def union_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Readings from files, the topic and the typed stream merged, duplicates kept."""
    ensure_conf(spark)
    files = parsing.valid_readings(_files(spark, folder)).withColumn("source", F.lit("file"))
    topic = parsing.valid_readings(_topic(spark, folder)).withColumn("source", F.lit("topic"))
    stream = tables.readings(spark, folder, "id", "ts", "temperature").withColumn("source", F.lit("stream"))
    cols = ["source", "id", "ts", "temperature"]
    return transforms.union_all(files.select(*cols), topic.select(*cols), stream.select(*cols))


def readings_latest_merge_into_db(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-temperature table after merging the last arrival per sensor.

    Ids longer than 20 characters, null ids and null temperatures cannot
    enter the table and are skipped.  ``change`` tells what the merge did.
    """
    from kelvin.plans.common import arrivals

    d = arrivals(spark, folder, "seq", "id", "temperature").where(
        F.col("id").isNotNull() & F.col("temperature").isNotNull() & (F.length("id") <= 20))
    latest = d.groupBy("id").agg(F.max_by("temperature", "seq").alias("new_temp"))
    return merge_latest(tables.temp_latest(spark, folder), latest)


# Check SQL (DuckDB, over the raw tables registered under their names).


_FILE_LINES = parsed_lines("sensor_files", "file, line_no")
_TOPIC_LINES = parsed_lines("sensor_topic", 'partition, "offset", key')
_FILE_TABLE = parsed_lines("sensor_files", "file, line_no", exact_fields=True)
_TOPIC_TABLE = parsed_lines("sensor_topic", 'partition, "offset"', exact_fields=True)
_RECORD = ("'SensorReading(' || id || ',' || CAST(ts AS VARCHAR) || ',' || "
           + jvm_double_text("temperature") + " || ')'")

INGEST_READINGS_SQL = f"SELECT file, line_no, valid, id, ts, temperature, reason FROM ({_FILE_LINES})"

VALID_FILE_READINGS_SQL = f"SELECT file, line_no, id, ts, temperature FROM ({_FILE_LINES}) WHERE valid"

FILE_RECORD_TEXT_SQL = f"SELECT file, line_no, {_RECORD} AS value FROM ({_FILE_LINES}) WHERE valid"

SENSOR_1_CSV_TABLE_SQL = f"SELECT id, temperature FROM ({_FILE_TABLE}) WHERE valid AND id = 'sensor_1'"

LATEST_PER_FILE_ID_SQL = f"""
SELECT id, {jvm_double_text('temperature')} AS value
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) AS k
      FROM ({_FILE_LINES}) WHERE valid)
WHERE k = 1
"""

FILE_DOCUMENTS_SQL = f"""
SELECT file, line_no, id, {jvm_double_text('temperature')} AS temperature, CAST(ts AS VARCHAR) AS ts
FROM ({_FILE_LINES}) WHERE valid
"""

FILE_COUNTS_SQL = f"SELECT id, count(*) AS cnt FROM ({_FILE_TABLE}) WHERE valid GROUP BY id"

TOPIC_VALUES_SQL = 'SELECT partition, "offset", value FROM sensor_topic'

TOPIC_DEDUPED_READINGS_SQL = f"""
SELECT partition, "offset", id, ts, temperature
FROM (SELECT *, row_number() OVER (PARTITION BY partition, key, value ORDER BY "offset") AS k FROM ({_TOPIC_LINES}))
WHERE k = 1 AND valid
"""

TOPIC_RECORD_TEXT_SQL = f'SELECT partition, "offset", {_RECORD} AS value FROM ({_TOPIC_LINES}) WHERE valid'

TOPIC_SENSOR_1_CSV_SQL = f"""
SELECT partition, "offset", id, temperature AS temp, id || ',' || {jvm_double_text('temperature')} AS value
FROM ({_TOPIC_TABLE}) WHERE valid AND id = 'sensor_1'
"""

TOPIC_COUNTS_SQL = f"SELECT id, count(*) AS cnt FROM ({_TOPIC_TABLE}) WHERE valid GROUP BY id"

ALL_SOURCES_SQL = f"""
SELECT 'file' AS source, id, ts, temperature FROM ({_FILE_LINES}) WHERE valid
UNION ALL SELECT 'topic', id, ts, temperature FROM ({_TOPIC_LINES}) WHERE valid
UNION ALL SELECT 'stream', id, ts, temperature FROM sensor_readings
"""

MERGED_LATEST_SQL = """
WITH l AS (SELECT id, arg_max(temperature, seq) AS new_temp
           FROM (SELECT DISTINCT seq, id, temperature FROM sensor_readings)
           WHERE id IS NOT NULL AND temperature IS NOT NULL AND length(id) <= 20 GROUP BY id)
SELECT coalesce(t.id, l.id) AS id, coalesce(l.new_temp, t.temp) AS temp,
       CASE WHEN l.id IS NULL THEN 'unchanged' WHEN t.id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM temp_latest t FULL OUTER JOIN l ON t.id = l.id
"""
