"""One clean readings table from all channels: landed files, the topic and the typed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.plans.common import arrivals
from kelvin.plans.duckdb_text import parsed_lines
from kelvin.plans.episodes import epoch_seconds
from kelvin.session import ensure_conf
from kelvin.sinks.snapshots import SnapshotTable
from kelvin.sources import parsing, tables

CHANNELS = ("file", "topic", "stream")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of files and records of the topic, with the place that each comes from."""
    files = tables.file_lines(spark, folder, "file", "line_no", "value").select(
        F.lit("file").alias("channel"), F.concat_ws(":", "file", "line_no").alias("position"), "value")
    topic = tables.topic_records(spark, folder, "topic", "partition", "offset", "value").select(
        F.lit("topic").alias("channel"), F.concat_ws(":", "topic", "partition", "offset").alias("position"), "value")
    return files.union(topic)


def _has_temperature():
    return F.col("id").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature")


def consolidated_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reading once, with the number of times that each channel delivered it."""
    ensure_conf(spark)
    texts = parsing.valid_readings(_lines(spark, folder), keep=("channel",))
    typed = arrivals(spark, folder, "seq", "id", "ts", "temperature").where(_has_temperature()).select(
        F.lit("stream").alias("channel"), "id", "ts", "temperature")
    every = texts.union(typed).select("channel", "id", epoch_seconds(F.col("ts")).alias("ts"),
                                      (F.col("temperature") + 0.0).alias("temperature"))  # -0.0 becomes 0.0
    return every.groupBy("id", "ts", "temperature").agg(
        *[F.count_if(F.col("channel") == c).alias(f"n_{c}") for c in CHANNELS])


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all channels that are no readings: ``channel``, ``position``, ``value`` and the ``reason``."""
    texts = parsing.rejected_lines(_lines(spark, folder), keep=("channel", "position"))
    typed = arrivals(spark, folder, "seq", "id", "ts", "temperature").where(~_has_temperature()).select(
        F.lit("stream").alias("channel"), F.col("seq").cast("string").alias("position"),
        F.to_json(F.struct("id", "ts", "temperature")).alias("value"),
        F.when(F.col("id").isNull(), "no id").otherwise("no temperature").alias("reason"))
    return texts.union(typed)


def run_consolidation(spark: SparkSession, folder: str, readings: SnapshotTable, quarantine: SnapshotTable) -> None:
    """Replace the readings table and the quarantine by what the channels hold now."""
    quarantine.replace(rejected_records(spark, folder))
    readings.replace(consolidated_readings_table(spark, folder))


# Check SQL (DuckDB, over the raw tables registered under their names).

CONSOLIDATED_SQL = f"""
WITH r AS (
  SELECT 1 AS f, 0 AS t, 0 AS s, id, ts, temperature FROM ({parsed_lines("sensor_files", "file, line_no")}) WHERE valid
  UNION ALL SELECT 0, 1, 0, id, ts, temperature FROM ({parsed_lines("sensor_topic", 'partition, "offset"')}) WHERE valid
  UNION ALL SELECT 0, 0, 1, id, ts, temperature FROM (SELECT DISTINCT seq, id, ts, temperature FROM sensor_readings)
  WHERE id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature))
SELECT id, CASE WHEN ts >= 100000000000 THEN ts // 1000 ELSE ts END AS ts, temperature + 0.0 AS temperature,
       CAST(sum(f) AS BIGINT) AS n_file, CAST(sum(t) AS BIGINT) AS n_topic, CAST(sum(s) AS BIGINT) AS n_stream
FROM r GROUP BY ALL
"""
