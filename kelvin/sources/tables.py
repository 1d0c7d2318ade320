"""Parquet tables of a data folder, read with explicit column lists.

Selecting columns here keeps the scan's ReadSchema narrow: Spark prunes every
column a job does not name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "sensor_readings"
FILES = "sensor_files"
TOPIC = "sensor_topic"
WORD_LINES = "word_lines"
TEMP_LATEST = "temp_latest"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def table_stream(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """A table as a stream: the files it has now, and those that are added while the query runs."""
    schema = spark.read.parquet(table_path(folder, name)).schema
    # A pattern with one match, as the source takes single files only that way.
    path = table_path(folder, name)
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]").select(*columns)


def readings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The typed reading stream: seq, id, ts (epoch s), temperature, arrival_ts."""
    return read_table(spark, folder, READINGS, *columns)


def file_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Lines of landed CSV files: file, line_no, value."""
    return read_table(spark, folder, FILES, *columns)


def topic_records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Records of the sensor topic: topic, partition, offset, timestamp, key, value."""
    return read_table(spark, folder, TOPIC, *columns)


def word_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Text lines for word counting: line_id, value, received_at."""
    return read_table(spark, folder, WORD_LINES, *columns)


def temp_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The relational table of the last temperature per sensor: id, temp."""
    return read_table(spark, folder, TEMP_LATEST, "id", "temp")
