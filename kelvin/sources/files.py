"""Readers for landed text files: lines, and headerless CSV as a declared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.sources import parsing


def numbered_lines(whole_files: DataFrame) -> DataFrame:
    """Whole files (``value`` = file text) as lines: file, line_no (1-based), value.

    A final newline does not make an extra empty line; a carriage return
    before a newline stays in its line.
    """
    files = whole_files.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("_text"))
    lines = F.split(F.regexp_replace("_text", r"\n\z", ""), "\n", -1)
    return files.select("file", F.posexplode(lines).alias("_pos", "value")).select(
        "file", (F.col("_pos") + 1).cast("long").alias("line_no"), "value")


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: file, line_no, value.

    Files are read whole, so each line keeps its number within its file.
    """
    return numbered_lines(spark.read.text(path, wholetext=True))


def csv_table(spark: SparkSession, lines: DataFrame, name: str,
              columns: tuple[str, str, str] = ("id", "timestamp", "temperature")) -> DataFrame:
    """Register headerless sensor CSV lines as the table ``name`` with three declared columns.

    A line is a row when it has exactly three comma-separated fields with an
    integer second field and a decimal third field; other lines are skipped.
    """
    rows = parsing.valid_readings(lines, exact_fields=True).select(
        F.col("id").alias(columns[0]), F.col("ts").alias(columns[1]), F.col("temperature").alias(columns[2]))
    rows.createOrReplaceTempView(name)
    return spark.table(name)
