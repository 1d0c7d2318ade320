"""File sinks: headerless CSV lines, record text, quarantine tables.

Writers create new folders by default (``errorifexists``) and never replace
existing output unless the caller asks for another save mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.functions.text import java_double_text


def csv_line(*cols: Column | str) -> Column:
    """Fields joined by commas, numbers as the JVM prints them (``32.0``), nothing quoted or trimmed."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(col)
    return F.concat_ws(",", *parts)


def write_lines(df: DataFrame, value: Column, out: str, mode: str = "errorifexists") -> None:
    """Write one text line per row (``value``) into part files under ``out`` (a new folder by default)."""
    df.select(value.alias("value")).write.mode(mode).text(out)


def write_readings_csv(readings: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Readings as headerless CSV ``id,ts,temperature``; ``32`` is written ``32.0``."""
    line = csv_line(F.col("id"), F.col("ts").cast("string"), java_double_text("temperature"))
    write_lines(readings, line, out, mode)


def insert_into_csv_table(result: DataFrame, out: str, columns: list[str], mode: str = "append") -> None:
    """Insert a result into a declared headerless CSV table, binding columns by position."""
    bound = result.toDF(*columns)
    fields = [java_double_text(c) if t in ("double", "float") else F.col(c).cast("string")
              for c, t in bound.dtypes]
    write_lines(bound, csv_line(*fields), out, mode)


def write_quarantine(rejected: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Rejected lines with their position, text and reason, as a parquet table."""
    rejected.write.mode(mode).parquet(out)
