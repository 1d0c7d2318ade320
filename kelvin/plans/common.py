"""Shared inputs of the reading jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.operators.dedupe import distinct_arrivals
from kelvin.operators.ranges import Borders, borders
from kelvin.operators.scan import bucket_width
from kelvin.session import ensure_conf
from kelvin.sources import tables

READING_COLUMNS = ("seq", "id", "ts", "temperature", "arrival_ts")


def arrivals(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Readings with repeated deliveries removed (one row per ``seq``)."""
    ensure_conf(spark)
    cols = columns or READING_COLUMNS
    if "seq" not in cols:
        cols = ("seq", *cols)
    return distinct_arrivals(tables.readings(spark, folder, *cols))


def complete_arrivals(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct arrivals with both an id and a temperature."""
    return arrivals(spark, folder, *columns).where(F.col("id").isNotNull() & F.col("temperature").isNotNull())


def seq_width(spark: SparkSession, folder: str) -> int:
    """Bucket width of the arrival order, sized from the raw ``seq`` column."""
    return bucket_width(tables.readings(spark, folder, "seq"), "seq")


def ts_borders(spark: SparkSession, folder: str) -> Borders:
    """Borders between event-time ranges, from quantiles of the raw ``ts`` column."""
    return borders(tables.readings(spark, folder, "ts"), "ts")


def complete_readings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Readings with an id and a temperature, repeated deliveries not yet removed.

    For operators that remove copies inside their own shuffle (``dedupe=True``).
    """
    ensure_conf(spark)
    cols = columns or READING_COLUMNS
    return tables.readings(spark, folder, *cols).where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
