"""Work that grows no faster than the tables: bounded tasks, and few shuffles of whole rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from kelvin.operators.alerts import rising_alerts_segmented
from kelvin.operators.armed_alerts import armed_rising_alerts
from kelvin.plans.common import complete_arrivals, complete_readings
from kelvin.session import ensure_conf
from tests.compare import data_dir

COLUMNS = ("seq", "id", "temperature", "arrival_ts")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_shuffles_get_more_tasks(spark):
    """The session deals shuffles to 8 partitions, which would hold 1.5 million of these made-up rows each."""
    ensure_conf(spark)
    rows = spark.range(12_000_000).select(F.xxhash64("id").alias("key")).repartition("key")
    tasks = rows.select("key", F.spark_partition_id().alias("task")).groupBy("task").agg(F.count("key").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] < 1_200_000


def test_segmented_alerts_scan_twice(spark):
    readings = complete_readings(spark, data_dir("sf0.001"), *COLUMNS)
    assert plan(rising_alerts_segmented(readings, width=97, dedupe=True)).count("FileScan") == 4


def test_armed_alerts_drop_copies_in_their_own_shuffle(spark):
    readings = complete_readings(spark, data_dir("odd"), *COLUMNS)
    found = armed_rising_alerts(readings.union(readings), width=97, dedupe=True)
    apart = armed_rising_alerts(complete_arrivals(spark, data_dir("odd"), *COLUMNS), width=97)
    assert plan(found).count("Exchange hashpartitioning") < plan(apart).count("Exchange hashpartitioning")
    assert Counter(found.collect()) == Counter(apart.collect())
