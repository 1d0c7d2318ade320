"""The consolidated table: every record is counted or quarantined, and a failed rerun leaves the table as it was."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kelvin.plans import consolidated
from kelvin.sinks.snapshots import SnapshotTable
from tests.compare import data_dir


def test_counts_and_quarantine_add_up_to_all_records(spark, scratch_dir):
    folder = data_dir("odd")
    readings, rejected = (SnapshotTable(os.path.join(scratch_dir, n)) for n in ("readings", "rejected"))
    for _ in range(2):
        consolidated.run_consolidation(spark, folder, readings, rejected)
    sums = readings.read(spark).agg(*[F.sum(f"n_{c}") for c in consolidated.CHANNELS]).first()
    lost = {r.channel: r["count"] for r in rejected.read(spark).groupBy("channel").count().collect()}
    sizes = [spark.read.parquet(f"{folder}/sensor_{t}.parquet") for t in ("files", "topic", "readings")]
    assert [s + lost[c] for s, c in zip(sums, consolidated.CHANNELS, strict=True)] == [
        sizes[0].count(), sizes[1].count(), sizes[2].select("seq").distinct().count()]


def test_a_failed_rerun_leaves_the_table_as_it_was(spark, scratch_dir):
    table = SnapshotTable(os.path.join(scratch_dir, "t"))
    with pytest.raises(ValueError):
        table.read(spark)
    table.replace(spark.range(5))
    before = table.read(spark)
    with pytest.raises(Exception, match="made up"):
        table.replace(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made up")))))
    assert table.read(spark).count() == 5
    table.replace(spark.range(7))
    assert table.read(spark).count() == 7 and before.count() == 5
