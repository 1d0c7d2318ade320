"""Jobs without a fixed result, checked against their purpose."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from kelvin.plans import readings
from kelvin.plans.common import arrivals
from kelvin.sources import tables
from tests.compare import data_dir


def test_connect_co_flat_map_maps_each_side_to_one_or_more_rows(spark):
    folder = data_dir("odd")
    out = readings.connect_co_flat_map(spark, folder)
    per_seq = Counter(r.seq for r in out.collect())
    src = arrivals(spark, folder, "seq", "temperature").where(F.col("temperature").isNotNull())
    expected = {}
    for r in src.collect():
        extra = (r.temperature > 30 and r.temperature >= 100) or (r.temperature <= 30 and r.temperature < 0)
        expected[r.seq] = 2 if extra else 1
    assert dict(per_seq) == expected
    statuses = {r.status for r in out.select("status").distinct().collect()}
    assert statuses <= {"warning", "extreme", "healthy", "freezing"} and {"warning", "healthy"} <= statuses


def test_key_by_colocates_rows_unchanged(spark):
    folder = data_dir("odd")
    keyed = readings.key_by(spark, folder)
    raw = tables.readings(spark, folder, "seq", "id", "ts", "temperature", "arrival_ts")
    assert Counter(tuple(r) for r in keyed.collect()) == Counter(tuple(r) for r in raw.collect())
    placed = keyed.select("id", F.spark_partition_id().alias("p")).distinct().groupBy("id").count()
    assert placed.where("count > 1").count() == 0
