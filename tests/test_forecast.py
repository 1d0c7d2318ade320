"""Forecasts by hour: at most half the error of a constant, and nothing learnt from the day itself."""

from __future__ import annotations

import math
import os
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kelvin.plans.common import complete_arrivals
from kelvin.plans.forecast import DAY, daily_course, next_day_temperature_forecast
from kelvin.sources.tables import readings
from tests.compare import data_dir


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_errors_are_half_of_a_constants(spark, size):
    found = next_day_temperature_forecast(spark, data_dir(size)).collect()
    forecast = {(r.id, r.hour): r.forecast for r in found}
    day = min(r.hour for r in found)
    assert len(forecast) == len(found) and set(Counter(r.id for r in found).values()) == {24}
    assert all(math.isfinite(v) for v in forecast.values())
    known, errors = defaultdict(list), []
    rows = [r for r in complete_arrivals(spark, data_dir(size)).collect() if math.isfinite(r.temperature)]
    for r in rows:
        if r.arrival_ts.timestamp() < day:
            known[r.id].append(r.temperature)
    assert known.keys() == {i for i, _ in forecast}
    middle = {i: statistics.median(v) for i, v in known.items()}
    for r in rows:
        if r.ts // DAY * DAY == day and r.id in middle:
            errors.append((abs(r.temperature - forecast[r.id, r.ts // 3600 * 3600]), abs(r.temperature - middle[r.id])))
    ours, constant = (statistics.median(e) for e in zip(*errors))
    assert ours <= constant / 2


def test_the_day_itself_changes_nothing(spark, scratch_dir):
    table = readings(spark, data_dir("sf0.001"))
    want = Counter(map(tuple, next_day_temperature_forecast(spark, data_dir("sf0.001")).collect()))
    day = F.timestamp_seconds(F.lit(min(hour for _, hour, _ in want)))
    changed = table.withColumn("temperature", F.when(F.col("arrival_ts") < day, F.col("temperature")).otherwise(F.lit(-5.0)))
    changed.write.parquet(os.path.join(scratch_dir, "sensor_readings.parquet"))
    assert Counter(map(tuple, next_day_temperature_forecast(spark, scratch_dir).collect())) == want
    empty = os.path.join(scratch_dir, "empty")
    table.where("false").write.parquet(os.path.join(empty, "sensor_readings.parquet"))
    assert next_day_temperature_forecast(spark, empty).count() == 0


def test_a_wave_is_found_again(spark):
    # Made-up readings on a known wave, with an error code every hour, and sensors with odd or single values.
    rows = [("a", 60 * i, 20 + 5 * math.cos((60 * i / 3600) * math.pi / 12)) for i in range(24 * 60)]
    rows += [("a", 3600 * i, 999.9) for i in range(24)] + [("one", 5, 7.0), ("big", 5, 1e308), ("big", 90_000, -1e308)]
    found = {r.id: r for r in daily_course(spark.createDataFrame(rows, "id string, ts long, temperature double")).collect()}
    assert abs(found["a"].level - 20) < 0.1 and abs(found["a"].east - 5) < 0.1 and abs(found["a"].north) < 0.1
    assert found["one"].level == 7 and found["one"].east == 0 and abs(found["big"].middle) == 1e308
