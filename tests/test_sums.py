"""Sums and means of temperatures that no decimal holds: NaN and very large values count as doubles do."""

from __future__ import annotations

import math
import os

import pytest

from kelvin.operators.rolling import rolling_sum
from kelvin.plans import readings
from tests.fixtures import readings_frame

ROWS = [("big", 0, 1.5), ("big", 1, 1e27), ("big", 2, -1e27), ("big", 3, 2.0), ("nan", 0, 1.0), ("nan", 1, math.nan),
        ("nan", 2, 3.0), ("none", 0, None), ("plain", 0, 0.1), ("plain", 1, 0.2)]


def same(a, b):
    return a == b or (a is not None and b is not None and (math.isnan(a) and math.isnan(b) or math.isclose(a, b)))


@pytest.mark.parametrize("width", [0, 3])
def test_running_sums(spark, width):
    rows = rolling_sum(readings_frame(spark, ROWS), width=width).orderBy("seq").collect()
    want = [1.5, 1e27, 1.5, 3.5, 1.0, math.nan, math.nan, None, 0.1, 0.3]
    assert all(same(r.sum_temp, w) for r, w in zip(rows, want, strict=True)), rows


def test_means_of_windows(spark, scratch_dir):
    readings_frame(spark, ROWS).write.parquet(os.path.join(scratch_dir, "sensor_readings.parquet"))
    means = {r.id: r.avg_temp for r in readings.sql_tumbling_window_stats(spark, scratch_dir).collect()}
    assert all(same(means[k], w) for k, w in {"big": 3.5 / 4, "nan": math.nan, "none": None, "plain": 0.15}.items()), means
    for width in (0, 2, None):
        moving = [r.avg_temp for r in readings.sql_over_rows_moving(spark, scratch_dir, width).orderBy("seq").collect()]
        want = [1.5, 5e26, 0.5, 2 / 3, 1.0, math.nan, math.nan, None, 0.1, 0.15]
        assert all(same(a, w) for a, w in zip(moving, want, strict=True)), (width, moving)
    assert readings.hourly_sensor_summary(spark, scratch_dir).count() == 4
