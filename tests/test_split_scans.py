"""Operators split into many arrival ranges give the same rows as one window per key.

A tiny bucket width forces every hot key across many ranges, exercising the
carry tables that stitch ranges together.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kelvin.operators import alerts, lateness, profile, rolling, text, windows
from kelvin.operators.watermark import with_watermark_column
from kelvin.plans.common import arrivals, complete_arrivals
from kelvin.sources import tables
from tests.compare import data_dir


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def _rows(df):
    return Counter(tuple(_hashable(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def complete(spark):
    return complete_arrivals(spark, data_dir("odd"), "seq", "id", "ts", "temperature").cache()


@pytest.mark.parametrize("op", [rolling.rolling_sum, rolling.rolling_min, rolling.rolling_max,
                                rolling.rolling_min_by, rolling.rolling_max_by, rolling.rolling_reduce])
def test_rolling_split_equals_single(complete, op):
    assert _rows(op(complete, width=977)) == _rows(op(complete, width=0))


def test_jump_and_count_windows_split(complete):
    assert _rows(alerts.jump_alerts(complete, width=1313)) == _rows(alerts.jump_alerts(complete, width=0))
    assert _rows(windows.count_tumbling(complete, width=501)) == _rows(windows.count_tumbling(complete, width=0))
    assert _rows(windows.count_sliding(complete, width=501)) == _rows(windows.count_sliding(complete, width=0))
    assert _rows(profile.keyed_profile(complete, width=733)) == _rows(profile.keyed_profile(complete, width=0))


def test_changelog_split_with_null_keys(spark):
    d = arrivals(spark, data_dir("odd"), "seq", "id")
    assert d.where(F.col("id").isNull()).count() > 0
    assert _rows(rolling.retract_changelog(d, width=877)) == _rows(rolling.retract_changelog(d, width=0))


def test_watermark_and_sessions_split(spark, complete):
    d = arrivals(spark, data_dir("odd"), "seq", "ts")
    assert _rows(with_watermark_column(d, width=1999)) == _rows(with_watermark_column(d, width=0))
    assert _rows(windows.sessions(complete, width=97)) == _rows(windows.sessions(complete, width=0))
    assert _rows(windows.sessions(complete, width=7)) == _rows(windows.sessions(complete, width=0))
    pts = complete.select("id", "ts")
    assert _rows(alerts.silence_alerts(pts, width=53)) == _rows(alerts.silence_alerts(pts, width=0))


def test_lateness_split(complete):
    a, la = lateness.window_job(complete, width=2111)
    b, lb = lateness.window_job(complete, width=0)
    assert _rows(a) == _rows(b) and _rows(la) == _rows(lb)


def test_running_word_count_split(spark):
    lines = tables.word_lines(spark, data_dir("odd"), "line_id", "value")
    assert _rows(text.running_word_count(lines, width=37)) == _rows(text.running_word_count(lines, width=0))


def test_dedupe_inside_split_scan(spark, complete):
    from kelvin.plans.common import complete_readings
    raw = complete_readings(spark, data_dir("odd"), "seq", "id", "ts", "temperature")
    assert raw.count() > complete.count()
    for op in (rolling.rolling_sum, rolling.rolling_min_by, alerts.jump_alerts, windows.count_sliding):
        assert _rows(op(raw, width=977, dedupe=True)) == _rows(op(complete, width=0)), op.__name__
        assert _rows(op(raw, width=0, dedupe=True)) == _rows(op(complete, width=0)), op.__name__


def test_moving_window_sql_split(spark):
    from kelvin.plans import readings
    folder = data_dir("odd")
    whole = _rows(readings.sql_over_rows_moving(spark, folder, width=0))
    for width in (3600, 600, 37):
        assert _rows(readings.sql_over_rows_moving(spark, folder, width=width)) == whole, width


def test_watermark_dedupe_inside_partitioning(spark):
    from kelvin.plans.common import complete_readings
    raw = tables.readings(spark, data_dir("odd"), "seq", "ts")
    clean = arrivals(spark, data_dir("odd"), "seq", "ts")
    want = _rows(with_watermark_column(clean, width=0))
    assert _rows(with_watermark_column(raw, width=0, dedupe=True)) == want
    assert _rows(with_watermark_column(raw, width=1999, dedupe=True)) == want
    rows = complete_readings(spark, data_dir("odd"), "seq", "id", "ts", "temperature")
    a, la = lateness.window_job(rows, width=2111, dedupe=True)
    b, lb = lateness.window_job(complete_arrivals(spark, data_dir("odd"), "seq", "id", "ts", "temperature"), width=0)
    assert _rows(a) == _rows(b) and _rows(la) == _rows(lb)
