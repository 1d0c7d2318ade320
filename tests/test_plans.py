"""Plan checks: native jobs stay in the JVM, and filters and projections reach the scan."""

from __future__ import annotations

import re

import pytest

from kelvin.plans import landed, readings, user_jobs, words
from tests.compare import data_dir

PYTHON_NODES = ("Python", "ArrowEval", "MapInPandas", "FlatMapGroupsInPandas", "TransformWithState")

# Jobs whose work is user Python by design (user functions, the timer state machine).
PYTHON_BY_DESIGN = {"rising_alert_job", "rising_alert_armed_baseline", "udf_rich_map", "udf_keyed_reduce",
                    "udf_window_aggregate"}

NATIVE = {
    "hourly_sensor_summary": readings.hourly_sensor_summary,
    "late_arrival_audit": readings.late_arrival_audit,
    "window_min_late_data_job": readings.window_min_late_data_job,
    "rolling_min_by": readings.rolling_min_by,
    "jump_alert_job": readings.jump_alert_job,
    "window_session": readings.window_session,
    "keyed_profile": readings.keyed_profile,
    "sql_over_rows_moving": readings.sql_over_rows_moving,
    "stream_word_count_running": words.stream_word_count_running,
    "approx_heavy_hitter_words": words.approx_heavy_hitter_words,
    "ingest_readings": landed.ingest_readings,
    "topic_ingest_dedupe": landed.topic_ingest_dedupe,
    "udf_key_hash": user_jobs.udf_key_hash,
    "udtf_split": user_jobs.udtf_split,
    "lateral_split": user_jobs.lateral_split,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NATIVE))
def test_native_jobs_have_no_python(spark, name):
    assert name not in PYTHON_BY_DESIGN
    plan = _plan(NATIVE[name](spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan], name


def _scan(plan: str) -> tuple[str, str]:
    line = next(line for line in plan.split("\n") if "FileScan" in line)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", line).group(1)
    schema = re.search(r"ReadSchema: (\S+)", line).group(1)
    return pushed, schema


def test_filters_and_columns_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    pushed, schema = _scan(_plan(readings.filter_prefix(spark, folder)))
    assert "StringStartsWith(id,sensor_1)" in pushed
    pushed, schema = _scan(_plan(readings.sql_over_view(spark, folder)))
    assert "EqualTo(id,sensor_1)" in pushed and "arrival_ts" not in schema and "seq" not in schema
    pushed, schema = _scan(_plan(readings.approx_distinct_sensors_hourly(spark, folder)))
    assert schema == "struct<id:string,ts:bigint>"
    pushed, schema = _scan(_plan(readings.window_all(spark, folder)))
    assert "id:" not in schema and "arrival_ts" not in schema
