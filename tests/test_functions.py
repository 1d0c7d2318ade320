"""String rules with JVM semantics, line parsing and the registered user functions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kelvin.functions import user
from kelvin.functions.text import jvm_split, key_hash, utf16_length
from kelvin.sources import parsing


def java_hash(s: str) -> int:
    """The JVM String.hashCode, computed the slow way for comparison."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def wrap(x: int) -> int:
    x &= 0xFFFFFFFF
    return x - (1 << 32) if x >= (1 << 31) else x


def jvm_split_model(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


SAMPLES = ["sensor_1", "", "_", "__a__b__", "a_", "_a", "SENSOR_1", " sensor_1 ", "sensor＿1", "传感器_7",
           "sensor_😀_x", "a" * 500, "é_è", "x__"]


def test_jvm_split_and_length(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES] + [(None,)], "s string")
    got = {r.s: (r.p, r.n) for r in df.select("s", jvm_split("s", "_").alias("p"),
                                              utf16_length("s").alias("n")).collect()}
    for s in SAMPLES:
        assert got[s][0] == jvm_split_model(s, "_"), s
        assert got[s][1] == len(s.encode("utf-16-le")) // 2, s
    assert got[None] == (None, None)


def test_key_hash_dsl_and_sql_agree_with_jvm_rule(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES] + [(None,)], "s string")
    user.register_key_hash(spark, "key_hash_test", factor=23)
    df.createOrReplaceTempView("hash_samples")
    sql = {r.s: r.h for r in spark.sql("SELECT s, key_hash_test(s) AS h FROM hash_samples").collect()}
    dsl = {r.s: r.h for r in df.select("s", key_hash("s", 23).alias("h")).collect()}
    assert sql == dsl
    for s in SAMPLES:
        assert dsl[s] == wrap(java_hash(s) * 23 - 10000), s
    assert dsl[""] == -10000 and dsl[None] is None


# Lines below are made up for the test: good, dirty and malformed sensor lines.
LINES = [
    ("sensor_7,1547718202,6.7", True), ("sensor_7,1547718202,6.7,extra", True), ("a,1,2,,", True),
    ("sensor_7,1547718202, 6.7\r", True), (" x ,-5,1e3", True), (",1,2", True), ("s,1,+2.50", True),
    ("id,timestamp,temperature", False), ("", False), ("s,1", False), ("s,1,,", False), ("s,1.5,2", False),
    ("s, 1,2", False), ("s,1,abc", False), ("s,1,5.", False), ("s,1,.5", False), ("s,1,NaN", False),
    ("s,1,1d", False), ("s,99999999999999999999,1", False), (",,,", False), ("s,2019-01-17T00:00:00,1", False),
]


def test_parse_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINES)], "n long, value string")
    got = {r.n: r for r in parsing.parse_lines(df, keep=("n",)).collect()}
    for i, (line, ok) in enumerate(LINES):
        r = got[i]
        assert r.valid == ok, line
        assert (r.reason is None) == ok, line
        if ok:
            assert r.id == line.split(",")[0]
    assert got[3].temperature == 6.7 and got[4].ts == -5 and got[4].temperature == 1000.0


def test_csv_table_rule_needs_exactly_three_fields(spark):
    df = spark.createDataFrame([("a,1,2",), ("a,1,2,",), ("a,1,2,3",), ("a,1",)], "value string")
    got = [r.valid for r in parsing.parse_lines(df, exact_fields=True).collect()]
    assert got == [True, False, False, False]


def test_strict_mode_fails_on_rejected_line(spark):
    df = spark.createDataFrame([("s,1,2",), ("bad",)], "value string")
    with pytest.raises(Exception, match="rejected line"):
        parsing.strict(parsing.parse_lines(df)).collect()
    assert parsing.strict(parsing.parse_lines(df.limit(1))).count() == 1


def test_udtf_sql_and_dsl_agree(spark):
    from kelvin.plans import user_jobs
    from tests.compare import data_dir
    folder = data_dir("odd")
    a = sorted(tuple(r) for r in user_jobs.udtf_split(spark, folder).collect())
    b = sorted(tuple(r) for r in user_jobs.udtf_split_dsl(spark, folder).collect())
    assert a == b and len(a) > 0


def test_sql_view_and_dsl_agree(spark):
    from kelvin.plans import readings
    from tests.compare import data_dir
    folder = data_dir("odd")
    a = Counter(tuple(r) for r in readings.sql_over_view(spark, folder).collect())
    b = Counter(tuple(r) for r in readings.sql_over_view_dsl(spark, folder).collect())
    assert a == b and len(a) > 0


def test_double_text_matches_jvm(spark):
    df = spark.createDataFrame([(32.0,), (1.0e7,), (-273.15,), (999.9,), (0.0,), (0.0001,), (12345678.5,)], "x double")
    from kelvin.functions.text import java_double_text
    assert [r.t for r in df.select(java_double_text("x").alias("t")).collect()] == [
        "32.0", "1.0E7", "-273.15", "999.9", "0.0", "1.0E-4", "1.23456785E7"]


def test_empty_input(spark):
    df = spark.createDataFrame([], "value string")
    assert parsing.parse_lines(df).count() == 0
    assert F is not None
