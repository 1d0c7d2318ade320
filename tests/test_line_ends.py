"""Line breaks inside and at the end of values; the lines are made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kelvin.functions.text import jvm_split
from kelvin.functions.user import register_split_pieces
from kelvin.operators.rolling import rolling_sum
from kelvin.sources.files import text_lines
from kelvin.sources.parsing import parse_lines


def test_a_piece_of_a_carriage_return_is_kept(spark):
    df = spark.createDataFrame([("a b \r",), ("a b  ",), ("a \n",)], "s string")
    assert [r[0] for r in df.select(jvm_split("s", " ")).collect()] == [["a", "b", "\r"], ["a", "b"], ["a", "\n"]]
    name = register_split_pieces(spark)
    rows = spark.sql(f"SELECT word FROM {name}('a b \r', ' ') ORDER BY pos").collect()
    assert [r.word for r in rows] == ["a", "b", "\r"]


@pytest.mark.parametrize(("line", "valid"), [("s,15,6.7", True), ("s,15\r,6.7", False), ("s,15,6.7\n", False),
                                             ("s,15, 6.7\t\r", True), ("s,15\n,6.7", False)])
def test_fields_are_numbers_and_nothing_else(spark, line, valid):
    df = spark.createDataFrame([(line,)], "value string")
    assert parse_lines(df).select("valid").first()[0] is valid


def test_only_the_final_newline_ends_a_file(spark, scratch_dir):
    for name, text in (("one", "a\n\n"), ("two", "a\n\n\n"), ("none", "a"), ("plain", "a\n")):
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text)
    lines = text_lines(spark, scratch_dir).groupBy(F.element_at(F.split("file", "/"), -1).alias("f")).count()
    assert {r.f: r["count"] for r in lines.collect()} == {"one": 2, "two": 3, "none": 1, "plain": 1}


def test_sums_keep_small_decimals(spark):
    df = spark.createDataFrame([(i, "s", i, 0.00049) for i in range(3)], "seq long, id string, ts long, temperature double")
    assert max(r.sum_temp for r in rolling_sum(df).collect()) == pytest.approx(0.00147)
