"""User functions: per-task set-up and tear-down, keyed reduce and user aggregates."""

from __future__ import annotations

import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kelvin.functions import user


def _marker_map(folder, fail_on=None):
    def open_():
        token = uuid.uuid4().hex
        with open(os.path.join(folder, f"open-{token}"), "w"):
            pass
        return token

    def map_(token, batch: pd.DataFrame) -> pd.DataFrame:
        if fail_on is not None and (batch["n"] == fail_on).any():
            raise ValueError("made-up failure for the test")
        return pd.DataFrame({"n": batch["n"], "label": batch["n"].astype(str) + " temperature"})

    def close(token):
        with open(os.path.join(folder, f"close-{token}"), "w"):
            pass

    return user.RichMap(open_, map_, close)


def _count(folder, prefix):
    return sum(1 for f in os.listdir(folder) if f.startswith(prefix))


def test_setup_and_teardown_once_per_task(spark, scratch_dir):
    df = spark.range(0, 1000, numPartitions=5).select(F.col("id").alias("n"))
    out = user.apply_rich_map(df, _marker_map(scratch_dir), "n long, label string")
    assert out.count() == 1000
    assert _count(scratch_dir, "open-") == 5 and _count(scratch_dir, "close-") == 5


def test_teardown_runs_when_a_task_fails(spark, scratch_dir):
    df = spark.range(0, 100, numPartitions=2).select(F.col("id").alias("n"))
    with pytest.raises(Exception):
        user.apply_rich_map(df, _marker_map(scratch_dir, fail_on=7), "n long, label string").collect()
    assert _count(scratch_dir, "open-") >= 1
    assert _count(scratch_dir, "close-") == _count(scratch_dir, "open-")


def test_keyed_reduce_in_arrival_order(spark):
    rows = [("a", 1, 10, 5.0), ("a", 2, 11, 3.0), ("a", 3, 9, 4.0), ("b", 4, 20, 1.0), (None, 5, 30, 2.0)]
    df = spark.createDataFrame(rows, "id string, seq long, ts long, temperature double")

    def keep_lower(acc, row):
        return {"id": row["id"], "ts": row["ts"], "temperature": min(acc["temperature"], row["temperature"])}

    for width in (0, 1):
        out = user.keyed_reduce(df.where("id IS NOT NULL"), "id", "seq", keep_lower, ["id", "ts", "temperature"],
                                "id string, ts long, temperature double", width=width, associative=True)
        assert {tuple(r) for r in out.collect()} == {("a", 9, 3.0), ("b", 20, 1.0)}


def test_keyed_reduce_folds_any_function_from_left_to_right(spark):
    rows = [(k, i, float(i % 5)) for i in range(40) for k in "ab"]
    df = spark.createDataFrame(rows, "id string, seq long, temperature double")

    def smoothed(acc, row):
        return {"id": row["id"], "temperature": acc["temperature"] / 2 + row["temperature"]}

    want = 0.0
    for i in range(40):
        want = want / 2 + i % 5
    for width in (0, 1, 7):
        out = user.keyed_reduce(df, "id", "seq", smoothed, ["id", "temperature"], "id string, temperature double",
                                width=width)
        assert {tuple(r) for r in out.collect()} == {("a", want), ("b", want)}
