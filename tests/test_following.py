"""Operators that follow keys through time, against plain loops, with ranges so small that every key crosses many."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from kelvin.operators.ranges import Borders, borders

SMALL = Borders(tuple(range(0, 60, 3)))
ROWS = "seq long, id string, ts long, temperature double"


def drawn(seed: int, n: int = 300) -> list[tuple]:
    """Random rows with ties in time, copies, ids that differ in blanks only, and a key with most rows."""
    rng = random.Random(seed)
    rows = [(i, rng.choice(["a", "a", "a", "b", "b ", "B"]), rng.randint(0, 60), float(rng.randint(25, 35))) for i in range(n)]
    return rows + rng.sample(rows, 20)


def test_one_wrong_clock_leaves_other_rows_spread(spark):
    table = spark.range(1_000_000_000, 1_000_001_000).union(spark.createDataFrame([(0,)], "id long"))
    found = borders(table, "id", rows_per_range=100)
    sizes = [r["count"] for r in table.groupBy(found.number(F.col("id")).alias("range")).count().collect()]
    assert len(sizes) >= 10 and max(sizes) < 130


def test_range_numbers_match_the_borders(spark):
    cuts = Borders((-5, 0, 7), "bigint")
    rows = spark.createDataFrame([(-9,), (-5,), (-1,), (0,), (6,), (7,), (99,), (None,)], "x long")
    assert [r[0] for r in rows.select(cuts.number(F.col("x"))).collect()] == [0, 1, 1, 2, 2, 3, 3, 0]
