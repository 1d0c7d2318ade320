"""The moving window on a stream equals a plain loop over readings in event-time order."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from kelvin.streaming import jobs
from tests.fixtures import BASE, readings_frame
from tests.test_streaming import READING_SCHEMA, _memory_run, _release, _stage


@pytest.mark.parametrize("before", [0, 2])
def test_late_readings_find_their_place(spark, scratch_dir, before):
    # Made-up readings: up to 30 s late, with equal event times; the last one moves the watermark past all others.
    rng = random.Random(before)
    rows = [(rng.choice("ab"), 100 + i - rng.choice([0, 0, 5, 30]), float(rng.randint(0, 40))) for i in range(120)]
    df = readings_frame(spark, [*rows, ("z", 900, 1.0)])
    source = os.path.join(scratch_dir, "source")
    _release(_stage(spark, df, "seq", 5, scratch_dir), source)
    stream = jobs.parquet_stream(spark, source, READING_SCHEMA, max_files_per_trigger=1)
    _memory_run(jobs.moving_window_stream(stream, before, "40 seconds"), f"moving_{before}")
    got = sorted(tuple(r) for r in spark.table(f"moving_{before}").where("id <> 'z'").collect())

    by_key, want = defaultdict(list), []
    for key, ts, seq, value in sorted((k, BASE + t, i + 1, v) for i, (k, t, v) in enumerate(rows)):
        by_key[key].append(value)
        last = by_key[key][-before - 1:]
        want.append((seq, key, ts, len(last), sum(last) / len(last)))
    assert got == sorted(want)
