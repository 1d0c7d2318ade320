"""The command line lists the jobs and runs one into a new folder."""

from __future__ import annotations

import os

from kelvin.__main__ import jobs, main
from tests.compare import data_dir


def test_jobs_are_discovered():
    names = jobs()
    for name in ("window_tumbling", "batch_word_count", "udf_key_hash", "ingest_readings", "late_share_by_sensor"):
        assert name in names
    assert "complete_arrivals" not in names


def test_run_writes_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "wt")
    assert main(["run", "window_tumbling", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_every_job_says_what_it_does():
    missing = [name for name, fn in jobs().items() if not (fn.__doc__ or "").strip()]
    assert not missing
