"""Alerts with timers on the wall clock: their laws, and that they appear while the stream runs."""

from __future__ import annotations

import os
import time

from kelvin.streaming import wallclock
from tests.compare import data_dir

SCHEMA = "seq long, id string, temperature double"


def expected(rows):
    """(id, armed_seq, drop_seq) by a plain loop."""
    found = []
    for key in {r[1] for r in rows}:
        before, rise = 0.0, None
        for seq, _, value in sorted(r for r in set(rows) if r[1] == key):
            if value > before and rise is None:
                rise = seq
            elif value < before and rise is not None:
                found.append((key, rise, seq))
                rise = None
            before = value
        if rise is not None:
            found.append((key, rise, None))
    return found


def test_whole_table_keeps_both_laws(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/sensor_readings.parquet").where(
        "id is not null and temperature is not null and not isnan(temperature)").select("seq", "id", "temperature")
    found = wallclock.rising_alert_stream_wallclock(spark, data_dir("odd"), interval_s=3).collect()
    assert sorted((r.id, r.armed_seq, r.drop_seq) for r in found if r.drop_seq) == sorted(
        r for r in expected([tuple(r) for r in rows.collect()]) if r[2])
    assert all((r.fired_at - r.armed_at).total_seconds() >= 3 for r in found if r.fired_at)
    assert all(r.fired_at for r in found if r.drop_seq is None)
    assert any(r.drop_seq is None for r in found)


def test_alerts_appear_while_the_stream_runs_and_later_timers_of_a_rise_fire_too(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")

    def send(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def alerts():
        return sorted((r.id, r.rise_seq, r.seq) for r in spark.read.schema(wallclock.EVENTS).parquet(out).where(
            "event = 'alert'").collect()) if os.path.exists(out) else []

    def until(check, seconds=90):
        end = time.time() + seconds
        while not check() and time.time() < end:
            time.sleep(0.5)
        assert check()

    send((1, "up", 5.0), (2, "dips", 5.0), (3, "dips", 4.0), (3, "dips", 4.0), (4, "cold", -1.0))
    readings = spark.readStream.schema(SCHEMA).parquet(source)
    query = wallclock.run_wall_clock_alerts(readings, out, os.path.join(scratch_dir, "checkpoint"), interval_s=2)
    try:
        until(lambda: alerts() == [("up", 1, 1)])
        assert query.isActive
        send((1, "up", 5.0), (5, "up", 5.0), (6, "up", 6.0))
        until(lambda: alerts() == [("up", 1, 1), ("up", 1, 6)])
        wallclock.wait_for_timers(query, 2)
    finally:
        query.stop()
    rows = {(r.id, r.armed_seq, r.drop_seq, r.fired_at is None) for r in wallclock.rises(spark.read.parquet(out)).collect()}
    assert rows == {("up", 1, None, False), ("dips", 2, 3, True)}
