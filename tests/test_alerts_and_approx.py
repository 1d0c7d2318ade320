"""Stateful alerts against plain sequential models, and approximate results within their bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from kelvin.operators import alerts
from kelvin.plans import readings, words
from kelvin.plans.common import complete_arrivals
from kelvin.sources import tables
from tests.compare import data_dir, duckdb_frame
from tests.fixtures import readings_frame


def rising_model(rows, interval_us, baseline):
    """Sequential model: rows are (id, seq, clock_us, value)."""
    by_key = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[1]):
        by_key[r[0]].append(r)
    out = []
    for k, rs in by_key.items():
        last, armed = 0.0, None
        for _, _, c, v in rs:
            if armed is not None and armed + interval_us <= c:
                out.append((k, armed))
                armed = None
            if v > last and armed is None:
                armed = c
                if baseline == "armed":
                    last = v
            elif v < last:
                armed = None
                if baseline == "armed":
                    last = v
            if baseline == "previous":
                last = v
        if armed is not None:
            out.append((k, armed))
    return Counter(out)


def test_rising_alerts_match_model(spark):
    d = complete_arrivals(spark, data_dir("sf0.001"), "seq", "id", "temperature", "arrival_ts")
    rows = [(r.id, r.seq, int(r.arrival_ts.timestamp() * 1_000_000), r.temperature) for r in d.collect()]
    for baseline in ("previous", "armed"):
        got = Counter((r.id, int(r.armed_at.timestamp() * 1_000_000))
                      for r in alerts.rising_alerts(d, baseline=baseline).collect())
        assert got == rising_model(rows, 10_000_000, baseline), baseline


def test_rising_edge_cases(spark):
    # Made-up readings: 10, 20, 15 inside one interval; equal values; a first reading at or below zero.
    rows = [("a", 0, 10.0), ("a", 1, 20.0), ("a", 2, 15.0), ("b", 3, 0.0), ("b", 4, 0.0), ("c", 5, -1.0),
            ("c", 6, 5.0), ("c", 7, 5.0)]
    df = readings_frame(spark, rows, clock_step_s=1)
    prev = Counter(r.id for r in alerts.rising_alerts(df, baseline="previous").collect())
    armed = Counter(r.id for r in alerts.rising_alerts(df, baseline="armed").collect())
    assert prev == Counter({"c": 1})
    assert armed == Counter({"a": 1, "c": 1})


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.hour: r.sensors for r in readings.approx_distinct_sensors_hourly(spark, folder).collect()}
    exact = duckdb_frame(folder, "SELECT CAST(floor(ts / 3600.0) * 3600 AS BIGINT) AS hour, count(DISTINCT id) AS n "
                                 "FROM sensor_readings WHERE id IS NOT NULL GROUP BY 1")
    want = dict(zip(exact["hour"], exact["n"]))
    assert set(got) == set(want)
    for h, n in want.items():
        assert abs(got[h] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    folder = data_dir("odd")
    got = readings.approx_temperature_quantiles_daily(spark, folder).collect()
    values = defaultdict(list)
    for r in complete_arrivals(spark, folder, "id", "ts", "temperature").collect():
        values[(r.id, (r.ts // 86400) * 86400)].append(r.temperature)
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r.id, r.day)])
        assert r.n == len(vs)
        tol = max(1, math.ceil(0.01 * len(vs)))
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(vs))
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_heavy_hitters_within_bounds(spark):
    folder = data_dir("odd")
    got = {r.word: r["count"] for r in words.approx_heavy_hitter_words(spark, folder).collect()}
    exact = Counter()
    for r in tables.word_lines(spark, folder, "value").collect():
        parts = r.value.split(" ")
        exact.update(w for w in parts if w != "")
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for w, c in got.items():
        assert exact[w] <= c <= exact[w] + 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    for w, c in exact.items():
        if c > twentieth + 0.002 * total:
            assert w in got


def test_segmented_rising_alerts_equal_sequential(spark):
    for folder in ("sf0.001", "odd"):
        d = complete_arrivals(spark, data_dir(folder), "seq", "id", "temperature", "arrival_ts")
        want = Counter(tuple(r) for r in alerts.rising_alerts(d, baseline="previous").collect())
        for width in (0, 97):
            got = Counter(tuple(r) for r in alerts.rising_alerts_segmented(d, width=width).collect())
            assert got == want, (folder, width)


def test_segmented_rising_edge_cases(spark):
    # Made-up readings: rises, equal values, drops right at and after a deadline.
    rows = [("a", 0, 10.0), ("a", 1, 20.0), ("a", 2, 15.0), ("a", 10, 16.0), ("a", 20, 12.0), ("b", 3, -1.0),
            ("b", 4, 5.0), ("b", 5, 5.0), ("b", 14, 4.0), ("c", 6, 1.0), ("c", 30, 2.0), ("c", 31, 1.5)]
    df = readings_frame(spark, sorted(rows, key=lambda r: r[1]), clock_step_s=1)
    want = Counter(tuple(r) for r in alerts.rising_alerts(df, baseline="previous").collect())
    got = Counter(tuple(r) for r in alerts.rising_alerts_segmented(df, width=0).collect())
    assert got == want
