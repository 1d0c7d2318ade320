"""Randomised checks of the late-data rules against a plain sequential model."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kelvin.operators import lateness, rolling

SIZE, DELAY, LATENESS = 10, 3, 15


def window_model(rows):
    """rows: (seq, id, ts, temp) in arrival order -> (results, late) as multisets."""
    results, late = Counter(), Counter()
    max_ts = None
    accepted: dict = {}
    on_time: dict = {}
    for seq, key, ts, temp in rows:
        wm = None if max_ts is None else max_ts - DELAY
        e = (ts // SIZE) * SIZE + SIZE
        if wm is None or wm < e:
            on_time.setdefault((key, e), []).append((seq, ts, temp))
            accepted.setdefault((key, e), []).append((seq, ts, temp))
        elif wm < e + LATENESS:
            acc = accepted.setdefault((key, e), [])
            acc.append((seq, ts, temp))
            results[(key, e, seq, "correction", len(acc), min(t for _, _, t in acc), ts)] += 1
        else:
            late[(seq, key, ts, temp)] += 1
        max_ts = ts if max_ts is None else max(max_ts, ts)
    for (key, e), group in on_time.items():
        at = None
        running = None
        for seq, _, ts, _ in rows:
            running = ts if running is None else max(running, ts)
            if running - DELAY >= e:
                at = seq
                break
        last = max(group)[1]
        results[(key, e, at, "on_time", len(group), min(t for _, _, t in group), last)] += 1
    return results, late


readings = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 80), st.integers(-5, 40).map(float)),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings)
def test_window_job_matches_sequential_model(spark, data):
    rows = [(i + 1, k, t, v) for i, (k, t, v) in enumerate(data)]
    start = dt.datetime(2019, 1, 17, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(s, k, t, v, start) for s, k, t, v in rows],
                               "seq long, id string, ts long, temperature double, arrival_ts timestamp")
    got_results, got_late = lateness.window_job(df, SIZE, DELAY, LATENESS, width=0)
    want_results, want_late = window_model(rows)
    assert Counter(tuple(r) for r in got_results.collect()) == want_results
    assert Counter((r.seq, r.id, r.ts, r.temperature) for r in got_late.collect()) == want_late


def changelog_model(keys):
    out, counts = Counter(), Counter()
    for seq, k in enumerate(keys, start=1):
        counts[k] += 1
        c = counts[k]
        if c > 1:
            out[(seq, k, False, c - 1)] += 1
        out[(seq, k, True, c)] += 1
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(["a", "b", None]), min_size=1, max_size=30), st.integers(0, 7))
def test_retract_changelog_matches_model(spark, keys, width):
    df = spark.createDataFrame([(i + 1, k) for i, k in enumerate(keys)], "seq long, id string")
    got = Counter((r.seq, r.id, r.is_add, r.cnt) for r in rolling.retract_changelog(df, width=width).collect())
    assert got == changelog_model(keys)
