"""Operators on small sets of readings and lines, against plain loops over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from kelvin.operators import alerts, rolling, text, transforms, windows
from tests.fixtures import BASE, LATE, ROLLING, SMALL, readings_frame


def by_sensor(rows):
    """Readings of each sensor in order, as (seq, ts, temperature)."""
    found = defaultdict(list)
    for seq, (key, t, value) in enumerate(rows, 1):
        found[key].append((seq, BASE + t, value))
    return found


def test_jump_alerts(spark):
    out = alerts.jump_alerts(readings_frame(spark, LATE), threshold=10.0)
    want = Counter((k, a[2], b[2]) for k, rows in by_sensor(LATE).items()
                   for a, b in zip(rows, rows[1:], strict=False) if abs(a[2] - b[2]) > 10.0)
    assert want and Counter((r.id, r.previous, r.current) for r in out.collect()) == want


def test_changelog_and_routes(spark):
    df = readings_frame(spark, LATE)
    changes = rolling.retract_changelog(df).collect()
    assert sum(r.is_add for r in changes) == len(LATE)
    assert len(changes) == 2 * len(LATE) - len(by_sensor(LATE))
    routed = transforms.route_high_low(df, inclusive=True).groupBy("route").count().collect()
    assert {r.route: r["count"] for r in routed} == Counter("high" if v >= 30 else "low" for _, _, v in LATE)


def test_rolling_rows(spark):
    df, want = readings_frame(spark, ROLLING), defaultdict(dict)
    for rows in by_sensor(ROLLING).values():
        for n, (seq, ts, _) in enumerate(rows, 1):
            seen = rows[:n]
            low, high = min(seen, key=lambda r: r[2]), max(seen, key=lambda r: r[2])
            want["min"][seq] = (rows[0][1], low[2])
            want["max"][seq] = (rows[0][1], high[2])
            want["min_by"][seq] = (low[1], low[2])
            want["max_by"][seq] = (high[1], high[2])
            want["reduce"][seq] = (ts, low[2])
            want["sum"][seq] = (rows[0][1], pytest.approx(sum(r[2] for r in seen)))
    for kind, fn, time, value in (("min", rolling.rolling_min, "first_ts", "min_temp"),
                                  ("max", rolling.rolling_max, "first_ts", "max_temp"),
                                  ("min_by", rolling.rolling_min_by, "min_ts", "min_temp"),
                                  ("max_by", rolling.rolling_max_by, "max_ts", "max_temp"),
                                  ("reduce", rolling.rolling_reduce, "ts", "min_temp"),
                                  ("sum", rolling.rolling_sum, "first_ts", "sum_temp")):
        assert {r.seq: (r[time], r[value]) for r in fn(df).collect()} == want[kind], kind


def test_count_windows(spark):
    got = Counter((r.id, r.min_temp) for r in windows.count_tumbling(readings_frame(spark, ROLLING), size=2).collect())
    assert got == Counter((k, min(a[2], b[2])) for k, rows in by_sensor(ROLLING).items()
                          for a, b in zip(rows[::2], rows[1::2], strict=False))


def test_pieces_of_ids(spark):
    pieces = text.split_pieces(readings_frame(spark, SMALL), "id", "_", keep=("id",)).collect()
    assert Counter((r.id, r.word, r.length) for r in pieces) == Counter(
        (k, w, len(w)) for k, _, _ in SMALL for w in k.split("_"))


def test_word_counts(spark):
    lines = ["rain on tin roofs", "rain rain on grass", "tin"]
    words = [w for line in lines for w in line.split(" ")]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    assert {r.word: r["count"] for r in text.word_count(df).collect()} == Counter(words)
    running = sorted((r.line_id, r.pos, r.word, r["count"]) for r in text.running_word_count(df).collect())
    assert [(w, c) for _, _, w, c in running] == [(w, words[: i + 1].count(w)) for i, w in enumerate(words)]
