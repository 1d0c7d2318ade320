"""Armed rising alerts, split into ranges, against the plain sequential rule."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kelvin.operators.alerts import rising_alerts
from kelvin.operators.armed_alerts import armed_rising_alerts
from kelvin.plans.common import complete_arrivals
from tests.compare import data_dir
from tests.fixtures import readings_frame
from tests.test_alerts_and_approx import rising_model


def _found(df):
    return Counter((r.id, int(r.armed_at.timestamp() * 1_000_000)) for r in df.collect())


def _model(df):
    rows = [(r.id, r.seq, int(r.arrival_ts.timestamp() * 1_000_000), r.temperature) for r in df.collect()]
    return rising_model(rows, 10_000_000, "armed")


@pytest.mark.parametrize("values", [3, 12, 400])
def test_ranges_equal_the_sequential_rule(spark, values):
    # Made-up readings: few distinct values give ties, steady rises keep several timers apart for long.
    rng = random.Random(values)
    rows = [(rng.choice("aab"), i, float(rng.randint(-1, values))) for i in range(500)]
    rows += [("c", i, float(i)) for i in range(120)] + [("d", i, 5.0) for i in range(60)]
    rows += [("e", i, float("nan") if i % 3 else float(i % 7)) for i in range(60)]
    for step in (1, 4):
        df = readings_frame(spark, rows, clock_step_s=step).cache()
        want = _model(df)
        for width in (0, 1, 50):
            assert _found(armed_rising_alerts(df, width=width)) == want, (step, width)


def test_ranges_equal_one_pass_over_the_readings(spark):
    df = complete_arrivals(spark, data_dir("odd"), "seq", "id", "temperature", "arrival_ts")
    want = Counter(map(tuple, rising_alerts(df, baseline="armed").collect()))
    assert want == Counter(map(tuple, armed_rising_alerts(df, width=211).collect()))


def test_no_readings(spark):
    none = readings_frame(spark, [("a", 1, 1.0)]).where("seq < 0")
    assert armed_rising_alerts(none, width=5).count() == 0
