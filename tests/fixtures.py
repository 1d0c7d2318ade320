"""Small sets of readings, drawn at random from a fixed seed.

``LATE`` keeps its arrival order (out-of-order event times, late rows);
``ROLLING`` is in event-time order; ``SMALL`` feeds SQL windows.  Times are
offsets from BASE.
"""

from __future__ import annotations

import datetime as dt
import random

BASE = 1_600_000_000


def drawn(seed: int, n: int, sensors: int, late: int) -> list[tuple[str, int, float]]:
    """``n`` readings about two seconds apart, some of them up to ``late`` seconds behind."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        behind = rng.randint(0, late) if rng.random() < 0.3 else 0
        rows.append((f"sensor_{rng.randint(1, sensors)}", 100 + 2 * i - behind, round(rng.uniform(4, 45), 1)))
    return rows


LATE = drawn(11, 36, 4, 40)
ROLLING = sorted(drawn(12, 30, 4, 6), key=lambda r: r[1])
SMALL = drawn(13, 16, 2, 0)

SCHEMA = "seq long, id string, ts long, temperature double, arrival_ts timestamp"


def readings_frame(spark, rows, clock_step_s: int = 2):
    """Rows as readings with seq 1..n and an arrival clock of ``clock_step_s * seq`` seconds."""
    start = dt.datetime(2020, 9, 13, tzinfo=dt.timezone.utc)
    data = [(i + 1, k, BASE + t, v, start + dt.timedelta(seconds=clock_step_s * (i + 1)))
            for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)
