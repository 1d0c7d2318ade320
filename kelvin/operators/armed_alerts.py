"""Rising alerts whose baseline moves only when a timer is armed or the value drops, with busy keys split.

What a key's next reading does depends on the baseline and the timer that all
earlier readings left behind, so ranges of readings can't simply run on their own.
They can be summarised: right after a reading that changes the state, the
baseline is that reading's value, and a timer was either armed by it or none is
pending.  From both states on, the rest of the range is settled.  So the work is

1. per range, in parallel: the state at its end for each reading that could be
   the first to change a state from before (those within one interval of the
   range's start), mostly a single row, since the paths soon run into each other;
2. per key: a walk over these few rows, which gives every range its true start;
3. per range, in parallel: the alerts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.functions.user import sorted_group_stream
from kelvin.operators.ranges import range_number

#: Stands for "no timer is pending" among clocks in microseconds.
NO_TIMER = -(1 << 63)
START_BASELINE = 0.0

ENTRY_SCHEMA = ("id string, part bigint, step bigint, clock bigint, value double, "
                "calm_last double, calm_armed bigint, set_last double, set_armed bigint")


def _ranges(rows: pd.DataFrame) -> Iterator[slice]:
    """The runs of equal (id, part) in sorted rows."""
    ids, parts = rows["id"].to_numpy(), rows["part"].to_numpy()
    cuts = np.flatnonzero((ids[1:] != ids[:-1]) | (parts[1:] != parts[:-1])) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(rows)]):
        yield slice(int(begin), int(end))


def _outcomes(clock: np.ndarray, value: list[float], interval: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The state at the end of a range, for each reading that sets the baseline.

    Returns two arrays of states, for "no timer pending after this reading" and
    "timer armed by it", and the first position by which any older timer is due.
    A state is twice the position of the reading that made it, plus one with a timer.
    """
    n = len(value)
    due = np.searchsorted(clock, clock + interval).tolist()
    calm, armed, lower = [0] * n, [0] * n, []
    for i in range(n - 1, -1, -1):
        while lower and value[lower[-1]] >= value[i]:
            lower.pop()
        change = min(due[i], lower[-1] if lower else n)
        lower.append(i)
        if change == n:
            armed[i] = 2 * i + 1
        else:
            armed[i] = armed[change] if value[change] > value[i] else calm[change]
        if i == n - 1:
            calm[i] = 2 * i
        else:
            calm[i] = armed[i + 1] if value[i + 1] > value[i] else calm[i + 1]
    return np.array(calm), np.array(armed), due[0]


def _entries(interval: int):
    """Step 1: the readings of each range that may change a state from before it, with what follows."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        clocks, values, kept, ends = rows["clock"].to_numpy(), rows["value"].to_numpy(), [], []
        for part in _ranges(rows):
            clock, value = clocks[part], values[part]
            calm, armed, settled = _outcomes(clock, value.tolist(), interval)
            at = np.arange(min(settled + 1, len(value)))
            if settled < len(value) and calm[settled] == armed[settled]:
                # Readings that lead to the same state as the last entry add nothing to it.
                other = np.flatnonzero((calm[at] != calm[settled]) | (armed[at] != calm[settled]))
                at = np.append(at[: other[-1] + 1 if len(other) else 0], settled)
            kept.append(at + part.start)
            ends.append([f(state[at]) for state in (calm, armed) for f in (
                lambda s, v=value: v[s // 2], lambda s, c=clock: np.where(s % 2 == 1, c[s // 2], NO_TIMER))])
        at = np.concatenate(kept)
        found = rows[["id", "part", "clock", "value"]].iloc[at].reset_index(drop=True)
        found.insert(2, "step", at)
        for name, columns in zip(("calm_last", "calm_armed", "set_last", "set_armed"), zip(*ends)):
            found[name] = np.concatenate(columns)
        return found

    return run


def _starts(interval: int):
    """Step 2: the state in which each range of a key starts; rows come sorted by (id, part, clock, step)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = part = None
        last, armed, changed = START_BASELINE, NO_TIMER, False
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.id != key:
                    key, part, last, armed = row.id, None, START_BASELINE, NO_TIMER
                if row.part != part:
                    part, changed = row.part, False
                    out.append((key, part, last, armed))
                if not changed and (armed == NO_TIMER or row.value < last or armed + interval <= row.clock):
                    changed = True
                    last, armed = ((row.set_last, row.set_armed) if row.value > last
                                   else (row.calm_last, row.calm_armed))
            yield pd.DataFrame(out, columns=["id", "part", "last", "armed"])

    return run


def _alerts(interval: int):
    """Step 3: timers that ran out, for ranges whose rows carry the state at their start."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        clocks, values = rows["clock"].tolist(), rows["value"].tolist()
        for part in _ranges(rows):
            key, last, armed, final = rows[["id", "last", "armed", "final"]].iloc[part.start]
            for clock, value in zip(clocks[part], values[part]):
                if armed != NO_TIMER and armed + interval <= clock:
                    found.append((key, armed))
                    armed = NO_TIMER
                if value < last:
                    last, armed = value, NO_TIMER
                elif value > last and armed == NO_TIMER:
                    last, armed = value, clock
            if final and armed != NO_TIMER:
                found.append((key, armed))
        return pd.DataFrame(found, columns=["id", "armed"])

    return run


def armed_rising_alerts(df: DataFrame, key: str = "id", order: str = "seq", clock: str = "arrival_ts",
                        value: str = "temperature", interval_s: int = 10, width: int = 0,
                        dedupe: bool = False) -> DataFrame:
    """Alerts ``(id, armed_at, fired_at)``, the same as ``rising_alerts`` with ``baseline="armed"`` gives.

    ``width`` is the width of the ranges of ``order`` that run on their own, each in the
    memory of one task; 0 makes each key one range.  ``clock`` must not decrease as
    ``order`` rises.  Rows without a key or a value must be left out before; NaN changes nothing.
    ``dedupe=True`` drops repeated rows, in the shuffle that deals out the ranges.
    """
    interval = interval_s * 1_000_000
    rows = df.where(~F.isnan(value)).select(
        F.col(key).alias("id"), (range_number(F.col(order), width) if width else F.lit(0)).cast("bigint").alias("part"),
        F.col(order).alias("seq"), F.unix_micros(clock).alias("clock"), F.col(value).cast("double").alias("value"))
    rows = rows.repartition("id", "part")
    if dedupe:
        rows = rows.distinct()
    if width:
        entries = sorted_group_stream(rows, ["id", "part"], ["seq"], _entries(interval), ENTRY_SCHEMA, placed=True)
        starts = (entries.repartition("id").sortWithinPartitions("id", "part", "clock", "step")
                  .mapInPandas(_starts(interval), "id string, part bigint, last double, armed bigint"))
        next_part = F.lead("part").over(Window.partitionBy("id").orderBy("part"))
        rows = rows.join(starts.withColumn("final", next_part.isNull()), ["id", "part"])
    else:
        rows = rows.select("*", F.lit(START_BASELINE).alias("last"), F.lit(NO_TIMER).cast("bigint").alias("armed"),
                           F.lit(True).alias("final"))
    found = sorted_group_stream(rows, ["id", "part"], ["seq"], _alerts(interval), "id string, armed bigint", placed=not width)
    return found.select("id", F.timestamp_micros("armed").alias("armed_at"),
                        F.timestamp_micros(F.col("armed") + F.lit(interval)).alias("fired_at"))
