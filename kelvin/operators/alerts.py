"""Stateful alerts over keyed readings, in arrival order.

* ``jump_alerts``: consecutive readings of a key differ by more than a
  threshold.  "Previous reading" is a running ``last`` aggregate, so it is a
  split prefix scan and a hot key spreads over many tasks.
* ``rising_alerts``: a rise not followed by a drop within an interval of the
  processing clock.  This is a true state machine with a timer; each key is
  processed in arrival order by ``mapInPandas`` over rows sorted within their
  partition, streaming batch by batch with only the current key's state in
  memory.
* ``silence_alerts``: gaps of event time longer than a limit after a reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.operators.ranges import Borders, borders, range_number
from kelvin.operators.scan import Agg, keyed_scan


def jump_alerts(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                threshold: float = 10.0, width: int = 0, dedupe: bool = False) -> DataFrame:
    """Rows whose value differs from the key's previous value by more than ``threshold``."""
    scanned = keyed_scan(df, [key], [order], {"previous": Agg("prev", F.col(value))}, width, dedupe)
    return (scanned.where(F.col("previous").isNotNull()
                          & (F.abs(F.col(value) - F.col("previous")) > F.lit(threshold)))
            .select(key, order, "previous", F.col(value).alias("current")))


RISING_SCHEMA = "id string, armed_at timestamp, fired_at timestamp"


def _rising_machine(interval_us: int, baseline: str):
    """Per-partition state machine over rows sorted by (key, order).

    State per key: ``last`` (0.0 at the start) and at most one timer.  Before
    each row a timer due at or before the row's clock fires.  A value above
    ``last`` with no timer arms one at ``clock + interval``; a value below
    ``last`` cancels it.  With ``baseline="previous"`` ``last`` follows every
    reading; with ``"armed"`` it moves only when a timer is armed or on a
    drop.  Timers still pending at the end of a key fire.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key = None
        last = 0.0
        armed = None
        out_keys: list = []
        out_armed: list = []

        def flush():
            nonlocal out_keys, out_armed
            if not out_keys:
                return None
            a = np.array(out_armed, dtype="int64")
            frame = pd.DataFrame({
                "id": out_keys,
                "armed_at": pd.to_datetime(a, unit="us", utc=True),
                "fired_at": pd.to_datetime(a + interval_us, unit="us", utc=True),
            })
            out_keys, out_armed = [], []
            return frame

        for pdf in batches:
            keys = pdf["id"].tolist()
            clocks = pdf["clock_us"].to_numpy(dtype="int64")
            values = pdf["value"].to_numpy(dtype="float64")
            for k, c, v in zip(keys, clocks, values):
                if k != cur_key:
                    if armed is not None:
                        out_keys.append(cur_key)
                        out_armed.append(armed)
                    cur_key, last, armed = k, 0.0, None
                if armed is not None and armed + interval_us <= c:
                    out_keys.append(k)
                    out_armed.append(armed)
                    armed = None
                if v > last:
                    if armed is None:
                        armed = int(c)
                        if baseline == "armed":
                            last = v
                elif v < last:
                    armed = None
                    if baseline == "armed":
                        last = v
                if baseline == "previous":
                    last = v
            frame = flush()
            if frame is not None:
                yield frame
        if armed is not None:
            out_keys.append(cur_key)
            out_armed.append(armed)
        frame = flush()
        if frame is not None:
            yield frame

    return run


def rising_alerts(df: DataFrame, key: str = "id", order: str = "seq", clock: str = "arrival_ts",
                  value: str = "temperature", interval_s: int = 10, baseline: str = "previous") -> DataFrame:
    """Alerts ``(id, armed_at, fired_at)`` for rises not followed by a drop within ``interval_s``.

    ``baseline`` is ``"previous"`` (compare with the previous reading) or
    ``"armed"`` (compare with the value that armed the timer or last dropped).
    """
    if baseline not in ("previous", "armed"):
        raise ValueError("baseline must be 'previous' or 'armed'")
    rows = (df.select(F.col(key).alias("id"), F.col(order).alias("seq"),
                      F.unix_micros(F.col(clock)).alias("clock_us"), F.col(value).alias("value"))
            .repartition("id").sortWithinPartitions("id", "seq"))
    return rows.mapInPandas(_rising_machine(interval_s * 1_000_000, baseline), RISING_SCHEMA)


def silence_alerts(df: DataFrame, key: str = "id", time: str = "ts", limit: int = 60,
                   width: int | Borders | None = None) -> DataFrame:
    """Each point after which a key stays silent for more than ``limit`` seconds.

    Points are distinct (key, time) pairs.  A point alerts when the key's next
    point is more than ``limit`` later (``resumed_at`` is that time) and the
    key's last point always alerts (``resumed_at`` null).  Points are cut into
    time ranges; the next point across a range border comes from a small
    per-range table.
    """
    points = df.select(key, time).distinct()
    if width is None:
        width = borders(points, time)
    if not width:
        nxt = points.withColumn("resumed_at", F.lead(time).over(Window.partitionBy(key).orderBy(time)))
    else:
        p = points.withColumn("_b", range_number(F.col(time), width))
        firsts = p.groupBy(key, "_b").agg(F.min(time).alias("_first"))
        firsts = firsts.select(key, "_b", F.lead("_first").over(Window.partitionBy(key).orderBy("_b")).alias("_next_b"))
        local = F.lead(time).over(Window.partitionBy(key, "_b").orderBy(time))
        nxt = (p.join(firsts, [key, "_b"], "left")
               .withColumn("resumed_at", F.coalesce(local, F.col("_next_b")))
               .select(key, time, "resumed_at"))
    return (nxt.where(F.col("resumed_at").isNull() | ((F.col("resumed_at") - F.col(time)) > F.lit(limit)))
            .select(key, F.col(time).alias("silent_from"), "resumed_at"))


def _segment_machine(interval_us: int):
    """Rising-alert rule within segments that end at a drop (baseline = previous reading).

    No timer is pending when a segment starts.  Inside, a timer arms on a rise and
    fires at the first row whose clock reaches it, the drop included; otherwise
    the drop cancels it.  A timer that no drop follows fires.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = None
        armed = None
        out_keys: list = []
        out_armed: list = []

        def alerts() -> pd.DataFrame:
            a = np.array(out_armed, dtype="int64")
            return pd.DataFrame({"id": out_keys, "armed_at": pd.to_datetime(a, unit="us", utc=True),
                                 "fired_at": pd.to_datetime(a + interval_us, unit="us", utc=True)})

        for pdf in batches:
            cols = zip(pdf["id"].tolist(), pdf["seg"].tolist(), pdf["clock_us"].tolist(), pdf["up"].tolist(),
                       pdf["drop"].tolist())
            for k, seg, c, up, drop in cols:
                new = (k, seg) != cur
                if armed is not None and (new or armed + interval_us <= c):
                    out_keys.append(cur[0])
                    out_armed.append(armed)
                    armed = None
                if new:
                    cur = (k, seg)
                if drop:
                    armed = None
                elif up and armed is None:
                    armed = int(c)
            if out_keys:
                yield alerts()
                out_keys, out_armed = [], []
        if armed is not None:
            out_keys.append(cur[0])
            out_armed.append(armed)
            yield alerts()

    return run


def rising_alerts_segmented(df: DataFrame, key: str = "id", order: str = "seq", clock: str = "arrival_ts",
                            value: str = "temperature", interval_s: int = 10, width: int = 0,
                            dedupe: bool = False) -> DataFrame:
    """``rising_alerts`` with ``baseline="previous"``, split so that no key is one task.

    With the previous reading as baseline, a drop always leaves the same
    state (no timer), so a key's readings are cut into segments that end
    at drops.  The previous value and the number of earlier drops, which
    numbers the segments, are split prefix scans; each segment then runs the
    timer rule on its own, streaming through ``mapInPandas``.
    """
    d = df.select(F.col(key).alias("id"), F.col(order).alias("seq"),
                  F.unix_micros(F.col(clock)).alias("clock_us"), F.col(value).alias("value"))
    d = keyed_scan(d, ["id"], ["seq"], {"_prev": Agg("prev", F.col("value"))}, width, dedupe)
    last = F.coalesce(F.col("_prev"), F.lit(0.0))
    d = d.select("id", "seq", "clock_us", (F.col("value") > last).alias("up"), (F.col("value") < last).alias("drop"))
    d = keyed_scan(d, ["id"], ["seq"], {"_drops": Agg("count", F.when(F.col("drop"), F.lit(1)))}, width)
    rows = (d.select("id", (F.col("_drops") - F.col("drop").cast("int")).alias("seg"), "seq", "clock_us", "up", "drop")
            .repartition("id", "seg").sortWithinPartitions("id", "seg", "seq"))
    return rows.mapInPandas(_segment_machine(interval_s * 1_000_000), RISING_SCHEMA)
