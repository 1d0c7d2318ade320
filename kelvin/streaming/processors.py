"""Stateful processors for ``groupBy(key).transformWithStateInPandas``.

Within a micro-batch a key's rows may arrive in several pandas chunks and in
any order; each processor gathers them and sorts by arrival position before
applying its rule, so results equal the batch operators as long as arrival
positions rise from one micro-batch to the next.  The size of one key's rows
in one micro-batch is bounded by the source's rate limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


def _gather(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [f for f in rows if not f.empty]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")


def _micros(series: pd.Series) -> list[int]:
    """Timestamps as epoch microseconds, whatever the pandas resolution."""
    ts = pd.to_datetime(series, utc=True)
    return ((ts - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)).astype("int64").tolist()


class JumpAlertProcessor(StatefulProcessor):
    """Alert when a reading differs from the key's previous one by more than ``threshold``.

    State: the previous temperature.  Output: id, seq, previous, current.
    """

    def __init__(self, threshold: float = 10.0):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "temperature double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        if batch.empty:
            return
        prev = self.last.get()[0] if self.last.exists() else None
        out = []
        for seq, value in zip(batch["seq"].tolist(), batch["temperature"].tolist()):
            if prev is not None and abs(value - prev) > self.threshold:
                out.append((key[0], seq, prev, value))
            prev = value
        self.last.update((float(prev),))
        if out:
            yield pd.DataFrame(out, columns=["id", "seq", "previous", "current"])

    def close(self) -> None:
        pass


class RunningCountProcessor(StatefulProcessor):
    """For each occurrence of a word, the count of that word so far.

    State: the count.  Input rows carry ``line_id`` and ``pos``; output:
    line_id, pos, word, count.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "count long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["line_id", "pos"])
        if batch.empty:
            return
        start = self.count.get()[0] if self.count.exists() else 0
        n = len(batch)
        self.count.update((start + n,))
        yield pd.DataFrame({"line_id": batch["line_id"].to_numpy(), "pos": batch["pos"].to_numpy(),
                            "word": key[0], "count": range(start + 1, start + n + 1)})

    def close(self) -> None:
        pass


class RisingAlertProcessor(StatefulProcessor):
    """Rising-temperature alert with one timer per key on the recorded arrival clock.

    Runs in event-time mode with the watermark on the arrival clock: a timer
    due at or before a row's clock fires before that row is handled (checked
    against the stored deadline, since a micro-batch's rows are handled
    before its expired timers), and a timer still pending when the watermark
    passes its deadline fires from ``handleExpiredTimer``.
    """

    def __init__(self, interval_ms: int = 10_000, baseline: str = "previous"):
        self.interval_ms = interval_ms
        self.baseline = baseline

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "temperature double")
        self.armed = handle.getValueState("armed", "armed_us long")

    def _emit(self, key, armed_us: int) -> pd.DataFrame:
        armed = pd.to_datetime([armed_us], unit="us", utc=True)
        return pd.DataFrame({"id": [key[0]], "armed_at": armed,
                             "fired_at": armed + pd.Timedelta(milliseconds=self.interval_ms)})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        if batch.empty:
            return
        last = self.last.get()[0] if self.last.exists() else 0.0
        armed = self.armed.get()[0] if self.armed.exists() else None
        interval_us = self.interval_ms * 1000
        fired = []
        clocks = _micros(batch["arrival_ts"])
        for c, v in zip(clocks, batch["temperature"].tolist()):
            if armed is not None and armed + interval_us <= c:
                fired.append(armed)
                self.handle.deleteTimer((armed + interval_us) // 1000)
                armed = None
            if v > last:
                if armed is None:
                    armed = c
                    self.handle.registerTimer((armed + interval_us) // 1000)
                    if self.baseline == "armed":
                        last = v
            elif v < last:
                if armed is not None:
                    self.handle.deleteTimer((armed + interval_us) // 1000)
                armed = None
                if self.baseline == "armed":
                    last = v
            if self.baseline == "previous":
                last = v
        self.last.update((float(last),))
        if armed is None:
            self.armed.clear()
        else:
            self.armed.update((int(armed),))
        for a in fired:
            yield self._emit(key, a)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.armed.exists():
            armed = self.armed.get()[0]
            self.armed.clear()
            yield self._emit(key, armed)

    def close(self) -> None:
        pass


class KeyedProfileProcessor(StatefulProcessor):
    """Value, list and reducing state per key: last value, last three, minimum and count.

    Emits the key's profile after every micro-batch that touched it (update
    semantics); the latest row per key is the profile after all readings.
    """

    def __init__(self, keep: int = 3):
        self.keep = keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "temperature double")
        self.recent = handle.getListState("recent", "temperature double")
        self.stats = handle.getValueState("stats", "min_temp double, n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        if batch.empty:
            return
        values = batch["temperature"].tolist()
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        recent = (recent + values)[-self.keep:]
        self.recent.put([(float(v),) for v in recent])
        self.last.update((float(values[-1]),))
        low, n = self.stats.get() if self.stats.exists() else (None, 0)
        low = min(values) if low is None else min(low, min(values))
        n = n + len(values)
        self.stats.update((float(low), int(n)))
        yield pd.DataFrame({"id": [key[0]], "last_temp": [values[-1]], "last_three": [recent],
                            "min_temp": [low], "n": [n], "last_seq": [int(batch["seq"].iloc[-1])]})

    def close(self) -> None:
        pass


class FollowupProcessor(StatefulProcessor):
    """Schedule an event-time follow-up ``delay_ms`` after each reading; emit it when the watermark passes.

    Timers are keyed by due time, so readings with the same due time share one
    follow-up.
    """

    def __init__(self, delay_ms: int = 60_000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for ts in frame["ts"].tolist():
                self.handle.registerTimer(int(ts) * 1000 + self.delay_ms)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"id": [key[0]], "due": [expiredTimerInfo.getExpiryTimeInMs() // 1000]})

    def close(self) -> None:
        pass


class MovingWindowProcessor(StatefulProcessor):
    """Count and mean of each reading and its ``before`` predecessors in event-time order.

    Readings wait in state under their event time until the watermark passes it, since
    an earlier one may still arrive; a timer per event time then releases them by
    arrival position.  The last ``before`` temperatures stay in state for the next ones.
    """

    def __init__(self, before: int = 2):
        self.before = before

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "ts long", "seqs array<long>, temperatures array<double>")
        self.recent = handle.getValueState("recent", "temperatures array<double>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for ts, group in frame.groupby("ts"):
                at = (int(ts),)
                seqs, temperatures = self.waiting.getValue(at) if self.waiting.containsKey(at) else ([], [])
                self.waiting.updateValue(at, ([*seqs, *group["seq"].tolist()],
                                              [*temperatures, *group["temperature"].tolist()]))
                self.handle.registerTimer(at[0] * 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        ts = expiredTimerInfo.getExpiryTimeInMs() // 1000
        recent = list(self.recent.get()[0]) if self.recent.exists() else []
        out = []
        for seq, temperature in sorted(zip(*self.waiting.getValue((ts,)))):
            recent = [*recent, temperature][-self.before - 1:]
            out.append((seq, key[0], ts, len(recent), sum(recent) / len(recent)))
        self.waiting.removeKey((ts,))
        self.recent.update((recent[-self.before:] if self.before else [],))
        yield pd.DataFrame(out, columns=["seq", "id", "ts", "cnt", "avg_temp"])

    def close(self) -> None:
        pass


class SilenceProcessor(StatefulProcessor):
    """Alert after each reading that none follows within ``limit_ms`` of event time.

    State: the event times that later ones may still follow, each with a timer at
    ``time + limit + 1 ms`` (a gap of exactly the limit is not silence).  When the
    watermark passes it, no reading can fill the gap any more, and an alert
    ``(id, silent_from)`` comes out unless one did.
    """

    def __init__(self, limit_ms: int = 60_000):
        self.limit_ms = limit_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.times = handle.getValueState("times", "times array<long>")

    def _held(self) -> set[int]:
        return set(self.times.get()[0]) if self.times.exists() else set()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = self._held()
        new = {int(t) for frame in rows for t in frame["ts"].unique()} - held
        for time in new:
            self.handle.registerTimer(time * 1000 + self.limit_ms + 1)
        self.times.update((sorted(held | new),))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        silent_from = (expiredTimerInfo.getExpiryTimeInMs() - self.limit_ms - 1) // 1000
        later = sorted(t for t in self._held() if t > silent_from)
        if later:
            self.times.update((later,))
        else:
            self.times.clear()
        if not later or (later[0] - silent_from) * 1000 > self.limit_ms:
            yield pd.DataFrame({"id": [key[0]], "silent_from": [silent_from]})

    def close(self) -> None:
        pass


class RollingProcessor(StatefulProcessor):
    """Per-key running aggregate in arrival order, one output row per input row.

    ``kind`` is ``sum``, ``min``, ``max``, ``min_by``, ``max_by``, ``reduce`` or
    ``changelog``.  State is one small record per key: the first time, the
    running value and the extreme reading where relevant.  Sums are kept in
    thousandths of a degree, so they are exact like the batch form.
    """

    SCHEMAS = {
        "sum": "seq long, id string, first_ts long, sum_temp double",
        "min": "seq long, id string, first_ts long, min_temp double",
        "max": "seq long, id string, first_ts long, max_temp double",
        "min_by": "seq long, id string, min_seq long, min_ts long, min_temp double",
        "max_by": "seq long, id string, max_seq long, max_ts long, max_temp double",
        "reduce": "seq long, id string, ts long, min_temp double",
        "changelog": "seq long, id string, is_add boolean, cnt long, step int",
    }

    def __init__(self, kind: str):
        if kind not in self.SCHEMAS:
            raise ValueError(f"unknown running aggregate {kind!r}")
        self.kind = kind

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(
            "acc", "first_ts long, n long, total string, best double, best_seq long, best_ts long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        if batch.empty:
            return
        if self.state.exists():
            first_ts, n, total, best, best_seq, best_ts = self.state.get()
        else:
            first_ts, n, total, best, best_seq, best_ts = None, 0, "0", None, None, None
        total = Decimal(total)  # exact, so that the sum doesn't depend on how rows fell into batches
        out = []
        k = key[0]
        for seq, ts, v in zip(batch["seq"].tolist(), batch["ts"].tolist(), batch["temperature"].tolist()):
            if first_ts is None:
                first_ts = ts
            n += 1
            total += Decimal(repr(v))
            lower = best is None or v < best
            higher = best is None or v > best
            if (self.kind in ("min", "min_by", "reduce") and lower) or (self.kind in ("max", "max_by") and higher):
                best, best_seq, best_ts = v, seq, ts
            if self.kind == "sum":
                out.append((seq, k, first_ts, float(total)))
            elif self.kind in ("min", "max"):
                out.append((seq, k, first_ts, best))
            elif self.kind in ("min_by", "max_by"):
                out.append((seq, k, best_seq, best_ts, best))
            elif self.kind == "reduce":
                out.append((seq, k, ts, best))
            else:
                if n > 1:
                    out.append((seq, k, False, n - 1, 0))
                out.append((seq, k, True, n, 1 if n > 1 else 0))
        self.state.update((first_ts, n, str(total), best, best_seq, best_ts))
        cols = [c.split(" ")[0] for c in self.SCHEMAS[self.kind].split(", ")]
        yield pd.DataFrame(out, columns=cols)

    def close(self) -> None:
        pass
