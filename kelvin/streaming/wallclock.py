"""Rising-temperature alerts on a live stream, with timers on the wall clock.

The wall clock is the time at which a reading is handled, so results differ
from run to run; ``rising_alert_stream`` is the repeatable form, on the recorded
arrival clock.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from kelvin.session import ensure_conf, new_folder
from kelvin.sources import tables
from kelvin.streaming.processors import _gather

EVENTS = "id string, rise_seq long, event string, seq long, at timestamp"
ROSE, ALERT, DROPPED = "rose", "alert", "dropped"


class WallClockRises(StatefulProcessor):
    """Follows each sensor's rises and reports every event as it happens.

    A reading above the one before it (the first: above 0.0) sets a timer unless one is set; a lower
    one clears it.  Events are ``rose`` (the first rise since the start or the last drop),
    ``alert`` (a timer fired; ``seq`` is the reading that set it) and ``dropped``.  Later
    readings of a rise may set further timers; their alerts carry its ``rise_seq`` too.
    """

    def __init__(self, interval_s: float = 10.0):
        self.interval_ms = round(interval_s * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.before = handle.getValueState("before", "seq long, temperature double")
        self.rise = handle.getValueState("rise", "seq long")
        self.timer = handle.getValueState("timer", "seq long, due_ms long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        if batch.empty:
            return
        last, before = self.before.get() if self.before.exists() else (None, 0.0)
        rise = self.rise.get()[0] if self.rise.exists() else None
        timer = known = tuple(self.timer.get()) if self.timer.exists() else None
        events = []
        for seq, value in zip(batch["seq"].tolist(), batch["temperature"].tolist(), strict=True):
            if last is not None and seq <= last:
                continue  # delivered again
            now = time.time_ns() // 1_000_000
            if timer and timer[1] <= now:
                events.append((key[0], rise, ALERT, timer[0], now))
                timer = None
            if value > before:
                if rise is None:
                    rise = seq
                    events.append((key[0], rise, ROSE, seq, now))
                timer = timer or (seq, now + self.interval_ms)
            elif value < before:
                if rise is not None:
                    events.append((key[0], rise, DROPPED, seq, now))
                rise = timer = None
            last, before = seq, value
        self.before.update((last, before))
        for state, value in ((self.rise, None if rise is None else (rise,)), (self.timer, timer)):
            if value is None:
                state.clear()
            else:
                state.update(value)
        if timer != known:
            if known:
                self.handle.deleteTimer(known[1])
            if timer:
                self.handle.registerTimer(timer[1])
        if events:
            yield self._frame(events)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.timer.exists() and self.timer.get()[1] == expiredTimerInfo.getExpiryTimeInMs():
            seq = self.timer.get()[0]
            self.timer.clear()
            yield self._frame([(key[0], self.rise.get()[0], ALERT, seq, time.time_ns() // 1_000_000)])

    @staticmethod
    def _frame(events: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(events, columns=["id", "rise_seq", "event", "seq", "at"])
        return frame.assign(at=pd.to_datetime(frame["at"], unit="ms", utc=True))

    def close(self) -> None:
        pass


def wall_clock_events(readings: DataFrame, interval_s: float = 10.0) -> DataFrame:
    """The events of ``WallClockRises`` for a stream of ``seq, id, temperature``.

    Readings without an id or a temperature are skipped, and so is a ``seq`` that was handled before.
    """
    rows = readings.where("id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)").select("id", "seq", "temperature")
    return rows.groupBy("id").transformWithStateInPandas(WallClockRises(interval_s), EVENTS, "Append", "ProcessingTime")


def run_wall_clock_alerts(readings: DataFrame, out: str, checkpoint: str, interval_s: float = 10.0) -> StreamingQuery:
    """Append every event to Parquet files in ``out`` as soon as its batch ends, about once a second."""
    return (wall_clock_events(readings, interval_s).writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(processingTime="1 second").start())


def wait_for_timers(query: StreamingQuery, interval_s: float = 10.0) -> None:
    """Return once the query has handled the input at hand and all timers that it set are past.

    That is so when a batch without input has begun later than ``interval_s`` after the last one with input ended.
    """
    def began(progress) -> float:
        return dt.datetime.fromisoformat(progress["timestamp"]).timestamp()

    handled = 0.0
    while query.isActive:
        for progress in query.recentProgress:
            if progress["numInputRows"]:
                handled = max(handled, began(progress) + progress["durationMs"].get("triggerExecution", 0) / 1000)
        last = query.lastProgress
        if last and not last["numInputRows"] and began(last) > handled + interval_s:
            return
        time.sleep(0.2)
    if query.exception():
        raise query.exception()


def rises(events: DataFrame) -> DataFrame:
    """One row per rise: the reading that began it, the drop that ended it, and when its first timer fired."""
    def at(event: str, column: str, first: bool = False):
        fits = (F.col("event") == event) & (F.col("seq") == F.col("rise_seq") if first else F.lit(True))
        return F.max(F.when(fits, F.col(column)))

    return events.groupBy("id", F.col("rise_seq").alias("armed_seq")).agg(
        at(DROPPED, "seq").alias("drop_seq"), at(ROSE, "at").alias("armed_at"), at(ALERT, "at", first=True).alias("fired_at"))


def rising_alert_stream_wallclock(spark: SparkSession, folder: str, interval_s: float = 10.0) -> DataFrame:
    """Each rise of a sensor, and whether the timer that it set on the wall clock ended in an alert.

    The stream stays open until all timers have fired.
    """
    ensure_conf(spark)
    place = new_folder(spark, "rising_alert_stream_wallclock")
    readings = tables.table_stream(spark, folder, tables.READINGS, "seq", "id", "temperature")
    query = run_wall_clock_alerts(readings, f"{place}/events", f"{place}/checkpoint", interval_s)
    try:
        wait_for_timers(query, interval_s)
    finally:
        query.stop()
    return rises(spark.read.schema(EVENTS).parquet(f"{place}/events"))
