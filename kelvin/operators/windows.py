"""Time, session and count windows over keyed readings.

Event-time windows are computed on epoch seconds with integer arithmetic:
``[floor(ts / size) * size + offset, ... + size)``, half-open and aligned to
the epoch.  Every aggregate here (count, min, arg-max by arrival) combines
map-side before the shuffle, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvin.operators.ranges import Borders, borders, range_number
from kelvin.operators.scan import Agg, keyed_scan


def window_end(ts: Column | str, size: int, offset: int = 0) -> Column:
    """Exclusive end (epoch seconds) of the tumbling window holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor((t - F.lit(offset)) / F.lit(size)) * F.lit(size) + F.lit(offset + size)


def _min_last(value: str, time: str, order: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("min_temp"),
        F.max_by(F.col(time), F.col(order)).alias("last_ts"),
    ]


def tumbling(df: DataFrame, key: str = "id", time: str = "ts", value: str = "temperature",
             order: str = "seq", size: int = 10, offset: int = 0) -> DataFrame:
    """Per key and window: count, minimum and the time of the last arrival.

    ``last_ts`` is the time of the row with the largest ``order`` (the last to
    arrive), not the largest time.
    """
    return (df.groupBy(key, window_end(time, size, offset).alias("window_end"))
            .agg(*_min_last(value, time, order)))


def sliding(df: DataFrame, key: str = "id", time: str = "ts", value: str = "temperature",
            order: str = "seq", size: int = 10, slide: int = 5) -> DataFrame:
    """Overlapping windows ``[slide*k, slide*k + size)``: each row joins every window holding it."""
    t = F.col(time)
    first_k = F.floor((t - F.lit(size)) / F.lit(slide)) + F.lit(1)
    last_k = F.floor(t / F.lit(slide))
    ends = F.transform(F.sequence(first_k, last_k), lambda k: k * F.lit(slide) + F.lit(size))
    return (df.select(key, time, value, order, F.explode(ends).alias("window_end"))
            .groupBy(key, "window_end").agg(*_min_last(value, time, order)))


def all_keys(df: DataFrame, time: str = "ts", value: str = "temperature", size: int = 10) -> DataFrame:
    """Window aggregate across all keys: count and minimum per window."""
    return (df.groupBy(window_end(time, size).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("min_temp")))


def processing_time(df: DataFrame, key: str = "id", clock: str = "arrival_ts",
                    value: str = "temperature", size: str = "10 seconds",
                    slide: str | None = None) -> DataFrame:
    """Windows over a processing clock column (tumbling, or sliding with ``slide``)."""
    win = F.window(clock, size, slide) if slide else F.window(clock, size)
    return (df.groupBy(key, win.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("min_temp"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n", "min_temp"))


def sessions(df: DataFrame, key: str = "id", time: str = "ts", value: str = "temperature",
             gap: int = 10, width: int | Borders | None = None) -> DataFrame:
    """Per-key sessions: a new session starts when time jumps by more than ``gap``.

    Rows are cut into ranges of ``time`` so that a busy key is split across
    tasks.  Sessions are found inside each range; a range's first session is
    glued to the previous range's last one when the gap between them is at
    most ``gap``, and a chain of glued ranges is resolved with a fill-forward
    over the small per-range table.  Output: key, session_start,
    session_end (last time + gap), n, min_temp.
    """
    if width is None:
        width = borders(df, time)
    d = df.select(key, time, value)
    if width:
        d = d.withColumn("_b", range_number(F.col(time), width))
    else:
        d = d.withColumn("_b", F.lit(0))
    w_local = Window.partitionBy(key, "_b").orderBy(time)
    prev = F.lag(time).over(w_local)
    d = d.withColumn("_new", prev.isNull() | ((F.col(time) - prev) > F.lit(gap)))
    d = d.withColumn(
        "_local_start",
        F.max(F.when(F.col("_new"), F.col(time))).over(w_local.rowsBetween(Window.unboundedPreceding, 0)),
    ).withColumn("_first_local", F.col("_local_start") == F.min(time).over(Window.partitionBy(key, "_b")))

    if not width:
        d = d.withColumn("session_start", F.col("_local_start"))
    else:
        ranges = d.groupBy(key, "_b").agg(
            F.min(time).alias("_first"), F.max(time).alias("_last"),
            F.sum(F.col("_new").cast("int")).alias("_n_local"),
            F.max(F.when(F.col("_new"), F.col(time))).alias("_last_start"),
        )
        w_r = Window.partitionBy(key).orderBy("_b")
        glued = F.lag("_last").over(w_r).isNotNull() & ((F.col("_first") - F.lag("_last").over(w_r)) <= F.lit(gap))
        ranges = ranges.withColumn("_glued", glued).withColumn(
            "_anchor", F.when((F.col("_n_local") > 1) | ~F.col("_glued"), F.col("_last_start")))
        ranges = ranges.withColumn(
            "_open_start", F.last("_anchor", ignorenulls=True).over(w_r.rowsBetween(Window.unboundedPreceding, 0)))
        ranges = ranges.select(
            key, "_b",
            F.when(F.col("_glued"), F.lag("_open_start").over(w_r)).otherwise(F.col("_first")).alias("_first_start"),
        )
        d = d.join(ranges, [key, "_b"], "left").withColumn(
            "session_start", F.when(F.col("_first_local"), F.col("_first_start")).otherwise(F.col("_local_start")))
    return (d.groupBy(key, "session_start")
            .agg((F.max(time) + F.lit(gap)).alias("session_end"), F.count(F.lit(1)).alias("n"),
                 F.min(value).alias("min_temp")))


def count_tumbling(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                   size: int = 2, width: int = 0, dedupe: bool = False) -> DataFrame:
    """Each full group of ``size`` consecutive rows per key; a partial last group gives nothing."""
    numbered = keyed_scan(df, [key], [order], {"_rn": Agg("count", F.lit(1))}, width, dedupe)
    return (numbered.groupBy(key, F.floor((F.col("_rn") - 1) / F.lit(size)).alias("group_no"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("first_seq"), F.max(order).alias("last_seq"),
                 F.min(value).alias("min_temp"))
            .where(F.col("_n") == F.lit(size)).drop("_n"))


def count_sliding(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                  size: int = 4, slide: int = 2, width: int = 0, dedupe: bool = False) -> DataFrame:
    """Every ``slide`` rows per key, aggregate the last ``size`` rows (fewer at the start).

    A row numbered r belongs to the windows ending at the multiples of
    ``slide`` in ``[r, r + size - 1]``; a window is emitted only once the row
    that ends it exists.
    """
    numbered = keyed_scan(df, [key], [order], {"_rn": Agg("count", F.lit(1))}, width, dedupe)
    rn = F.col("_rn")
    first_end = F.ceil(rn / F.lit(slide)) * F.lit(slide)
    ends = F.sequence(first_end, rn + F.lit(size - 1), F.lit(slide).cast("bigint"))
    exploded = numbered.select(key, order, value, "_rn", F.explode(ends).alias("_end"))
    return (exploded.groupBy(key, "_end")
            .agg(F.max(F.when(F.col("_rn") == F.col("_end"), F.col(order))).alias("last_seq"),
                 F.count(F.lit(1)).alias("n"), F.min(value).alias("min_temp"))
            .where(F.col("last_seq").isNotNull())
            .select(key, "last_seq", "n", "min_temp"))
