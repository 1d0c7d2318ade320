"""Event-time windows with a bounded watermark, allowed lateness and a late output.

Each row meets the watermark in force when it arrives (see
``kelvin.operators.watermark``).  With ``e`` its window end and ``L`` the
allowed lateness, a row is

* ``on_time`` when the watermark is null or below ``e``: it is part of the
  window's single on-time result, fired when the watermark reaches ``e``;
* ``correction`` when ``e <= wm < e + L``: it is merged and a corrected
  result is emitted at once;
* ``late`` otherwise: it goes unchanged to the late output.

All of this is batch DataFrame work on the per-row watermark column; a
streaming job applies the same rules batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.operators.scan import Agg, keyed_scan
from kelvin.operators.watermark import with_watermark_column
from kelvin.session import materialize
from kelvin.operators.windows import window_end

ON_TIME = "on_time"
CORRECTION = "correction"
LATE = "late"


def classify(df: DataFrame, size: int = 10, delay: int = 3, lateness: int = 15, order: str = "seq",
             time: str = "ts", width: int | None = None, dedupe: bool = False) -> DataFrame:
    """Add ``wm`` (watermark before the row), ``wm_after`` (after it), ``window_end`` and ``kind``.

    ``dedupe=True`` removes repeated rows inside the watermark's partitioning.
    """
    marked = with_watermark_column(df, order=order, time=time, delay=delay, out="wm",
                                   width=width, inclusive_out="wm_after", dedupe=dedupe)
    e = window_end(time, size)
    wm = F.col("wm")
    kind = (F.when(wm.isNull() | (wm < e), F.lit(ON_TIME))
            .when(wm < e + F.lit(lateness), F.lit(CORRECTION))
            .otherwise(F.lit(LATE)))
    return marked.withColumn("window_end", e).withColumn("kind", kind)


def late_rows(classified: DataFrame) -> DataFrame:
    """Rows past the allowed lateness, unchanged."""
    return classified.where(F.col("kind") == F.lit(LATE))


def corrections(classified: DataFrame, key: str = "id", order: str = "seq", time: str = "ts",
                value: str = "temperature", width: int = 0) -> DataFrame:
    """One corrected result per correction row, over the window's accepted rows so far.

    Accepted rows are on-time rows and corrections; ``n`` and ``min_temp`` run
    over those with a smaller or equal arrival position, and ``last_ts`` is
    the time of the correction row itself (it is the latest arrival).
    """
    accepted = classified.where(F.col("kind") != F.lit(LATE))
    running = keyed_scan(
        accepted, [key, "window_end"], [order],
        {"n": Agg("count", F.lit(1)), "min_temp": Agg("min", F.col(value))}, width,
    )
    return (running.where(F.col("kind") == F.lit(CORRECTION))
            .select(F.col(order).alias("at_seq"), key, "window_end", "n", "min_temp",
                    F.col(time).alias("last_ts")))


def firing_positions(classified: DataFrame, windows: DataFrame, size: int, order: str = "seq") -> DataFrame:
    """For each window end in ``windows``, the first arrival whose watermark reaches it.

    The watermark after each row never falls, so the first row reaching ``e``
    is the smallest ``order`` among rows whose watermark, rounded down to a
    window boundary, is at least ``e``.  Rows are reduced to one per boundary
    (a table that grows with the time span, not with the row count), and a
    suffix minimum over the boundaries answers every window at once.
    Windows the watermark never reaches get a null position.
    """
    reached = (classified
               .groupBy((F.floor(F.col("wm_after") / F.lit(size)) * F.lit(size)).alias("_g"))
               .agg(F.min(order).alias("_first"))
               .select("_g", "_first", F.lit(False).alias("_ask")))
    asks = windows.select(F.col("window_end").alias("_g")).distinct().select(
        "_g", F.lit(None).cast("bigint").alias("_first"), F.lit(True).alias("_ask"))
    w = Window.orderBy(F.desc("_g")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (reached.unionByName(asks)
            .select("_g", "_ask", F.min("_first").over(w).alias("at_seq"))
            .where(F.col("_ask"))
            .select(F.col("_g").alias("window_end"), "at_seq"))


def on_time_results(classified: DataFrame, size: int, key: str = "id", order: str = "seq",
                    time: str = "ts", value: str = "temperature") -> DataFrame:
    """One result per window with on-time rows, at the arrival that closes it."""
    on_time = classified.where(F.col("kind") == F.lit(ON_TIME))
    results = on_time.groupBy(key, "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("min_temp"),
        F.max_by(F.col(time), F.col(order)).alias("last_ts"))
    fired = firing_positions(classified, results, size, order)
    return results.join(fired, "window_end", "left")


def window_job(df: DataFrame, size: int = 10, delay: int = 3, lateness: int = 15, key: str = "id",
               order: str = "seq", time: str = "ts", value: str = "temperature",
               width: int | None = None, dedupe: bool = False) -> tuple[DataFrame, DataFrame]:
    """The late-data window job: (results, late output).

    The classified rows feed three branches, so they are materialised once
    (see ``kelvin.session.materialize``).  Results hold one ``on_time`` row per window (``at_seq`` null when the
    watermark never closes it, i.e. it is flushed at the end) and one
    ``correction`` row per merged late reading.
    """
    classified = materialize(classify(df, size, delay, lateness, order, time, width, dedupe))
    fixed = corrections(classified, key, order, time, value, width or 0)
    on_time = on_time_results(classified, size, key, order, time, value)
    cols = [key, "window_end", "at_seq", "kind", "n", "min_temp", "last_ts"]
    results = (on_time.withColumn("kind", F.lit(ON_TIME)).select(*cols)
               .unionByName(fixed.withColumn("kind", F.lit(CORRECTION)).select(*cols)))
    late = late_rows(classified).select(*df.columns)
    return results, late
