"""Jobs over the typed reading stream (``sensor_readings``).

Unless a job says otherwise, repeated deliveries count once (one row per
``seq``) and ids compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.operators import alerts, approx, lateness, profile, rolling, transforms, windows
from kelvin.operators.armed_alerts import armed_rising_alerts
from kelvin.operators.ranges import Borders, range_number
from kelvin.operators.rolling import joined_sum, sum_parts
from kelvin.operators.watermark import with_watermark_column
from kelvin.plans.common import arrivals, complete_arrivals, complete_readings, seq_width, ts_borders
from kelvin.session import ensure_conf, materialize
from kelvin.sources import tables


def _exact_avg(value: str = "temperature"):
    exact, rest = sum_parts(F.col(value))
    return joined_sum(F.sum(exact), F.sum(rest)) / F.nullif(F.count(value), F.lit(0))


def dedupe_replayed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per arrival: repeated deliveries of a ``seq`` are dropped."""
    return arrivals(spark, folder)


def hourly_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and event-time hour: counts, missing values, min/max/mean, late arrivals.

    A reading is late when it arrived more than 60 s after its event time.
    """
    d = arrivals(spark, folder).where(F.col("id").isNotNull())
    late = (F.unix_micros("arrival_ts") - F.col("ts") * F.lit(1_000_000)) > F.lit(60_000_000)
    return (d.groupBy("id", (F.floor(F.col("ts") / 3600) * 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("temperature").isNull(), 1)).alias("n_null"),
                 F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
                 _exact_avg().alias("avg_temp"),
                 F.count(F.when(late, 1)).alias("n_late")))


def approx_distinct_sensors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sensors per event-time hour (1% standard error).

    Repeated deliveries cannot change a distinct count, so no de-duplication
    shuffle is needed before the sketch.
    """
    ensure_conf(spark)
    d = tables.readings(spark, folder, "id", "ts").where(F.col("id").isNotNull())
    return approx.distinct_estimate(d, [(F.floor(F.col("ts") / 3600) * 3600).alias("hour")], "id",
                                    rsd=0.01, out="sensors")


def approx_temperature_quantiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile per sensor and UTC day, with exact counts."""
    d = complete_arrivals(spark, folder, "id", "ts", "temperature")
    return approx.quantiles(d, ["id", (F.floor(F.col("ts") / 86400) * 86400).alias("day")], "temperature",
                            {"p50": 0.5, "p95": 0.95})


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per event-time hour, readings on time, merged as corrections, or late."""
    d = complete_readings(spark, folder, "seq", "id", "ts", "temperature")
    c = lateness.classify(d, size=10, delay=3, lateness=15, width=seq_width(spark, folder), dedupe=True)
    k = F.col("kind")
    return (c.groupBy((F.floor(F.col("ts") / 3600) * 3600).alias("hour"))
            .agg(F.count(F.when(k == lateness.ON_TIME, 1)).alias("on_time"),
                 F.count(F.when(k == lateness.CORRECTION, 1)).alias("corrections"),
                 F.count(F.when(k == lateness.LATE, 1)).alias("late")))


def late_share_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, how its readings fared under the 10 s window rules (3 s delay, 15 s lateness).

    Counts of on-time readings, corrections and late readings, and the share
    that was not on time: a sensor with a lagging clock stands out with a high
    share.  Repeated deliveries count once; rows without an id or a
    temperature are left out, as in the window jobs.
    """
    d = complete_readings(spark, folder, "seq", "id", "ts", "temperature")
    c = lateness.classify(d, size=10, delay=3, lateness=15, width=seq_width(spark, folder), dedupe=True)
    k = F.col("kind")
    counts = c.groupBy("id").agg(
        F.count(F.when(k == lateness.ON_TIME, 1)).alias("on_time"),
        F.count(F.when(k == lateness.CORRECTION, 1)).alias("corrections"),
        F.count(F.when(k == lateness.LATE, 1)).alias("late"))
    total = F.col("on_time") + F.col("corrections") + F.col("late")
    return counts.withColumn("not_on_time_share", (F.col("corrections") + F.col("late")) / total)


def hourly_late_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and event-time hour, readings on time, corrected or late, and the share not on time.

    The hourly view of ``late_share_by_sensor``: a sensor whose clock drifts
    shows a share that grows hour by hour.
    """
    d = complete_readings(spark, folder, "seq", "id", "ts", "temperature")
    c = lateness.classify(d, size=10, delay=3, lateness=15, width=seq_width(spark, folder), dedupe=True)
    k = F.col("kind")
    counts = c.groupBy("id", (F.floor(F.col("ts") / 3600) * 3600).alias("hour")).agg(
        F.count(F.when(k == lateness.ON_TIME, 1)).alias("on_time"),
        F.count(F.when(k == lateness.CORRECTION, 1)).alias("corrections"),
        F.count(F.when(k == lateness.LATE, 1)).alias("late"))
    total = F.col("on_time") + F.col("corrections") + F.col("late")
    return counts.withColumn("not_on_time_share", (F.col("corrections") + F.col("late")) / total)


def silent_sensor_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Each time a sensor went silent for more than 60 s of event time."""
    ensure_conf(spark)
    d = tables.readings(spark, folder, "id", "ts").where(F.col("id").isNotNull())
    return alerts.silence_alerts(d, limit=60, width=ts_borders(spark, folder))


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    """sensor_1's readings selected with SQL text over a view with a quoted name."""
    ensure_conf(spark)
    tables.readings(spark, folder, "id", "ts", "temperature").createOrReplaceTempView("`sensor readings`")
    return spark.sql("SELECT id, ts, temperature FROM `sensor readings` WHERE id = 'sensor_1'")


def sql_over_view_dsl(spark: SparkSession, folder: str) -> DataFrame:
    """The table-DSL form of ``sql_over_view``."""
    return tables.readings(spark, folder, "id", "ts", "temperature").where(F.col("id") == F.lit("sensor_1"))


SQL_TUMBLING_WINDOW_STATS = """
SELECT id,
       COUNT(*) AS cnt,
       (coalesce(CAST(SUM(IF(abs(temperature) < 1e15, CAST(temperature AS DECIMAL(38,12)), NULL)) AS DOUBLE), 0)
        + coalesce(SUM(IF(abs(temperature) < 1e15, NULL, temperature)), 0)) / nullif(COUNT(temperature), 0) AS avg_temp,
       window.end AS window_end
FROM readings
WHERE id IS NOT NULL
GROUP BY id, window(timestamp_seconds(ts), '10 seconds')
"""


def sql_tumbling_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """SQL text: per sensor and 10-second event-time window, count, mean and window end."""
    arrivals(spark, folder, "id", "ts", "temperature").createOrReplaceTempView("readings")
    return spark.sql(SQL_TUMBLING_WINDOW_STATS)


SQL_OVER_ROWS_MOVING = """
SELECT seq, id, ts,
       COUNT(*) OVER w AS cnt,
       (coalesce(CAST(SUM(IF(abs(temperature) < 1e15, CAST(temperature AS DECIMAL(38,12)), NULL)) OVER w AS DOUBLE), 0)
        + coalesce(SUM(IF(abs(temperature) < 1e15, NULL, temperature)) OVER w, 0)) / nullif(COUNT(temperature) OVER w, 0) AS avg_temp
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

# The same query with each sensor's rows cut into event-time ranges.  A
# range borrows the two rows just before it (its halo) from the last two
# rows of the earlier ranges, so every frame is complete while no sensor's
# rows are sorted by one task.
SQL_OVER_ROWS_MOVING_SPLIT = """
WITH ranged AS (
  SELECT seq, id, ts, temperature, b FROM readings
),
tails AS (
  SELECT id, b, seq, ts, temperature,
         row_number() OVER (PARTITION BY id ORDER BY b, ts, seq) AS rk
  FROM (SELECT *, row_number() OVER (PARTITION BY id, b ORDER BY ts DESC, seq DESC) AS k FROM ranged)
  WHERE k <= 2
),
ranges AS (
  SELECT id, b, lag(last_rk) OVER (PARTITION BY id ORDER BY b) AS before_rk
  FROM (SELECT id, b, max(rk) AS last_rk FROM tails GROUP BY id, b)
),
halo AS (
  SELECT t.seq, t.id, t.ts, t.temperature, g.b, true AS borrowed
  FROM ranges g JOIN tails t
    ON t.id <=> g.id AND g.before_rk IS NOT NULL AND t.rk IN (g.before_rk - 1, g.before_rk)
),
framed AS (
  SELECT seq, id, ts, temperature, b, false AS borrowed FROM ranged
  UNION ALL SELECT * FROM halo
)
SELECT seq, id, ts, cnt, avg_temp FROM (
  SELECT seq, id, ts, borrowed,
         COUNT(*) OVER w AS cnt,
         (coalesce(CAST(SUM(IF(abs(temperature) < 1e15, CAST(temperature AS DECIMAL(38,12)), NULL)) OVER w AS DOUBLE), 0)
        + coalesce(SUM(IF(abs(temperature) < 1e15, NULL, temperature)) OVER w, 0)) / nullif(COUNT(temperature) OVER w, 0) AS avg_temp
  FROM framed
  WINDOW w AS (PARTITION BY id, b ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
) WHERE NOT borrowed
"""


def sql_over_rows_moving(spark: SparkSession, folder: str, width: int | Borders | None = None) -> DataFrame:
    """SQL text with a named window: count and mean of each reading and its two predecessors.

    The query is split over event-time ranges (see ``SQL_OVER_ROWS_MOVING_SPLIT``).  With
    ``width=0`` each sensor is one window instead; another number gives ranges of that many seconds.
    """
    readings = arrivals(spark, folder, "seq", "id", "ts", "temperature")
    if width is None:
        width = ts_borders(spark, folder)
    if width == 0:
        readings.createOrReplaceTempView("readings")
        return spark.sql(SQL_OVER_ROWS_MOVING)
    readings.withColumn("b", range_number(F.col("ts"), width)).createOrReplaceTempView("readings")
    return spark.sql(SQL_OVER_ROWS_MOVING_SPLIT)


def window_min_late_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """10 s windows, 3 s watermark delay, 15 s lateness: on-time results and corrections."""
    d = complete_readings(spark, folder, "seq", "id", "ts", "temperature")
    results, _late = lateness.window_job(d, size=10, delay=3, lateness=15, width=seq_width(spark, folder),
                                         dedupe=True)
    return results


def window_min_late_data_15s(spark: SparkSession, folder: str) -> DataFrame:
    """15 s windows, 3 s watermark delay, one minute of lateness."""
    d = complete_readings(spark, folder, "seq", "id", "ts", "temperature")
    results, _late = lateness.window_job(d, size=15, delay=3, lateness=60, width=seq_width(spark, folder),
                                         dedupe=True)
    return results


def window_late_output(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late even for the allowed lateness, unchanged."""
    d = complete_readings(spark, folder, "seq", "id", "ts", "temperature")
    c = lateness.classify(d, size=10, delay=3, lateness=15, width=seq_width(spark, folder), dedupe=True)
    return lateness.late_rows(c).select("seq", "id", "ts", "temperature")


def window_allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """A corrected window result for each reading merged within the allowed lateness."""
    d = complete_readings(spark, folder, "seq", "id", "ts", "temperature")
    width = seq_width(spark, folder)
    c = lateness.classify(d, size=10, delay=3, lateness=15, width=width, dedupe=True)
    if width:
        c = materialize(c)
    return lateness.corrections(c, width=width)


def watermark_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark in force at each arrival: largest earlier event time minus 3 s."""
    ensure_conf(spark)
    d = tables.readings(spark, folder, "seq", "ts")
    return with_watermark_column(d, delay=3, width=seq_width(spark, folder), dedupe=True).select("seq", "ts", "wm")


def watermark_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark for input assumed in event-time order (no delay), flagging rows behind it."""
    ensure_conf(spark)
    d = tables.readings(spark, folder, "seq", "ts")
    marked = with_watermark_column(d, delay=0, width=seq_width(spark, folder), dedupe=True)
    return marked.select("seq", "ts", "wm", F.coalesce(F.col("ts") < F.col("wm"), F.lit(False)).alias("behind"))


def rowtime_column(spark: SparkSession, folder: str) -> DataFrame:
    """Event time (epoch seconds) exposed as a timestamp column."""
    ensure_conf(spark)
    d = tables.readings(spark, folder, "seq", "id", "temperature", "ts")
    return d.withColumn("rowtime", F.timestamp_seconds("ts"))


def proctime_column(spark: SparkSession, folder: str, clock: str | None = "arrival_ts") -> DataFrame:
    """The processing time of each reading, from a recorded clock column (default: now)."""
    ensure_conf(spark)
    d = tables.readings(spark, folder, "seq", "id", "temperature", "arrival_ts")
    pt = F.col(clock) if clock else F.current_timestamp()
    return d.select("seq", "id", "temperature", pt.alias("pt"))


def window_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s event-time window: count, minimum, last-arrived time."""
    return windows.tumbling(complete_arrivals(spark, folder, "seq", "id", "ts", "temperature"), size=10)


def window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, 10 s windows every 5 s: count, minimum, last-arrived time."""
    return windows.sliding(complete_arrivals(spark, folder, "seq", "id", "ts", "temperature"), size=10, slide=5)


def window_session(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, event-time sessions closed by a gap of more than 10 s."""
    d = complete_arrivals(spark, folder, "seq", "id", "ts", "temperature")
    return windows.sessions(d, gap=10, width=ts_borders(spark, folder))


def window_proc_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, minimum over 10 s processing-time windows every 5 s (clock: arrival_ts)."""
    d = complete_arrivals(spark, folder, "seq", "id", "temperature", "arrival_ts")
    return windows.processing_time(d, size="10 seconds", slide="5 seconds")


def window_proc_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, minimum over 10 s processing-time windows (clock: arrival_ts)."""
    d = complete_arrivals(spark, folder, "seq", "id", "temperature", "arrival_ts")
    return windows.processing_time(d, size="10 seconds")


def window_all(spark: SparkSession, folder: str) -> DataFrame:
    """Across all sensors: count and minimum per 10 s window."""
    d = arrivals(spark, folder, "seq", "ts", "temperature").where(F.col("temperature").isNotNull())
    return windows.all_keys(d, size=10)


def window_count_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the minimum of each full pair of consecutive readings."""
    d = complete_readings(spark, folder, "seq", "id", "temperature")
    return windows.count_tumbling(d, size=2, width=seq_width(spark, folder), dedupe=True)


def window_count_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, every 2 readings, the minimum over the last 4 readings or fewer."""
    d = complete_readings(spark, folder, "seq", "id", "temperature")
    return windows.count_sliding(d, size=4, slide=2, width=seq_width(spark, folder), dedupe=True)


def _rolling(op, spark, folder):
    d = complete_readings(spark, folder, "seq", "id", "ts", "temperature")
    return op(d, width=seq_width(spark, folder), dedupe=True)


def rolling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of temperatures per sensor; ts from the sensor's first reading."""
    return _rolling(rolling.rolling_sum, spark, folder)


def rolling_min(spark: SparkSession, folder: str) -> DataFrame:
    """Running minimum per sensor; ts from the sensor's first reading."""
    return _rolling(rolling.rolling_min, spark, folder)


def rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum per sensor; ts from the sensor's first reading."""
    return _rolling(rolling.rolling_max, spark, folder)


def rolling_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """The reading holding the lowest temperature so far, per sensor."""
    return _rolling(rolling.rolling_min_by, spark, folder)


def rolling_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """The reading holding the highest temperature so far, per sensor."""
    return _rolling(rolling.rolling_max_by, spark, folder)


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Fold per sensor: lowest temperature so far with the current reading's ts."""
    return _rolling(rolling.rolling_reduce, spark, folder)


def count_retract_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per sensor (null id is a group) as withdraw/add changes."""
    ensure_conf(spark)
    d = tables.readings(spark, folder, "seq", "id")
    return rolling.retract_changelog(d, width=seq_width(spark, folder), dedupe=True).select(
        "seq", "id", "is_add", "cnt")


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final number of readings per sensor (null id is a group)."""
    return arrivals(spark, folder, "seq", "id").groupBy("id").agg(F.count(F.lit(1)).alias("count"))


def jump_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts when consecutive readings of a sensor differ by more than 10 degrees."""
    d = complete_readings(spark, folder, "seq", "id", "temperature")
    return alerts.jump_alerts(d, threshold=10.0, width=seq_width(spark, folder), dedupe=True)


def rising_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rises not followed by a drop within 10 s of processing time (baseline: previous reading).

    Inputs large enough to need arrival ranges run the segmented form, which
    splits every sensor at its drops so that no sensor is a single task.
    """
    columns = ("seq", "id", "temperature", "arrival_ts")
    width = seq_width(spark, folder)
    if width:
        return alerts.rising_alerts_segmented(complete_readings(spark, folder, *columns), interval_s=10, width=width,
                                              dedupe=True)
    return alerts.rising_alerts(complete_arrivals(spark, folder, *columns), interval_s=10, baseline="previous")


def rising_alert_armed_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """As ``rising_alert_job`` with the baseline moving only on arming or a drop."""
    d = complete_readings(spark, folder, "seq", "id", "temperature", "arrival_ts")
    return armed_rising_alerts(d, interval_s=10, width=seq_width(spark, folder), dedupe=True)


def high_low_side_output_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings routed to ``high`` (>= 30) or ``low``; null temperatures go nowhere."""
    d = arrivals(spark, folder, "seq", "id", "ts", "temperature")
    return transforms.route_high_low(d, threshold=30.0, inclusive=True)


def keyed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: last temperature, last three temperatures, minimum and count."""
    d = complete_readings(spark, folder, "seq", "id", "temperature")
    return profile.keyed_profile(d, last_n=3, width=seq_width(spark, folder), dedupe=True)


def event_time_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Follow-ups due 60 s after each reading, one per sensor and due time.

    For a bounded input the final watermark passes every due time, so every
    distinct follow-up fires.
    """
    d = tables.readings(spark, folder, "id", "ts").where(F.col("id").isNotNull())
    return d.select("id", (F.col("ts") + F.lit(60)).alias("due")).distinct()


def map_project(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading mapped to ``id + ' temperature'``."""
    return transforms.label(arrivals(spark, folder, "seq", "id")).select("seq", "label")


def filter_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose id starts with 'sensor_1' (so sensor_10 and longer ids too)."""
    ensure_conf(spark)
    return transforms.with_prefix(tables.readings(spark, folder, *("seq", "id", "ts", "temperature", "arrival_ts")),
                                  "sensor_1")


def bind_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Readings renamed by position and reordered by name: sensor, temp, event_s, seq."""
    ensure_conf(spark)
    d = tables.readings(spark, folder, "seq", "id", "ts", "temperature")
    return transforms.bind_columns(d, ["seq", "sensor", "event_s", "temp"], ["sensor", "temp", "event_s", "seq"])


def split_select(spark: SparkSession, folder: str) -> DataFrame:
    """Readings tagged high (> 30) or low, selecting both tags."""
    d = arrivals(spark, folder, "seq", "id", "temperature")
    tagged = transforms.tag_high_low(d, threshold=30.0, inclusive=False)
    return transforms.select_tags(tagged, "high", "low").select("seq", "id", "temperature", "tags")


def connect_co_map(spark: SparkSession, folder: str) -> DataFrame:
    """High readings as warnings and low readings as healthy, connected into one output."""
    d = arrivals(spark, folder, "seq", "id", "temperature").where(F.col("temperature").isNotNull())
    high = d.where(transforms.is_high(threshold=30.0))
    low = d.where(~transforms.is_high(threshold=30.0))
    return transforms.connect_map(
        high, low,
        lambda w: w.select("seq", "id", "temperature", F.lit("warning").alias("status")),
        lambda h: h.select("seq", "id", F.lit(None).cast("double").alias("temperature"),
                           F.lit("healthy").alias("status")),
    )


def connect_co_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings and low readings connected; each side maps a record to any number of outputs.

    A warning gives one ``warning`` row, plus an ``extreme`` row when its
    temperature is at or above 100; a low reading gives one ``healthy`` row,
    plus a ``freezing`` row when it is below 0.
    """
    d = arrivals(spark, folder, "seq", "id", "temperature").where(F.col("temperature").isNotNull())
    high = d.where(transforms.is_high(threshold=30.0)).select("seq", "id", "temperature")
    low = d.where(~transforms.is_high(threshold=30.0)).select("seq", "id", "temperature")

    def out(status, temp):
        return F.struct(F.col("seq"), F.col("id"), temp.alias("temperature"), F.lit(status).alias("status"))

    return transforms.connect_flat_map(
        high, low,
        lambda w: F.when(F.col("temperature") >= 100, F.array(out("warning", F.col("temperature")),
                                                               out("extreme", F.col("temperature"))))
        .otherwise(F.array(out("warning", F.col("temperature")))),
        lambda h: F.when(F.col("temperature") < 0, F.array(out("healthy", F.lit(None).cast("double")),
                                                            out("freezing", F.col("temperature"))))
        .otherwise(F.array(out("healthy", F.lit(None).cast("double")))),
    )


def key_by(spark: SparkSession, folder: str) -> DataFrame:
    """Readings co-located by sensor id (hash partitioned, ordered by arrival within a task).

    Rows are unchanged; only their placement differs, so keyed operators that
    follow need no further shuffle on ``id``.
    """
    ensure_conf(spark)
    d = tables.readings(spark, folder, "seq", "id", "ts", "temperature", "arrival_ts")
    return d.repartition("id").sortWithinPartitions("id", "seq")


def append_stream(spark: SparkSession, folder: str) -> DataFrame:
    """An insert-only result (high readings projected) as an append-only typed stream.

    The batch form returns the rows the stream appends; the streaming forms
    are ``kelvin.streaming.jobs.append_stream`` and ``run_append_stream``.
    """
    d = tables.readings(spark, folder, "seq", "id", "ts", "temperature")
    return d.where(F.col("temperature") > 30).select("seq", "id", "ts", "temperature")


# Check SQL (DuckDB, over the raw tables registered under their names).
# Each constant restates one job's rules in plain SQL; tests compare.

_ARR = "SELECT DISTINCT seq, id, ts, temperature, arrival_ts FROM sensor_readings"
_COMPLETE = f"SELECT * FROM ({_ARR}) WHERE id IS NOT NULL AND temperature IS NOT NULL"
_EXACT_AVG = "avg(temperature)"


def _bucket(col: str, size: int) -> str:
    return f"CAST(floor({col} / {float(size)}) * {size} AS BIGINT)"


DEDUPED_READINGS_SQL = _ARR

HOURLY_SENSOR_SUMMARY_SQL = f"""
SELECT id, {_bucket('ts', 3600)} AS hour, count(*) AS n,
       count(*) FILTER (WHERE temperature IS NULL) AS n_null,
       min(temperature) AS min_temp, max(temperature) AS max_temp, {_EXACT_AVG} AS avg_temp,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - ts * 1000000 > 60000000) AS n_late
FROM ({_ARR}) WHERE id IS NOT NULL GROUP BY 1, 2
"""


def _classified(size: int, delay: int, lateness: int) -> str:
    return f"""
SELECT *, CASE WHEN wm IS NULL OR wm < e THEN 'on_time' WHEN wm < e + {lateness} THEN 'correction'
               ELSE 'late' END AS kind
FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - {delay} AS wm_after,
             {_bucket('ts', size)} + {size} AS e
      FROM ({_COMPLETE}))"""


LATE_ARRIVAL_AUDIT_SQL = f"""
SELECT {_bucket('ts', 3600)} AS hour,
       count(*) FILTER (WHERE kind = 'on_time') AS on_time,
       count(*) FILTER (WHERE kind = 'correction') AS corrections,
       count(*) FILTER (WHERE kind = 'late') AS late
FROM ({_classified(10, 3, 15)}) GROUP BY 1
"""

LATE_SHARE_BY_SENSOR_SQL = f"""
SELECT id, on_time, corrections, late, (corrections + late) / (on_time + corrections + late) AS not_on_time_share
FROM (SELECT id, count(*) FILTER (WHERE kind = 'on_time') AS on_time,
             count(*) FILTER (WHERE kind = 'correction') AS corrections,
             count(*) FILTER (WHERE kind = 'late') AS late
      FROM ({_classified(10, 3, 15)}) GROUP BY id)
"""

HOURLY_LATE_SHARE_SQL = f"""
SELECT id, hour, on_time, corrections, late, (corrections + late) / (on_time + corrections + late) AS not_on_time_share
FROM (SELECT id, {_bucket('ts', 3600)} AS hour, count(*) FILTER (WHERE kind = 'on_time') AS on_time,
             count(*) FILTER (WHERE kind = 'correction') AS corrections,
             count(*) FILTER (WHERE kind = 'late') AS late
      FROM ({_classified(10, 3, 15)}) GROUP BY 1, 2)
"""

SILENT_SENSOR_SQL = """
SELECT id, ts AS silent_from, nxt AS resumed_at
FROM (SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS nxt
      FROM (SELECT DISTINCT id, ts FROM sensor_readings WHERE id IS NOT NULL))
WHERE nxt IS NULL OR nxt - ts > 60
"""

SENSOR_1_READINGS_SQL = "SELECT id, ts, temperature FROM sensor_readings WHERE id = 'sensor_1'"

TUMBLING_WINDOW_STATS_SQL = f"""
SELECT id, count(*) AS cnt, {_EXACT_AVG} AS avg_temp, to_timestamp({_bucket('ts', 10)} + 10) AS window_end
FROM ({_ARR}) WHERE id IS NOT NULL GROUP BY id, {_bucket('ts', 10)}
"""

ROWS_MOVING_SQL = f"""
SELECT seq, id, ts, count(*) OVER w AS cnt,
       CAST(sum(CAST(temperature AS DECIMAL(38,12))) OVER w AS DOUBLE) / count(temperature) OVER w AS avg_temp
FROM ({_ARR})
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def _window_job(size: int, delay: int, lateness: int) -> str:
    return f"""
WITH c AS ({_classified(size, delay, lateness)}),
reach AS (SELECT wm_after, min(seq) AS first_seq FROM c GROUP BY wm_after),
ontime AS (SELECT id, e AS window_end, count(*) AS n, min(temperature) AS min_temp, arg_max(ts, seq) AS last_ts
           FROM c WHERE kind = 'on_time' GROUP BY 1, 2),
acc AS (SELECT *, count(*) OVER w AS n_run, min(temperature) OVER w AS min_run
        FROM c WHERE kind <> 'late'
        WINDOW w AS (PARTITION BY id, e ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT o.id, o.window_end, r.first_seq AS at_seq, 'on_time' AS kind, o.n, o.min_temp, o.last_ts
FROM ontime o ASOF LEFT JOIN reach r ON o.window_end <= r.wm_after
UNION ALL
SELECT id, e, seq, 'correction', n_run, min_run, ts FROM acc WHERE kind = 'correction'
"""


WINDOW_MIN_LATE_DATA_SQL = _window_job(10, 3, 15)
WINDOW_MIN_LATE_DATA_15S_SQL = _window_job(15, 3, 60)

LATE_OUTPUT_SQL = f"SELECT seq, id, ts, temperature FROM ({_classified(10, 3, 15)}) WHERE kind = 'late'"

ALLOWED_LATENESS_SQL = f"""
SELECT seq AS at_seq, id, e AS window_end, n_run AS n, min_run AS min_temp, ts AS last_ts
FROM (SELECT *, count(*) OVER w AS n_run, min(temperature) OVER w AS min_run
      FROM ({_classified(10, 3, 15)}) WHERE kind <> 'late'
      WINDOW w AS (PARTITION BY id, e ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE kind = 'correction'
"""

WATERMARK_BOUNDED_SQL = f"""
SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
FROM ({_ARR})
"""

WATERMARK_ASCENDING_SQL = f"""
SELECT seq, ts, wm, coalesce(ts < wm, false) AS behind
FROM (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM ({_ARR}))
"""

ROWTIME_SQL = "SELECT seq, id, temperature, ts, to_timestamp(ts) AS rowtime FROM sensor_readings"

PROCTIME_SQL = "SELECT seq, id, temperature, arrival_ts AS pt FROM sensor_readings"

WINDOW_TUMBLING_SQL = f"""
SELECT id, {_bucket('ts', 10)} + 10 AS window_end, count(*) AS n, min(temperature) AS min_temp,
       arg_max(ts, seq) AS last_ts
FROM ({_COMPLETE}) GROUP BY 1, 2
"""

WINDOW_SLIDING_SQL = f"""
SELECT id, window_end, count(*) AS n, min(temperature) AS min_temp, arg_max(ts, seq) AS last_ts
FROM (SELECT *, unnest([{_bucket('ts', 5)} + 5, {_bucket('ts', 5)} + 10]) AS window_end FROM ({_COMPLETE}))
GROUP BY 1, 2
"""

WINDOW_SESSION_SQL = f"""
SELECT id, min(ts) AS session_start, max(ts) + 10 AS session_end, count(*) AS n, min(temperature) AS min_temp
FROM (SELECT *, sum(nw) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 10 THEN 0 ELSE 1 END AS nw
            FROM ({_COMPLETE})))
GROUP BY id, sid
"""


def _proc_windows(slide_s: int, size_s: int) -> str:
    starts = ", ".join(
        f"(CAST(floor(epoch_us(arrival_ts) / {slide_s}e6) AS BIGINT) - {k}) * {slide_s * 1_000_000}"
        for k in range(size_s // slide_s))
    return f"""
SELECT id, to_timestamp(start_us / 1e6) AS window_start,
       to_timestamp((start_us + {size_s * 1_000_000}) / 1e6) AS window_end,
       count(*) AS n, min(temperature) AS min_temp
FROM (SELECT *, unnest([{starts}]) AS start_us FROM ({_COMPLETE}))
GROUP BY id, start_us
"""


WINDOW_PROC_SLIDING_SQL = _proc_windows(5, 10)
WINDOW_PROC_TUMBLING_SQL = _proc_windows(10, 10)

WINDOW_ALL_SQL = f"""
SELECT {_bucket('ts', 10)} + 10 AS window_end, count(*) AS n, min(temperature) AS min_temp
FROM ({_ARR}) WHERE temperature IS NOT NULL GROUP BY 1
"""

WINDOW_COUNT_TUMBLING_SQL = f"""
SELECT id, g AS group_no, min(seq) AS first_seq, max(seq) AS last_seq, min(temperature) AS min_temp
FROM (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 2 AS g FROM ({_COMPLETE}))
GROUP BY id, g HAVING count(*) = 2
"""

WINDOW_COUNT_SLIDING_SQL = f"""
SELECT id, seq AS last_seq, n, min_temp
FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER w4 AS n, min(temperature) OVER w4 AS min_temp
      FROM ({_COMPLETE})
      WINDOW w AS (PARTITION BY id ORDER BY seq),
             w4 AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
WHERE rn % 2 = 0
"""

_RUN = "(PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

ROLLING_SUM_SQL = f"""
SELECT seq, id, first_value(ts) OVER w AS first_ts,
       CAST(sum(CAST(temperature AS DECIMAL(38,12))) OVER w AS DOUBLE) AS sum_temp
FROM ({_COMPLETE}) WINDOW w AS {_RUN}
"""
ROLLING_MIN_SQL = f"""
SELECT seq, id, first_value(ts) OVER w AS first_ts, min(temperature) OVER w AS min_temp
FROM ({_COMPLETE}) WINDOW w AS {_RUN}
"""
ROLLING_MAX_SQL = f"""
SELECT seq, id, first_value(ts) OVER w AS first_ts, max(temperature) OVER w AS max_temp
FROM ({_COMPLETE}) WINDOW w AS {_RUN}
"""
ROLLING_MIN_BY_SQL = f"""
SELECT seq, id, m.s AS min_seq, m.t AS min_ts, m.v AS min_temp
FROM (SELECT seq, id, min({{'v': temperature, 's': seq, 't': ts}}) OVER w AS m FROM ({_COMPLETE}) WINDOW w AS {_RUN})
"""
ROLLING_MAX_BY_SQL = f"""
SELECT seq, id, m.s AS max_seq, m.t AS max_ts, m.v AS max_temp
FROM (SELECT seq, id, max({{'v': temperature, 'ns': -seq, 's': seq, 't': ts}}) OVER w AS m
      FROM ({_COMPLETE}) WINDOW w AS {_RUN})
"""
ROLLING_REDUCE_SQL = f"SELECT seq, id, ts, min(temperature) OVER w AS min_temp FROM ({_COMPLETE}) WINDOW w AS {_RUN}"

RETRACT_CHANGELOG_SQL = f"""
WITH c AS (SELECT seq, id, count(*) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS c FROM ({_ARR}))
SELECT seq, id, true AS is_add, c AS cnt FROM c
UNION ALL SELECT seq, id, false, c - 1 FROM c WHERE c > 1
"""

GROUP_COUNT_SQL = "SELECT id, count(DISTINCT seq) AS count FROM sensor_readings GROUP BY id"

JUMP_ALERT_SQL = f"""
SELECT id, seq, previous, temperature AS current
FROM (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous FROM ({_COMPLETE}))
WHERE abs(temperature - previous) > 10
"""

HIGH_LOW_SQL = f"""
SELECT seq, id, ts, temperature, CASE WHEN temperature >= 30 THEN 'high' ELSE 'low' END AS route
FROM ({_ARR}) WHERE temperature IS NOT NULL
"""

KEYED_PROFILE_SQL = f"""
SELECT id, arg_max(temperature, seq) AS last_temp,
       list_reverse(list(temperature ORDER BY seq DESC)[1:3]) AS last_three,
       min(temperature) AS min_temp, count(*) AS n
FROM ({_COMPLETE}) GROUP BY id
"""

FOLLOWUP_SQL = "SELECT DISTINCT id, ts + 60 AS due FROM sensor_readings WHERE id IS NOT NULL"

LABEL_SQL = f"SELECT seq, id || ' temperature' AS label FROM ({_ARR})"

PREFIX_SQL = "SELECT seq, id, ts, temperature, arrival_ts FROM sensor_readings WHERE starts_with(id, 'sensor_1')"

BIND_SCHEMA_SQL = "SELECT id AS sensor, temperature AS temp, ts AS event_s, seq FROM sensor_readings"

SPLIT_SELECT_SQL = f"""
SELECT seq, id, temperature, [CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END] AS tags
FROM ({_ARR}) WHERE temperature IS NOT NULL
"""

CONNECT_CO_MAP_SQL = f"""
SELECT seq, id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'warning' ELSE 'healthy' END AS status
FROM ({_ARR}) WHERE temperature IS NOT NULL
"""

APPEND_STREAM_SQL = "SELECT seq, id, ts, temperature FROM sensor_readings WHERE temperature > 30"
