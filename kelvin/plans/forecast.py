"""Forecasts of each sensor's temperature by hour, from its own daily course."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.plans.common import complete_arrivals
from kelvin.sources import tables

DAY = 86_400
#: Readings' worth of evidence that a sensor has no daily course; matters for sensors with few readings.
FLATNESS = 2.0


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < F.lit(math.inf))


def daily_course(readings: DataFrame) -> DataFrame:
    """Per sensor the wave of one day's length that fits its readings ``(id, ts, temperature)`` best.

    Returns ``id``, ``middle`` (a typical temperature), and ``level``, ``east`` and ``north``: at the
    angle ``a`` of the day the wave is ``level + east * cos(a) + north * sin(a)``.
    It is fitted to the medians of the 24 hours, which error codes hardly move, by weighted
    least squares.  Medians far outside the others are drawn in.  A sensor
    costs 24 partial quantile sketches a task however many readings it has.
    """
    hours = readings.groupBy("id", F.pmod(F.floor(F.col("ts") / 3600), F.lit(24)).alias("hour")).agg(
        F.percentile_approx("temperature", 0.5, 1000).alias("y"), F.count(F.lit(1)).cast("double").alias("w"))
    sensor = Window.partitionBy("id")
    low, middle, high = (F.col("q")[i] for i in range(3))
    reach = 1.5 * (high - low)
    points = (hours.withColumn("q", F.percentile_approx("y", [0.25, 0.5, 0.75], 1000).over(sensor))
              .select("id", "w", middle.alias("middle"), F.least(F.greatest("y", low - reach), high + reach).alias("y"),
                      F.cos(_angle(F.col("hour"))).alias("c"), F.sin(_angle(F.col("hour"))).alias("s")))

    def total(*factors: str) -> Column:
        product = F.col("w")
        for factor in factors:
            product = product * F.col(factor)
        return F.sum(product)

    sums = points.groupBy("id").agg(
        F.first("middle").alias("middle"), total().alias("n"),
        *[(total(*pair) / total()).alias("".join(pair)) for pair in ("c", "s", "y", "cc", "ss", "cs", "cy", "sy")])
    # Means of products less products of means: what is left of each pair beside the level.
    cc, ss, cs, cy, sy = (F.col(a + b) - F.col(a) * F.col(b) for a, b in ("cc", "ss", "cs", "cy", "sy"))
    cc, ss = cc + FLATNESS / F.col("n"), ss + FLATNESS / F.col("n")
    fitted = sums.withColumn("east", (cy * ss - sy * cs) / (cc * ss - cs * cs)).withColumn(
        "north", (sy * cc - cy * cs) / (cc * ss - cs * cs))
    return fitted.select("id", "middle", "east", "north",
                         (F.col("y") - F.col("east") * F.col("c") - F.col("north") * F.col("s")).alias("level"))


def _angle(hour: Column) -> Column:
    """The angle of the middle of an hour on the circle of a day."""
    return (hour + 0.5) * (math.pi / 12)


def next_day_temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature expected per sensor and hour of the latest day, from what had arrived before it."""
    latest = tables.readings(spark, folder, "arrival_ts").agg(F.unix_seconds(F.max("arrival_ts"))).first()[0] or 0
    day = latest // DAY * DAY
    known = (complete_arrivals(spark, folder, "seq", "id", "ts", "temperature", "arrival_ts")
             .where((F.col("arrival_ts") < F.timestamp_seconds(F.lit(day))) & _finite(F.col("temperature"))))
    hours = daily_course(known).withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(23))))
    angle = _angle(F.col("h"))
    forecast = F.col("level") + F.col("east") * F.cos(angle) + F.col("north") * F.sin(angle)
    return hours.select("id", (F.lit(day) + F.col("h") * 3600).cast("bigint").alias("hour"),
                        F.when(_finite(forecast), forecast).otherwise(F.col("middle")).alias("forecast"))
