"""Per-key running aggregates in arrival order: one output row per input row.

These are the keyed ``sum / min / max / minBy / maxBy / reduce`` operators of
a record-at-a-time stream, computed for a table as prefix scans (see
``kelvin.operators.scan``).  Sums run in exact decimal arithmetic, so the
result does not depend on how rows were split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.operators.scan import Agg, keyed_scan

EXACT = "decimal(38,12)"
#: Values from here on (and NaN) don't fit: they are added as doubles.
LARGE = 1e15


def sum_parts(value: Column) -> tuple[Column, Column]:
    """A double as (exact, rest), one of which is null: a decimal with twelve places, or the double itself."""
    fits = F.abs(value) < LARGE
    return F.when(fits, value.cast(EXACT)), F.when(~fits, value)


def joined_sum(exact: Column, rest: Column) -> Column:
    """The double sum of what ``sum_parts`` took apart; null only if both sums are."""
    exact = exact.cast("double")
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def rolling_sum(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                time: str = "ts", width: int = 0, dedupe: bool = False) -> DataFrame:
    """Running sum; the time field comes from the key's first row.  NaN makes all later sums NaN."""
    exact, rest = sum_parts(F.col(value))
    out = keyed_scan(df, [key], [order], {
        "first_ts": Agg("first", F.col(time)), "_exact": Agg("sum", exact), "_rest": Agg("sum", rest)}, width, dedupe)
    return out.select(order, key, "first_ts", joined_sum(F.col("_exact"), F.col("_rest")).alias("sum_temp"))


def rolling_min(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                time: str = "ts", width: int = 0, dedupe: bool = False) -> DataFrame:
    """Running minimum; the time field comes from the key's first row."""
    out = keyed_scan(df, [key], [order], {
        "first_ts": Agg("first", F.col(time)), "min_temp": Agg("min", F.col(value))}, width, dedupe)
    return out.select(order, key, "first_ts", "min_temp")


def rolling_max(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                time: str = "ts", width: int = 0, dedupe: bool = False) -> DataFrame:
    """Running maximum; the time field comes from the key's first row."""
    out = keyed_scan(df, [key], [order], {
        "first_ts": Agg("first", F.col(time)), "max_temp": Agg("max", F.col(value))}, width, dedupe)
    return out.select(order, key, "first_ts", "max_temp")


def rolling_min_by(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                   time: str = "ts", width: int = 0, dedupe: bool = False) -> DataFrame:
    """The whole row with the lowest value so far; the earlier row wins ties."""
    best = F.struct(F.col(value).alias("v"), F.col(order).alias("s"), F.col(time).alias("t"))
    out = keyed_scan(df, [key], [order], {"_m": Agg("min", best)}, width, dedupe)
    return out.select(order, key, F.col("_m.s").alias("min_seq"), F.col("_m.t").alias("min_ts"),
                      F.col("_m.v").alias("min_temp"))


def rolling_max_by(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                   time: str = "ts", width: int = 0, dedupe: bool = False) -> DataFrame:
    """The whole row with the highest value so far; the earlier row wins ties."""
    best = F.struct(F.col(value).alias("v"), (-F.col(order)).alias("neg_s"),
                    F.col(order).alias("s"), F.col(time).alias("t"))
    out = keyed_scan(df, [key], [order], {"_m": Agg("max", best)}, width, dedupe)
    return out.select(order, key, F.col("_m.s").alias("max_seq"), F.col("_m.t").alias("max_ts"),
                      F.col("_m.v").alias("max_temp"))


def rolling_reduce(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                   time: str = "ts", width: int = 0, dedupe: bool = False) -> DataFrame:
    """Fold to (current row's time, lowest value so far)."""
    out = keyed_scan(df, [key], [order], {"min_temp": Agg("min", F.col(value))}, width, dedupe)
    return out.select(order, key, time, "min_temp")


def retract_changelog(df: DataFrame, key: str = "id", order: str = "seq", width: int = 0,
                      dedupe: bool = False) -> DataFrame:
    """A running count per key as a retract changelog.

    A key's first row adds ``(true, 1)``; every later row withdraws the old
    count ``(false, c - 1)`` and then adds the new one ``(true, c)``.  The
    ``step`` column orders the pair within a row: the withdrawal comes first.
    """
    counted = keyed_scan(df, [key], [order], {"_c": Agg("count", F.lit(1))}, width, dedupe)
    c = F.col("_c")
    def change(is_add: bool, cnt, step: int):
        return F.struct(F.lit(is_add).alias("is_add"), cnt.alias("cnt"), F.lit(step).alias("step"))

    changes = (F.when(c == F.lit(1), F.array(change(True, c, 0)))
               .otherwise(F.array(change(False, c - 1, 0), change(True, c, 1))))
    return counted.select(order, key, F.inline(changes))
