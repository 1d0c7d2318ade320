"""Running (prefix) aggregates per key in arrival order, split for hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task.  When one sensor or word carries a third of all rows that task is
the whole job.  ``keyed_scan`` cuts each key's rows into ranges of the order
column ("buckets").  Every (key, bucket) is scanned in its own task, a small
table of per-bucket summaries gives each bucket the aggregate of all earlier
buckets of its key (the carry), and the carry is combined with the running
value inside the bucket.  This works for every associative aggregate: count,
sum, min, max, first, last-before, and min/max of a struct (arg-min/arg-max).

Buckets are either ranges of equal width, for dense columns such as arrival
positions (``bucket_width`` reads min, max and row count in one small aggregate;
0 means one plain window per key), or lie between ``Borders`` from
quantiles, for event times and values (``kelvin.operators.ranges``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvin.operators.ranges import Borders, range_number

DEFAULT_ROWS_PER_BUCKET = 1_000_000
DEFAULT_MAX_BUCKETS = 1 << 16


def bucket_width(df: DataFrame, order: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 max_buckets: int = DEFAULT_MAX_BUCKETS) -> int:
    """Width of order-column ranges so that a bucket holds ~``rows_per_bucket`` rows.

    The number of buckets is capped by ``max_buckets``, which bounds every
    per-bucket table the operators broadcast.  Returns 0 when one bucket
    suffices (or the input is empty).
    """
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                 F.count(F.lit(1)).alias("n")).first()
    if row is None or row["n"] == 0 or row["lo"] is None:
        return 0
    buckets = min(max_buckets, math.ceil(row["n"] / max(1, rows_per_bucket)))
    if buckets <= 1:
        return 0
    span = int(row["hi"]) - int(row["lo"]) + 1
    return max(1, math.ceil(span / buckets))


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` over ``value``.

    Kinds: ``count`` (non-null values), ``sum``, ``min``, ``max`` (any orderable
    type, structs included), ``first`` (value of the first row of the key) and
    ``prev`` (value of the row just before, null for the key's first row).
    """

    kind: str
    value: Column


def _local(kind: str, v: Column, w_run: Window, w_ord: Window) -> Column:
    if kind == "count":
        return F.count(v).over(w_run)
    if kind == "sum":
        return F.sum(v).over(w_run)
    if kind == "min":
        return F.min(v).over(w_run)
    if kind == "max":
        return F.max(v).over(w_run)
    if kind == "first":
        return F.first(v).over(w_run)
    if kind == "prev":
        return F.lag(v).over(w_ord)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _bucket_summary(kind: str, v: Column, order: Column) -> Column:
    if kind == "count":
        return F.count(v)
    if kind == "sum":
        return F.sum(v)
    if kind == "min":
        return F.min(v)
    if kind == "max":
        return F.max(v)
    if kind == "first":
        return F.min_by(v, order)
    if kind == "prev":
        return F.max_by(v, order)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _carry(kind: str, summary: Column, w_prev: Window) -> Column:
    if kind in ("count", "sum"):
        return F.sum(summary).over(w_prev)
    if kind == "min":
        return F.min(summary).over(w_prev)
    if kind == "max":
        return F.max(summary).over(w_prev)
    if kind == "first":
        return F.first(summary).over(w_prev)
    if kind == "prev":
        return F.last(summary).over(w_prev)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _combine(kind: str, carry: Column, local: Column, first_in_bucket: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "min":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).when(carry <= local, carry).otherwise(local)
    if kind == "max":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).when(carry >= local, carry).otherwise(local)
    if kind == "first":
        return F.coalesce(carry, local)
    if kind == "prev":
        return F.when(first_in_bucket, carry).otherwise(local)
    raise ValueError(f"unknown running aggregate {kind!r}")


def keyed_scan(df: DataFrame, keys: list[str], order: list[str], aggs: dict[str, Agg],
               width: int | Borders = 0, dedupe: bool = False) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggs`` to every row.

    Rows are ordered by ``order`` within each key; the first order column must
    be numeric and is the one cut into ranges (of ``width``, or between borders).  Null key values
    form a group of their own.  ``width=0`` scans each key in one window.
    ``dedupe=True`` also drops repeated rows (copies equal in every column).

    The rows are shuffled once, by (key, range), and copies are removed
    inside that partitioning.  The per-range summaries come from an aggregate
    over the input that combines map-side (after removing copies on a narrow
    projection when asked), so only small partial rows move for them.
    """
    names = list(aggs)
    types = dict(df.dtypes)
    d = df
    surrogate = []
    for i, k in enumerate(keys):
        default = F.lit("") if types[k] == "string" else F.lit(0).cast(types[k])
        d = d.withColumn(f"_kv{i}", F.coalesce(F.col(k), default)).withColumn(f"_kn{i}", F.col(k).isNull())
        surrogate += [f"_kv{i}", f"_kn{i}"]
    part_keys = list(surrogate)
    if width:
        d = d.withColumn("_b", range_number(F.col(order[0]), width))
        part_keys.append("_b")
    for i, n in enumerate(names):
        d = d.withColumn(f"_v{i}", aggs[n].value)
    values = [f"_v{i}" for i in range(len(names))]

    rows = d.repartition(*part_keys)
    if dedupe:
        rows = rows.distinct()
    w_ord = Window.partitionBy(*part_keys).orderBy(*order)
    w_run = w_ord.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if not width:
        out = [_local(aggs[n].kind, F.col(f"_v{i}"), w_run, w_ord).alias(n) for i, n in enumerate(names)]
        return rows.select(*[F.col(c) for c in df.columns], *out)

    summary_input = d.select(*part_keys, *order, *values)
    if dedupe:
        summary_input = summary_input.distinct()
    summaries = summary_input.groupBy(*part_keys).agg(
        *[_bucket_summary(aggs[n].kind, F.col(f"_v{i}"), F.struct(*order)).alias(f"_s{i}")
          for i, n in enumerate(names)]
    )
    w_prev = (Window.partitionBy(*surrogate).orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summaries.select(
        *part_keys,
        *[_carry(aggs[n].kind, F.col(f"_s{i}"), w_prev).alias(f"_c{i}") for i, n in enumerate(names)],
    )
    scanned = rows.select(
        "*",
        (F.row_number().over(w_ord) == F.lit(1)).alias("_first"),
        *[_local(aggs[n].kind, F.col(f"_v{i}"), w_run, w_ord).alias(f"_l{i}") for i, n in enumerate(names)],
    )
    joined = scanned.join(carry, part_keys, "left")
    out = [
        _combine(aggs[n].kind, F.col(f"_c{i}"), F.col(f"_l{i}"), F.col("_first")).alias(n)
        for i, n in enumerate(names)
    ]
    return joined.select(*[F.col(c) for c in df.columns], *out)
