"""Per-key profile after all readings: last value, last n values, minimum, count.

Count, minimum and last value are ordinary aggregates (combined map-side).
The last ``n`` values are found without gathering a key's rows: inside each
(key, arrival-range) only the ``n`` latest rows are candidates, so a key
contributes at most ``n`` candidates per range to the final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyed_profile(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                  last_n: int = 3, width: int = 0, dedupe: bool = False) -> DataFrame:
    """``key, last_temp, last_three, min_temp, n`` per key (``last_three`` oldest first).

    The rows are shuffled once by (key, arrival range); with ``dedupe=True``
    repeated rows are removed inside that partitioning.
    """
    bucket = F.floor(F.col(order) / F.lit(width)) if width else F.lit(0).cast("bigint")
    d = df.select(key, order, value).withColumn("_b", bucket).repartition(key, "_b")
    if dedupe:
        d = d.distinct()
    rank = F.row_number().over(Window.partitionBy(key, "_b").orderBy(F.desc(order)))
    d = d.withColumn("_cand", F.when(rank <= F.lit(last_n), F.struct(F.col(order).alias("s"), F.col(value).alias("v"))))
    agg = d.groupBy(key).agg(
        F.max_by(F.col(value), F.col(order)).alias("last_temp"),
        F.collect_list("_cand").alias("_cands"),
        F.min(value).alias("min_temp"),
        F.count(F.lit(1)).alias("n"),
    )
    latest = F.slice(F.sort_array(F.col("_cands"), asc=False), 1, last_n)
    return agg.select(key, "last_temp",
                      F.transform(F.reverse(latest), lambda c: c["v"]).alias("last_three"),
                      "min_temp", "n")
