"""The event-time watermark in force when each row arrives.

The watermark is global across keys: the largest event time among rows that
arrived earlier (smaller ``seq``) minus a delay.  It is a prefix maximum over
the whole arrival order.  Instead of one unpartitioned window, rows are cut
into ``seq`` ranges; each range takes the prefix maximum of its own rows, and
a table of per-range maxima (one row per range, at most ``max_buckets``
rows, so broadcasting it has a proven bound) supplies the maximum of all
earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.operators.scan import bucket_width


def with_watermark_column(df: DataFrame, order: str = "seq", time: str = "ts", delay: int = 3,
                          out: str = "wm", width: int | None = None,
                          inclusive_out: str | None = None, dedupe: bool = False) -> DataFrame:
    """Add ``out``: max(``time``) over rows with a smaller ``order``, minus ``delay``.

    Null for the first row.  ``order`` must be unique once copies are removed;
    ``dedupe=True`` removes repeated rows (equal in every column) inside the
    watermark's own partitioning, so no separate shuffle is needed for it.
    ``inclusive_out`` optionally adds the watermark after the row itself.
    """
    if width is None:
        width = bucket_width(df, order)
    if not width:
        # One range means a small input: remove copies in parallel first.
        d = df.distinct() if dedupe else df
        w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        res = d.withColumn(out, F.max(time).over(w) - F.lit(delay))
    else:
        bucket = F.floor(F.col(order) / F.lit(width))
        per_bucket = df.groupBy(bucket.alias("_b")).agg(F.max(time).alias("_bmax"))
        d = df.withColumn("_b", bucket)
        if dedupe:
            d = d.repartition("_b").distinct()
        earlier = per_bucket.select(
            "_b",
            F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_cmax"),
        )
        joined = d.join(F.broadcast(earlier), "_b", "left")
        w = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        local = F.max(time).over(w)
        wm = F.when(F.col("_cmax").isNull(), local).when(local.isNull(), F.col("_cmax")).otherwise(
            F.greatest(local, F.col("_cmax")))
        res = joined.select(*[F.col(c) for c in df.columns], (wm - F.lit(delay)).alias(out))
    if inclusive_out:
        t = F.col(time) - F.lit(delay)
        res = res.withColumn(inclusive_out, F.when(F.col(out).isNull(), t).otherwise(F.greatest(F.col(out), t)))
    return res
