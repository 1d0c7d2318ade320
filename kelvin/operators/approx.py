"""Approximate aggregates with stated error: distinct counts and quantiles.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries)
that Spark combines map-side, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, group: list[Column | str], col: str, rsd: float = 0.01,
                      out: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` per group (relative std. error ``rsd``)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def quantiles(df: DataFrame, group: list[Column | str], col: str, probs: dict[str, float],
              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; every value returned is a value of the group.

    The rank error is at most ``n / accuracy`` positions.
    """
    ps = list(probs.values())
    q = F.percentile_approx(col, ps, accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*[c if isinstance(c, str) else c for c in agg.columns if c != "_q"],
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
