"""Record-level transforms: projection, filtering, tagging, routing, merging.

All of these are narrow (no shuffle) and work unchanged on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label(df: DataFrame, key: str = "id", suffix: str = " temperature", out: str = "label") -> DataFrame:
    """Map each row to one text value: the key followed by ``suffix`` (null key, null label)."""
    return df.withColumn(out, F.concat(F.col(key), F.lit(suffix)))


def with_prefix(df: DataFrame, prefix: str, key: str = "id") -> DataFrame:
    """Rows whose key starts with ``prefix`` exactly (case-sensitive, no trimming)."""
    return df.where(F.col(key).startswith(prefix))


def bind_columns(df: DataFrame, names: list[str], order: list[str] | None = None) -> DataFrame:
    """Rename columns by position to ``names``, then optionally reorder them by name."""
    renamed = df.toDF(*names)
    return renamed.select(*order) if order else renamed


def is_high(value: str = "temperature", threshold: float = 30.0, inclusive: bool = False):
    v = F.col(value)
    return v >= F.lit(threshold) if inclusive else v > F.lit(threshold)


def tag_high_low(df: DataFrame, value: str = "temperature", threshold: float = 30.0,
                 inclusive: bool = False, out: str = "tags") -> DataFrame:
    """Attach the tag list ``['high']`` or ``['low']``; a null value gets no tags."""
    tag = F.when(is_high(value, threshold, inclusive), F.lit("high")).otherwise(F.lit("low"))
    return df.withColumn(out, F.when(F.col(value).isNull(), F.array().cast("array<string>"))
                         .otherwise(F.array(tag)))


def select_tags(tagged: DataFrame, *tags: str, col: str = "tags") -> DataFrame:
    """Rows carrying any of ``tags``."""
    wanted = F.array(*[F.lit(t) for t in tags])
    return tagged.where(F.arrays_overlap(F.col(col), wanted))


def route_high_low(df: DataFrame, value: str = "temperature", threshold: float = 30.0,
                   inclusive: bool = True, out: str = "route") -> DataFrame:
    """Route each row with a value to ``high`` or ``low``; rows without a value go nowhere."""
    return (df.where(F.col(value).isNotNull())
            .withColumn(out, F.when(is_high(value, threshold, inclusive), F.lit("high")).otherwise(F.lit("low"))))


def connect_map(first: DataFrame, second: DataFrame, map_first, map_second) -> DataFrame:
    """Connect two differently typed inputs: map each side, then merge by column name.

    ``map_first`` and ``map_second`` take a DataFrame and return one; columns
    missing on one side are null there.
    """
    return map_first(first).unionByName(map_second(second), allowMissingColumns=True)


def connect_flat_map(first: DataFrame, second: DataFrame, flat_first, flat_second) -> DataFrame:
    """As ``connect_map``, but each side returns an array of output structs per row."""
    a = first.select(F.explode(flat_first(first)).alias("_o")).select("_o.*")
    b = second.select(F.explode(flat_second(second)).alias("_o")).select("_o.*")
    return a.unionByName(b, allowMissingColumns=True)


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge same-shaped inputs, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
