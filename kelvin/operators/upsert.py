"""Upsert of latest values into a keyed table, as a DataFrame operation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_latest(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert ``latest(id, new_temp)`` into ``current(id, temp)``: id, temp, change.

    ``change`` is ``updated`` for ids in both, ``inserted`` for new ids and
    ``unchanged`` for ids without a new value.  Both sides hold one row per id.
    """
    merged = current.withColumn("_old", F.lit(True)).join(latest, "id", "full_outer")
    change = (F.when(F.col("new_temp").isNull(), F.lit("unchanged"))
              .when(F.col("_old").isNull(), F.lit("inserted")).otherwise(F.lit("updated")))
    return merged.select("id", F.coalesce("new_temp", "temp").alias("temp"), change.alias("change"))
