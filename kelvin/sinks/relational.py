"""Relational sink: merge the latest value per key into a table over JDBC.

The merge is computed with DataFrames: the current table is read, the new
values are joined in (update or insert), and the merged table is written
back.  The merged result is checkpointed to the shared checkpoint folder
first, so the overwrite never reads the table it is replacing, and a replay
of the same input leaves the same table.  The table holds one row per key
(a sensor count, not the reading volume), so rewriting it is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelvin.operators.upsert import merge_latest
from kelvin.session import reliable_checkpoint


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def merge_into_table(spark: SparkSession, latest: DataFrame, url: str, table: str,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Upsert ``latest(id, new_temp)`` into ``table(id, temp)``; returns the merge report.

    The report has ``id, temp, change`` with change ``updated``, ``inserted``
    or ``unchanged``.
    """
    props = properties or {}
    current = read_table(spark, url, table, props).select("id", "temp")
    merged = reliable_checkpoint(merge_latest(current, latest))
    (merged.select("id", "temp").write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=props))
    return merged
