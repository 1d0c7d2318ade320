"""A table that is replaced as a whole: readers see the old contents or the new ones, never a part."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotTable:
    """Parquet snapshots below ``path`` and a log that names the current one.

    ``replace`` writes all rows to a new folder and only then adds a line to the
    log, so a run that fails on the way leaves the table as it was.  Old snapshots
    stay, for readers that are still at work and for going back; removing them is left to the site.
    """

    def __init__(self, path: str):
        self.path = path

    def replace(self, rows: DataFrame) -> None:
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/snapshots/{name}")
        entry = rows.sparkSession.range(1).select(
            (F.coalesce(F.lit(self._current(rows.sparkSession)[0]), F.lit(0)) + 1).cast("bigint").alias("number"),
            F.lit(name).alias("name"))
        entry.write.mode("append").parquet(f"{self.path}/log")

    def _current(self, spark: SparkSession) -> tuple[int | None, str | None]:
        try:
            log = spark.read.schema("number bigint, name string").parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None, None
        return tuple(log.agg(F.max(F.struct("number", "name")).alias("last")).select("last.*").first())

    def read(self, spark: SparkSession) -> DataFrame:
        number, name = self._current(spark)
        if number is None:
            raise ValueError(f"{self.path} has no snapshot yet")
        return spark.read.parquet(f"{self.path}/snapshots/{name}")
