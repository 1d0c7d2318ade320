"""Session settings the operators rely on.

Operators never build their own session; they receive one.  ``ensure_conf``
sets what the library needs on a session it is given (UTC, the RocksDB state
store for stateful streams), and ``checkpoint_root`` reads the shared folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Bounds what one task holds in memory, however large the tables: rows that it sorts or aggregates
#: take about 50 times their shuffled bytes.  Small shuffles are joined up to the task size.
TASK_SIZES = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def ensure_conf(spark: SparkSession) -> SparkSession:
    """Pin the settings every operator assumes: UTC clock, AQE, tasks of bounded size, RocksDB state."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    for setting, value in TASK_SIZES.items():
        spark.conf.set(setting, value)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Streaming jobs keep their offsets and state below it and batch jobs cut
    lineage there.  It must be a folder every executor can reach, so the
    library never invents a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path below the shared checkpoint folder that no other run uses.

    Only a session on one machine may go without ``spark.checkpoint.dir``; its folder is a temporary one.
    """
    if spark.sparkContext.master.startswith("local") and not (
            spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return f"{tempfile.mkdtemp(prefix='kelvin-')}/{name}"
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def build_session(app: str = "kelvin", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    Extra settings are passed as keyword arguments with dots replaced by
    double underscores, e.g. ``spark__sql__shuffle__partitions="64"``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    return ensure_conf(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a plan that reads it in several branches.

    With a shared checkpoint folder (``spark.checkpoint.dir``) the rows are
    written there and lineage is cut, so a lost executor never forces the
    upstream shuffles to run again.  Without one, the rows are persisted to
    executor memory and disk instead (lost blocks are recomputed).
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    For plans that overwrite their own input (a table merged in place), where
    recomputing from lineage after a lost block would read the new contents.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
