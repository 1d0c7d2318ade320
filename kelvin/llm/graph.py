"""Checkpoints and connected components for the operators that link rows."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Only a session on one machine may go without it; it then gets a temporary one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        root = tempfile.mkdtemp(prefix="kelvin-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it from there.

    Against ``cut``: later steps read only the columns they need, and the planner
    knows the table's size, so that it can send a small one to all tasks.
    """
    place = f"{checkpoint_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each of n nodes reaches over the links (a[i], b[i]); for one task's links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: rows ``(node, component)``.

    ``component`` is the smallest node that a node reaches.  Each round hooks
    every node to its smallest neighbour and then replaces both ends of every
    link by what they hooked to, so at least half of the nodes of each
    component vanish and the number of rounds grows with the logarithm of its
    size.  Minima are combined before the shuffle, so a node with very many
    links is no hot spot.
    """
    links = cut(links.select("a", "b").where("a <> b"))
    found = None
    while True:
        ends = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = cut(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                    .select("node", F.least("node", "low").alias("to")))
        if found is None:
            found = hooks.select("node", F.col("to").alias("component"))
        else:
            step = hooks.select(F.col("node").alias("component"), "to")
            found = (found.join(step, "component", "left")
                     .select("node", F.coalesce("to", "component").alias("component")))
        one = hooks.select(F.col("node").alias("a"), F.col("to").alias("x"))
        two = hooks.select(F.col("node").alias("b"), F.col("to").alias("y"))
        links = cut(links.join(one, "a").join(two, "b").where("x <> y")
                    .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if links.isEmpty():
            return found
