"""One stream that keeps several stores in step with the sensor topic."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvin.functions.text import java_double_text
from kelvin.plans.duckdb_text import parsed_lines
from kelvin.session import ensure_conf, new_folder
from kelvin.sinks import keyed, search
from kelvin.sources import parsing, tables

#: Sensor ids that the relational table can hold, in characters.
MOST_ID_CHARACTERS = 20
POSITION = ["timestamp", "partition", "offset"]

LATEST = "id string, temp double, timestamp timestamp, partition int, offset bigint"
FIELDS = "key string, value string, version string"
DOCUMENTS = "doc_id string, body string"
REJECTED = "partition int, offset bigint, timestamp timestamp, value string, reason string"


class Stores(NamedTuple):
    """Where a batch goes.  Each function must accept the same rows again without an effect."""

    table: Callable[[DataFrame], None]  #: id, temp, timestamp, partition, offset: one row per id, at most 20 characters long
    hash: Callable[[DataFrame], None]  #: key, value, version: one row per id
    index: Callable[[DataFrame], None]  #: doc_id, body: one row per valid record
    quarantine: Callable[[DataFrame], None]  #: partition, offset, timestamp, value, reason: one row per invalid record


def deliver(records: DataFrame, stores: Stores) -> None:
    """Put one batch of topic records into all stores.

    Of a sensor's valid records, the one with the largest (timestamp, partition, offset) counts.
    """
    kept = ("partition", "offset", "timestamp")
    parsed = parsing.parse_lines(records, keep=kept, keep_value=True).persist(StorageLevel.DISK_ONLY)
    try:
        valid = parsed.where("valid")
        newest = F.max(F.struct(*POSITION, F.col("temperature").alias("temp")))
        latest = valid.groupBy("id").agg(newest.alias("newest")).select("id", "newest.*")
        stores.table(latest.where(F.length("id") <= MOST_ID_CHARACTERS))
        micros = latest.withColumn("micros", F.unix_micros("timestamp"))
        stores.hash(micros.select(F.col("id").alias("key"), java_double_text("temp").alias("value"),
                                  keyed.version_text("micros", "partition", "offset").alias("version")))
        texts = valid.select("partition", "offset", "id", java_double_text("temperature").alias("temperature"),
                             F.col("ts").cast("string").alias("ts"))
        stores.index(search.documents(texts, search.position_id("partition", "offset"), ["id", "temperature", "ts"]))
        stores.quarantine(parsed.where("NOT valid").select(*kept, "value", "reason"))
    finally:
        parsed.unpersist()


def follow_topic(records: DataFrame, stores: Stores, checkpoint: str, live: bool = True) -> StreamingQuery:
    """Keep ``stores`` in step with a stream of topic records (``partition, offset, timestamp, value``).

    A batch counts as done only after all stores have it.  If the job stops in
    between, it delivers the same records again after a restart, which changes
    nothing in the stores that had them.  ``live=False`` ends with the records at hand.
    """
    writer = records.writeStream.foreachBatch(lambda batch, _: deliver(batch, stores)).option("checkpointLocation", checkpoint)
    return (writer if live else writer.trigger(availableNow=True)).start()


def stored_tables(folder: str) -> dict[str, keyed.KeyedTable]:
    """All four stores as tables below ``folder``, for sites without the external systems."""
    return {"table": keyed.KeyedTable(f"{folder}/temp_latest", LATEST, ["id"], POSITION),
            "hash": keyed.KeyedTable(f"{folder}/sensor_temp", FIELDS, ["key"], ["version"]),
            "index": keyed.KeyedTable(f"{folder}/sensor", DOCUMENTS, ["doc_id"], ["doc_id"]),
            "quarantine": keyed.KeyedTable(f"{folder}/rejected", REJECTED, ["partition", "offset"], ["offset"])}


def topic_latest_to_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The table of latest temperatures after the stream has delivered the whole topic to its stores.

    ``partition`` and ``offset`` tell which record a temperature comes from; they
    are null where the table's earlier value still stands.
    """
    ensure_conf(spark)
    place = new_folder(spark, "topic_latest_to_stores")
    stores = stored_tables(place)
    none = {c: F.lit(None).cast(kind) for c, kind in (("timestamp", "timestamp"), ("partition", "int"), ("offset", "bigint"))}
    stores["table"].put(tables.temp_latest(spark, folder).withColumns(none))
    records = tables.table_stream(spark, folder, tables.TOPIC, "partition", "offset", "timestamp", "value")
    follow_topic(records, Stores(**{k: t.put for k, t in stores.items()}), f"{place}/checkpoint", live=False).awaitTermination()
    return stores["table"].read(spark).select("id", "temp", "partition", "offset")


# Check SQL (DuckDB, over the raw tables registered under their names).

TOPIC_LATEST_SQL = f"""
WITH w AS (SELECT id, arg_max(struct_pack(t := temperature, p := partition, o := "offset"), (timestamp, partition, "offset")) AS r
           FROM ({parsed_lines("sensor_topic", 'partition, "offset", timestamp')}) WHERE valid AND length(id) <= 20 GROUP BY id)
SELECT coalesce(t.id, w.id) AS id, coalesce(r.t, t.temp) AS temp, r.p AS partition, r.o AS "offset"
FROM temp_latest t FULL OUTER JOIN w ON t.id = w.id
"""
