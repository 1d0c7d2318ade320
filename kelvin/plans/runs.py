"""Jobs with their sinks: compute a named result and deliver it.

Every function takes its input folder and its destinations as arguments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.plans import episodes, landed, readings
from kelvin.plans.common import READING_COLUMNS, complete_arrivals
from kelvin.session import materialize
from kelvin.sinks import files, keyvalue, relational, search, topics
from kelvin.sources import parsing, tables


def run_ingest_readings(spark: SparkSession, folder: str, out: str, quarantine: str, strict: bool = False,
                        mode: str = "errorifexists") -> None:
    """Parse every landed line; valid readings to ``out``, rejected lines to ``quarantine``.

    In strict mode the run fails on the first rejected line instead.
    """
    parsed = landed.ingest_readings(spark, folder)
    if strict:
        parsing.strict(parsed).where("valid").drop("valid", "reason").write.mode(mode).parquet(out)
        return
    lines = tables.file_lines(spark, folder, "file", "line_no", "value")
    parsing.valid_readings(lines, keep=("file", "line_no")).write.mode(mode).parquet(out)
    files.write_quarantine(parsing.rejected_lines(lines, keep=("file", "line_no")), quarantine, mode)


def run_file_readings_to_csv(spark: SparkSession, folder: str, out: str, quarantine: str,
                             mode: str = "errorifexists") -> None:
    """Valid readings as headerless CSV ``id,ts,temperature``; rejected lines quarantined."""
    files.write_readings_csv(landed.file_readings_to_csv(spark, folder), out, mode)
    lines = tables.file_lines(spark, folder, "file", "line_no", "value")
    files.write_quarantine(parsing.rejected_lines(lines, keep=("file", "line_no")), quarantine, mode)


def run_csv_table_select_to_csv(spark: SparkSession, folder: str, out: str) -> None:
    """sensor_1's (id, temperature) inserted into a CSV table declared as (id, temperature)."""
    files.insert_into_csv_table(landed.csv_table_select_to_csv(spark, folder), out, ["id", "temperature"])


def run_file_readings_latest_to_kv(spark: SparkSession, folder: str,
                                   client_factory: Callable[[], keyvalue.HashClient],
                                   hash_name: str = "sensor_temp") -> DataFrame:
    """Write the last temperature per sensor into the hash ``sensor_temp``."""
    latest = landed.file_readings_latest_to_kv(spark, folder)
    keyvalue.write_hash(latest, hash_name, client_factory)
    return latest


def run_file_readings_to_doc_index(spark: SparkSession, folder: str,
                                   client_factory: Callable[[], search.IndexClient],
                                   index: str = "sensor") -> None:
    """One document per valid line, id ``file:line_no``."""
    docs = search.documents(landed.file_readings_to_doc_index(spark, folder),
                            search.position_id("file", "line_no"), ["id", "temperature", "ts"])
    search.write_documents(docs, index, client_factory)


def run_count_to_doc_upsert(counts: DataFrame, client_factory: Callable[[], search.IndexClient],
                            index: str = "sensor_count") -> None:
    """Upsert ``(id, cnt)`` documents keyed by sensor id."""
    docs = search.documents(counts, F.col("id"), ["id", "cnt"])
    search.write_documents(docs, index, client_factory)


def run_readings_latest_merge_into_db(spark: SparkSession, folder: str, url: str, table: str,
                                      properties: dict[str, str] | None = None) -> DataFrame:
    """Merge the last arrived temperature per sensor into the latest-temperature table."""
    d = complete_arrivals(spark, folder, "seq", "id", "temperature").where(F.length("id") <= 20)
    latest = d.groupBy("id").agg(F.max_by("temperature", "seq").alias("new_temp"))
    return relational.merge_into_table(spark, latest, url, table, properties)


def run_high_low_side_output(spark: SparkSession, folder: str, main_out: str, side_out: str,
                             mode: str = "errorifexists") -> None:
    """High readings (full rows) to the main output, low ones as (id, ts, temperature) to a side output.

    The routed rows are computed once (persisted) and written twice.
    """
    routed = readings.high_low_side_output_job(spark, folder).persist(StorageLevel.DISK_ONLY)
    try:
        routed.where(F.col("route") == "high").drop("route").write.mode(mode).parquet(main_out)
        (routed.where(F.col("route") == "low").select("id", "ts", "temperature")
         .write.mode(mode).parquet(side_out))
    finally:
        routed.unpersist()


def run_topic_to_topic(result: DataFrame, servers: str, topic: str) -> None:
    """Publish a topic job's ``value`` column to another topic."""
    topics.publish(result.select("value"), servers, topic)


def run_faulty_readings_screen(spark: SparkSession, folder: str, clean: str, faulty: str, mode: str = "errorifexists") -> None:
    """Write readings within their sensor's usual range, unchanged, to ``clean`` and the others to ``faulty``.

    Readings without an id or a temperature are in neither.
    """
    screened = materialize(episodes.screened_readings(spark, folder))
    screened.where("NOT faulty").select(*READING_COLUMNS).write.mode(mode).parquet(clean)
    screened.where("faulty").drop("faulty").write.mode(mode).parquet(faulty)
