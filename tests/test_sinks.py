"""Sinks write what the jobs compute; keyed sinks are idempotent under replay.

External stores are replaced by file-backed clients and an embedded Derby
database that lives inside the test's own JVM.
"""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from kelvin.plans import landed, readings, runs
from tests.compare import data_dir


class FileHashClient:
    """Appends each batch of hash fields as a JSON line to a file per writer."""

    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"part-{os.getpid()}-{id(self)}.jsonl")
        self.fh = open(self.path, "a", encoding="utf-8")

    def hset_many(self, name, mapping):
        self.fh.write(json.dumps({"name": name, "fields": mapping}) + "\n")

    def bulk_index(self, index, docs):
        self.fh.write(json.dumps({"name": index, "fields": dict(docs)}) + "\n")

    def close(self):
        self.fh.close()


def _replay(folder):
    state = {}
    for path in sorted(glob.glob(os.path.join(folder, "*.jsonl"))):
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                rec = json.loads(line)
                state.setdefault(rec["name"], {}).update(rec["fields"])
    return state


def test_csv_and_quarantine(spark, scratch_dir):
    from kelvin.functions.text import java_double_text
    folder = data_dir("odd")
    out, quarantine = os.path.join(scratch_dir, "csv"), os.path.join(scratch_dir, "q")
    runs.run_file_readings_to_csv(spark, folder, out, quarantine)
    lines = Counter(r.value for r in spark.read.text(out).collect())
    valid = landed.file_readings_to_csv(spark, folder)
    want = Counter(r.v for r in valid.select(
        F.concat_ws(",", "id", F.col("ts").cast("string"), java_double_text("temperature")).alias("v")).collect())
    assert lines == want
    assert any(line.endswith(".0") for line in lines)
    total = spark.read.parquet(f"{folder}/sensor_files.parquet").count()
    assert spark.read.parquet(quarantine).count() + sum(lines.values()) == total


def test_csv_table_insert_binds_by_position(spark, scratch_dir):
    out = os.path.join(scratch_dir, "t")
    runs.run_csv_table_select_to_csv(spark, data_dir("sf0.001"), out)
    rows = spark.read.schema("id string, temperature double").csv(out).collect()
    assert rows and all(r.id == "sensor_1" for r in rows)
    assert len(rows) == landed.csv_table_select_to_csv(spark, data_dir("sf0.001")).count()


def test_hash_sink_replay_is_idempotent(spark, scratch_dir):
    folder = data_dir("odd")
    target = os.path.join(scratch_dir, "kv")
    latest = runs.run_file_readings_latest_to_kv(spark, folder, lambda: FileHashClient(target))
    once = _replay(target)
    runs.run_file_readings_latest_to_kv(spark, folder, lambda: FileHashClient(target))
    assert _replay(target) == once
    assert once["sensor_temp"] == {r.id: r.value for r in latest.collect()}


def test_document_sinks(spark, scratch_dir):
    folder = data_dir("sf0.001")
    target = os.path.join(scratch_dir, "docs")
    runs.run_file_readings_to_doc_index(spark, folder, lambda: FileHashClient(target))
    runs.run_file_readings_to_doc_index(spark, folder, lambda: FileHashClient(target))
    docs = _replay(target)["sensor"]
    assert len(docs) == landed.file_readings_to_doc_index(spark, folder).count()
    sample = json.loads(next(iter(docs.values())))
    assert set(sample) == {"id", "temperature", "ts"} and all(isinstance(v, str) for v in sample.values())
    up = os.path.join(scratch_dir, "upsert")
    counts = landed.file_count_to_doc_upsert(spark, folder)
    runs.run_count_to_doc_upsert(counts, lambda: FileHashClient(up))
    got = {k: json.loads(v)["cnt"] for k, v in _replay(up)["sensor_count"].items()}
    assert got == {r.id: r.cnt for r in counts.collect()}


def test_jdbc_merge_on_embedded_derby(spark, scratch_dir):
    folder = data_dir("sf0.001")
    url = f"jdbc:derby:{scratch_dir}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    before = spark.read.parquet(f"{folder}/temp_latest.parquet")
    (before.write.option("createTableColumnTypes", "id VARCHAR(20), temp DOUBLE")
     .jdbc(url, "TEMP_LATEST", properties=props))
    report = runs.run_readings_latest_merge_into_db(spark, folder, url, "TEMP_LATEST", props)
    want = landed.readings_latest_merge_into_db(spark, folder)
    assert Counter(tuple(r) for r in report.collect()) == Counter(tuple(r) for r in want.collect())
    table = spark.read.jdbc(url, "TEMP_LATEST", properties=props)
    assert Counter(tuple(r) for r in table.collect()) == Counter(
        tuple(r) for r in want.select("id", "temp").collect())
    runs.run_readings_latest_merge_into_db(spark, folder, url, "TEMP_LATEST", props)
    again = spark.read.jdbc(url, "TEMP_LATEST", properties=props)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in table.collect())


def test_side_output(spark, scratch_dir):
    folder = data_dir("odd")
    main, side = os.path.join(scratch_dir, "main"), os.path.join(scratch_dir, "side")
    runs.run_high_low_side_output(spark, folder, main, side)
    high, low = spark.read.parquet(main), spark.read.parquet(side)
    assert low.columns == ["id", "ts", "temperature"] and "seq" in high.columns
    assert high.where(F.col("temperature") < 30).count() == 0
    routed = readings.high_low_side_output_job(spark, folder)
    assert high.count() + low.count() == routed.count()
