"""Stores that follow the topic: stops between stores, replays, and records that are read late."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from kelvin.sinks import keyed
from kelvin.streaming.stores import Stores, follow_topic, stored_tables

SCHEMA = "partition int, offset long, timestamp timestamp, value string"


def record(partition, offset, second, value):
    return partition, offset, dt.datetime(2020, 1, 1, 0, 0, second, tzinfo=dt.timezone.utc), value


FIRST = [record(0, 0, 5, "a,1,20.5"), record(0, 1, 5, "a,2,21"), record(1, 0, 9, "b ,1,7"), record(1, 1, 9, None),
         record(1, 2, 9, "x" * 21 + ",1,1.5")]
# The first of these is older than what the stores have by then.
SECOND = [record(2, 0, 1, "a,9,99"), record(2, 1, 20, "b,1,8"), record(2, 2, 21, "nonsense")]


def contents(spark, tables):
    return {name: sorted(map(str, t.read(spark).collect())) for name, t in tables.items()}


def test_a_stop_between_stores_and_a_replay_leave_all_of_them_right(spark, scratch_dir):
    source, tables = os.path.join(scratch_dir, "topic"), stored_tables(os.path.join(scratch_dir, "stores"))
    old = spark.createDataFrame([("a", 1.0, None, None, None), ("silent", 3.0, None, None, None)], tables["table"].schema)
    tables["table"].put(old)
    whole = Stores(**{name: t.put for name, t in tables.items()})

    def broken(rows):
        raise RuntimeError("made up: the index can't be reached")

    spark.createDataFrame(FIRST, SCHEMA).write.mode("append").parquet(source)
    records = spark.readStream.schema(SCHEMA).parquet(source)
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    with pytest.raises(StreamingQueryException):
        follow_topic(records, whole._replace(index=broken), checkpoint, live=False).awaitTermination()
    assert {r.id: r.temp for r in tables["table"].read(spark).collect()} == {"a": 21.0, "b ": 7.0, "silent": 3.0}
    follow_topic(records, whole, checkpoint, live=False).awaitTermination()
    spark.createDataFrame(SECOND, SCHEMA).write.mode("append").parquet(source)
    follow_topic(records, whole, checkpoint, live=False).awaitTermination()

    rows = {r.id: (r.temp, r.partition, r.offset) for r in tables["table"].read(spark).collect()}
    assert rows == {"a": (21.0, 0, 1), "b ": (7.0, 1, 0), "b": (8.0, 2, 1), "silent": (3.0, None, None)}
    fields = {r.key: r.value for r in tables["hash"].read(spark).collect()}
    assert fields == {"a": "21.0", "b ": "7.0", "b": "8.0", "x" * 21: "1.5"}
    documents = {r.doc_id: json.loads(r.body) for r in tables["index"].read(spark).collect()}
    assert documents["0:1"] == {"id": "a", "temperature": "21.0", "ts": "2"} and len(documents) == 6
    assert sorted((r.partition, r.offset) for r in tables["quarantine"].read(spark).collect()) == [(1, 1), (2, 2)]

    before = contents(spark, tables)
    follow_topic(records, whole, os.path.join(scratch_dir, "from the start"), live=False).awaitTermination()
    assert contents(spark, tables) == before


class FileConnection:
    """Stands in for a database connection: rows in a JSON file, changed only by ``commit``."""

    def __init__(self, path):
        self.path = path
        self.rows = json.load(open(path)) if os.path.exists(path) else {}

    def cursor(self):
        return self

    def execute(self, statement, values):
        if statement.startswith("SELECT"):
            self.found = [(k, self.rows[k][-1]) for k in values if k in self.rows]
        else:
            assert statement.startswith("INSERT") == (values[-1] not in self.rows)
            self.rows[values[-1]] = values[:-1]

    def fetchall(self):
        return self.found

    def commit(self):
        json.dump(self.rows, open(self.path, "w"))

    def close(self):
        pass


def test_relational_rows_change_only_for_newer_versions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows.json")
    json.dump({"a": [1.0, None], "b": [2.0, "5"], "c": [3.0, "5"]}, open(path, "w"))
    rows = spark.createDataFrame([("a", 10.0, "1"), ("b", 20.0, "4"), ("c", 30.0, "6"), ("d", 40.0, "1")],
                                 "id string, temp double, version string").coalesce(1)
    for _ in range(2):
        keyed.put_rows(rows, "temp_latest", lambda: FileConnection(path), "id", ["temp"], "version", bulk=3)
        assert json.load(open(path)) == {"a": [10.0, "1"], "b": [2.0, "5"], "c": [30.0, "6"], "d": [40.0, "1"]}


def test_versions_sort_as_text(spark):
    rows = spark.createDataFrame([(2, 10), (10, 1), (2, 9)], "a long, b int")
    ordered = rows.orderBy(keyed.version_text("a", "b")).collect()
    assert [tuple(r) for r in ordered] == [(2, 9), (2, 10), (10, 1)]
