"""Stores that keep the newest row of each key, whatever order rows are written in.

Every row carries a version: where its record stands in the stream.  A store
takes a row only if it has none of that key or an older one, so writing a batch
again changes nothing, and a record that is read late can't replace a newer one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import batched
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def version_text(*columns: str) -> Column:
    """Numbers of at most 20 digits, none negative, as text that sorts like them."""
    return F.concat_ws("-", *[F.lpad(F.col(c).cast("string"), 20, "0") for c in columns])


class KeyedTable:
    """A table of one row per key on shared storage, without a database.

    ``put`` appends rows; ``read`` returns the newest of each key.  The table is never
    emptied or rewritten, readers see every finished write, and a failed one leaves no rows.
    ``compacted`` starts a new table from the current rows once many writes have piled up.
    """

    def __init__(self, path: str, schema: str, keys: list[str], version: list[str]):
        self.path, self.schema, self.keys, self.version = path, schema, keys, version

    def put(self, rows: DataFrame) -> None:
        """Insert or update rows; of equal versions, the largest row counts."""
        names = [f.split()[0] for f in self.schema.split(", ")]
        rows.select(*names).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.schema(self.schema).parquet(self.path)
        newest = F.max(F.struct(F.struct(*self.version).alias("_version"), F.struct("*").alias("_row")))
        return rows.groupBy(*self.keys).agg(newest.alias("_newest")).select("_newest._row.*")

    def compacted(self, spark: SparkSession, path: str) -> KeyedTable:
        table = KeyedTable(path, self.schema, self.keys, self.version)
        table.put(self.read(spark))
        return table


class VersionedHash(Protocol):
    def set_newer(self, name: str, rows: list[tuple[str, str, str]]) -> None:
        """Set ``name[key] = value`` for each (key, value, version), unless the key has a newer version."""

    def close(self) -> None: ...


def put_hash(rows: DataFrame, name: str, client: Callable[[], VersionedHash], bulk: int = 500) -> None:
    """Write ``(key, value, version)`` rows, one per key, into a key-value hash, ``bulk`` per round trip."""

    def write(part: Iterable) -> None:
        target = client()
        try:
            for some in batched(part, bulk):
                target.set_newer(name, [(r["key"], r["value"], r["version"]) for r in some])
        finally:
            target.close()

    rows.select("key", "value", "version").foreachPartition(write)


#: Sets field ARGV[i] of hash KEYS[1] to ARGV[i+1] unless hash KEYS[2] holds a version above ARGV[i+2] for it.
SET_NEWER = """
for i = 1, #ARGV, 3 do
  local known = redis.call('HGET', KEYS[2], ARGV[i])
  if not known or known <= ARGV[i + 2] then
    redis.call('HSET', KEYS[1], ARGV[i], ARGV[i + 1])
    redis.call('HSET', KEYS[2], ARGV[i], ARGV[i + 2])
  end
end
"""


def redis_hash(host: str = "localhost", port: int = 6379, db: int = 0) -> Callable[[], VersionedHash]:
    """A factory of Redis clients; versions are kept in the hash ``<name>:versions``."""

    def make() -> VersionedHash:
        import redis

        class Client:
            def __init__(self):
                self.server = redis.Redis(host=host, port=port, db=db)

            def set_newer(self, name, rows):
                self.server.eval(SET_NEWER, 2, name, f"{name}:versions", *[x for row in rows for x in row])

            def close(self):
                self.server.close()

        return Client()

    return make


def put_rows(rows: DataFrame, table: str, connect: Callable[[], object], key: str, columns: list[str], version: str,
             mark: str = "?", bulk: int = 500) -> None:
    """Update or insert ``rows``, one per key, in a relational table over a DB-API connection per task.

    ``version`` is a column of the table too; a row changes only if its version
    is null or not newer.  Each ``bulk`` of rows is one transaction, so a crash
    leaves every key with its old or its new row.  ``mark`` is the driver's parameter mark.
    """
    fields = [*columns, version]
    insert = f"INSERT INTO {table} ({', '.join([*fields, key])}) VALUES ({', '.join([mark] * (len(fields) + 1))})"
    update = f"UPDATE {table} SET {', '.join(f'{c} = {mark}' for c in fields)} WHERE {key} = {mark}"

    def write(part: Iterable) -> None:
        link = connect()
        try:
            for some in batched(part, bulk):
                cursor = link.cursor()
                marks = ", ".join([mark] * len(some))
                cursor.execute(f"SELECT {key}, {version} FROM {table} WHERE {key} IN ({marks})", [r[key] for r in some])
                known = dict(cursor.fetchall())
                for row in some:
                    values = [*[row[c] for c in fields], row[key]]
                    if row[key] not in known:
                        cursor.execute(insert, values)
                    elif known[row[key]] is None or known[row[key]] <= row[version]:
                        cursor.execute(update, values)
                link.commit()
        finally:
            link.close()

    rows.select(key, *fields).foreachPartition(write)
