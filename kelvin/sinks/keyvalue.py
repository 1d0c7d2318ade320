"""Key-value hash sink: one hash field per key, written in bulk per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame


class HashClient(Protocol):
    def hset_many(self, name: str, mapping: dict[str, str]) -> None: ...

    def close(self) -> None: ...


def write_hash(df: DataFrame, name: str, client_factory: Callable[[], HashClient], key: str = "id",
               value: str = "value", batch_size: int = 500) -> None:
    """Set ``name[key] = value`` for every row, ``batch_size`` fields per round trip.

    Rows must already be one per key (reduce before writing), so the result
    does not depend on write order and a replay leaves the same hash.
    """

    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: dict[str, str] = {}
            for row in rows:
                batch[row[key]] = row[value]
                if len(batch) >= batch_size:
                    client.hset_many(name, batch)
                    batch = {}
            if batch:
                client.hset_many(name, batch)
        finally:
            client.close()

    df.select(key, value).foreachPartition(write_partition)


def redis_client_factory(host: str = "localhost", port: int = 6379, db: int = 0) -> Callable[[], HashClient]:
    """A factory of Redis-backed hash clients (needs the ``redis`` package on executors)."""

    def make() -> HashClient:
        import redis

        class _Client:
            def __init__(self):
                self.conn = redis.Redis(host=host, port=port, db=db)

            def hset_many(self, name, mapping):
                self.conn.hset(name, mapping=mapping)

            def close(self):
                self.conn.close()

        return _Client()

    return make
