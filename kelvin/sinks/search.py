"""Search-index sink: JSON documents with derived ids, bulk-written per partition.

Document bodies are rendered by Spark (``to_json``) inside the JVM; the
Python side only ships (id, body) pairs in bulk requests.  Ids come from the
data (a record's position, or the group key for upserts), so a retried write
replaces documents instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IndexClient(Protocol):
    def bulk_index(self, index: str, docs: list[tuple[str, str]]) -> None: ...

    def close(self) -> None: ...


def documents(df: DataFrame, id_expr: Column, fields: list[str]) -> DataFrame:
    """``(doc_id, body)`` with ``body`` the JSON object of ``fields``."""
    return df.select(id_expr.cast("string").alias("doc_id"), F.to_json(F.struct(*fields)).alias("body"))


def position_id(*cols: str) -> Column:
    """A document id made of a record's position columns, e.g. file and line number."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in cols])


def write_documents(docs: DataFrame, index: str, client_factory: Callable[[], IndexClient],
                    bulk_size: int = 1000) -> None:
    """Index every ``(doc_id, body)``; a document with an existing id replaces it."""

    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: list[tuple[str, str]] = []
            for row in rows:
                batch.append((row["doc_id"], row["body"]))
                if len(batch) >= bulk_size:
                    client.bulk_index(index, batch)
                    batch = []
            if batch:
                client.bulk_index(index, batch)
        finally:
            client.close()

    docs.foreachPartition(write_partition)


def elasticsearch_client_factory(hosts: list[str]) -> Callable[[], IndexClient]:
    """A factory of Elasticsearch bulk clients (needs ``elasticsearch`` on executors)."""

    def make() -> IndexClient:
        from elasticsearch import Elasticsearch, helpers

        class _Client:
            def __init__(self):
                self.es = Elasticsearch(hosts)

            def bulk_index(self, index, docs):
                helpers.bulk(self.es, ({"_index": index, "_id": i, "_source": b} for i, b in docs))

            def close(self):
                self.es.close()

        return _Client()

    return make
