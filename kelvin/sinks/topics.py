"""Message-topic sink: publish a ``value`` (and optional ``key``) column to a topic.

Needs the Kafka connector on the classpath.  Streaming writes keep their
offsets in the query checkpoint, so a restart resumes after the last
committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def publish(df: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch result (``value`` column, optional ``key``)."""
    cols = [c for c in ("key", "value") if c in df.columns]
    (df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish a streaming result in append mode."""
    cols = [c for c in ("key", "value") if c in df.columns]
    return (df.select(*cols).writeStream.format("kafka").outputMode("append")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
