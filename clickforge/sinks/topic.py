"""Message-topic sink: rows published as text records.

The frame carries ``value`` and optionally ``key``, ``topic`` and
``partition`` columns; a ``partition`` column routes each record explicitly.
Requires Spark's Kafka connector on the classpath at run time; producer
settings (buffer size, batch size, linger, compression) pass through as
``kafka.*`` options.  Delivery is at least once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Default producer settings: 32 MiB buffer, 16 KiB batches, 1 ms linger, snappy compression.
PRODUCER_DEFAULTS = {
    "kafka.buffer.memory": str(32 * 1024 * 1024),
    "kafka.batch.size": str(16 * 1024),
    "kafka.linger.ms": "1",
    "kafka.compression.type": "snappy",
}


def publish(frame: DataFrame, servers: str, topic: str | None = None,
            **options: str) -> None:
    """Write the frame's rows to the topic (or to each row's ``topic`` column)."""
    writer = frame.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    for key, value in {**PRODUCER_DEFAULTS, **options}.items():
        writer = writer.option(key, value)
    writer.save()
