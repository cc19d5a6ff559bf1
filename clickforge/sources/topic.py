"""Message-topic source: records of one topic as text with their position.

Requires Spark's Kafka connector on the classpath at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names of a topic record as the jobs use them.
RECORD_COLUMNS = ["msg_key", "msg_value", "topic", "kafka_partition", "kafka_offset", "kafka_ts"]


def as_records(raw: DataFrame) -> DataFrame:
    """Key and value as text, with topic, partition, offset and arrival time."""
    return raw.select(F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"),
                      "topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"))


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to ``topic`` as a stream; starts from the latest offsets by default."""
    if not topic:
        raise ValueError("a topic name is required")
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return as_records(reader.load())
