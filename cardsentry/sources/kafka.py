"""Reading and writing payment topics on Kafka.

The Kafka source yields the same envelope the stream jobs read from a replayed
topic table (partition, offset, key, JSON value, arrival time), so every
streaming job runs unchanged on a live topic. The Spark Kafka connector must
be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                     options: dict | None = None) -> DataFrame:
    """A streaming frame of ``topic`` with the envelope columns of a captured topic table."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(F.col("partition").cast("int").alias("topic_partition"),
                      F.col("offset").alias("topic_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("ingest_ts"))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """``msg_key``/``msg_value`` rows as the key/value columns the Kafka sink expects."""
    return messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
