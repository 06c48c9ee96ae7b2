"""Broker topics: subscribe from the earliest offsets and decode message values as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decode_messages(raw: DataFrame) -> DataFrame:
    """Columns of a broker-shaped frame in the tables' names, keys and values as UTF-8 text."""
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str | list[str], topic: str,
               **options: str) -> DataFrame:
    """Stream a topic from its earliest offsets (needs Spark's Kafka connector on the classpath).

    ``servers`` is a comma-separated list or a list of ``host:port`` strings.
    """
    if not isinstance(servers, str):
        servers = ",".join(servers)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return decode_messages(reader.load())
