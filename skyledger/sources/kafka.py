"""Read and write Kafka topics using the log schema. Connecting requires the ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_topics(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str]
) -> DataFrame:
    """Stream the given topics, starting from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def subscriber(bootstrap_servers: str) -> Callable[[str, DataFrame, int], None]:
    """Create a subscriber for republishing jobs that writes each batch to Kafka with at-least-once delivery."""

    def send_batch(_table: str, records_df: DataFrame, _version: int) -> None:
        to_kafka(records_df).write.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        ).save()

    return send_batch


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log records."""
    return kafka_df.selectExpr(
        "offset AS offset_no",
        "topic",
        "partition AS partition_no",
        "timestamp AS record_ts",
        "string(key) AS record_key",
        "string(value) AS record_value",
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert log records to rows for Spark's Kafka sink.

    Brokers order records by arrival, so all records for a key must be sent from a single task, in offset order.
    """
    sorted_df = records_df.repartition("topic", "record_key").sortWithinPartitions(
        "offset_no"
    )
    return sorted_df.selectExpr("topic", "record_key AS key", "record_value AS value")
