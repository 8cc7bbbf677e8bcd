"""Delivery message sources. Each returns `message_id`, `received_at` and `payload` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from comanda.functions.cells import parse_instant
from comanda.sources.splits import repartition_small_scan
from comanda.tables import DELIVERY_MESSAGES

# Parquet and JSON files contain all three columns. Text files contain one raw payload per line,
# as published by the ingest gateway.
FILE_FORMATS = ("parquet", "json", "text")

_PARTITION_BITS = 16


def read_message_files(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the messages stored in a directory as a batch DataFrame."""
    return repartition_small_scan(_load_messages(spark.read, folder, file_format))


def stream_message_files(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from files as they arrive in a directory, oldest file first."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_messages(reader, folder, file_format)


def stream_kafka_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream messages from a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": "earliest",
        **options,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").load(subscribe=topic, **kafka_options)
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert one topic's records to messages, with IDs that preserve per-partition order."""
    return records_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _load_messages(
    reader: DataFrameReader | DataStreamReader, folder: str, file_format: str
) -> DataFrame:
    """Load messages, defaulting a null `received_at` to the current timestamp."""
    if file_format == "text":
        messages_df = reader.text(folder).select(
            F.xxhash64("value").alias("message_id"),
            parse_instant(F.get_json_object("value", "$.created_at")).alias(
                "received_at"
            ),
            F.col("value").alias("payload"),
        )
    else:
        messages_df = reader.load(folder, file_format, DELIVERY_MESSAGES.schema)
    return messages_df.withColumn(
        "received_at", F.coalesce("received_at", F.current_timestamp())
    )
