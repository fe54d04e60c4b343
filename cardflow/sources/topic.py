"""The transaction topic: Kafka, or a file transport with the same columns.

Records are ``topic, kpartition, koffset, msg_key, msg_value, broker_ts``.
With ``transport={"kafka.bootstrap.servers": ...}`` the Kafka source and sink
are used; a string transport is a folder holding one Parquet directory per
topic, which behaves the same way for batch and streaming readers.  Records
of one key go to one partition and keep their id order there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schemas import TOPIC_LOG
from cardflow.sources.tables import MAX_FILE_AGE

DEFAULT_TOPIC = "card_tx"
FILE_PARTITIONS = 3


def _is_kafka(transport) -> bool:
    return isinstance(transport, dict)


def topic_dir(transport: str, topic: str) -> str:
    return f"{transport.rstrip('/')}/{topic}"


def in_key_order(messages: DataFrame) -> DataFrame:
    """Messages of one key in one task and by id, so that they are published in id order."""
    return messages.repartition("msg_key").sortWithinPartitions("id")


def write_topic(messages: DataFrame, topic: str, transport, partitions: int = FILE_PARTITIONS) -> None:
    """Publish ``id, msg_key, msg_value`` rows, one record per message.

    In the file transport a record's partition is a hash of its key and its
    offset is the message id, so offsets rise in id order within a partition;
    the broker time is the time of publishing.
    """
    if _is_kafka(transport):
        (
            in_key_order(messages)
            .select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .options(**transport)
            .option("topic", topic)
            .save()
        )
        return
    (
        messages.select(
            F.lit(topic).alias("topic"),
            F.pmod(F.hash(F.col("msg_key")), F.lit(partitions)).cast("int").alias("kpartition"),
            F.col("id").cast("bigint").alias("koffset"),
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("broker_ts"),
        )
        .sortWithinPartitions("kpartition", "koffset")
        .write.mode("append")
        .parquet(topic_dir(transport, topic))
    )


def read_topic(
    spark: SparkSession, topic: str = DEFAULT_TOPIC, transport=None, streaming: bool = False, path: str | None = None
) -> DataFrame:
    """The records of ``topic``; other topics are not read.

    ``path`` reads a stored Parquet log of records (any topics) instead of a
    transport folder.
    """
    if transport is not None and _is_kafka(transport):
        reader = spark.readStream if streaming else spark.read
        raw = (
            reader.format("kafka").options(**transport).option("subscribe", topic)
            .option("startingOffsets", "earliest").load()
        )
        return raw.select(
            "topic",
            F.col("partition").alias("kpartition"),
            F.col("offset").alias("koffset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("broker_ts"),
        )
    src = path if path is not None else topic_dir(transport, topic)
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE) if streaming else spark.read
    return reader.schema(TOPIC_LOG).parquet(src).filter(F.col("topic") == topic)
