"""Landed requests, batch or streaming, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schemas import TX_REQUESTS
from cardflow.sources.tables import MAX_FILE_AGE


def read_requests(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """``request_seq, received_at, body`` exactly as stored, from Parquet at ``path``."""
    if streaming:
        reader = spark.readStream.schema(TX_REQUESTS).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return spark.read.schema(TX_REQUESTS).parquet(path)


def write_raw(requests: DataFrame, root: str) -> None:
    """Append requests unprocessed under ``transactions/dt=DATE/``, DATE the UTC day received.

    JSON lines keep every byte of the body, NULL and empty included.
    """
    (
        requests.select("request_seq", "received_at", "body", F.to_date("received_at").alias("dt"))
        .sortWithinPartitions("dt")
        .write.mode("append")
        .partitionBy("dt")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(f"{root.rstrip('/')}/transactions")
    )


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """Requests kept under ``transactions/``, with their ``dt``."""
    return (
        spark.read.schema("request_seq bigint, received_at timestamp, body string, dt date")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(f"{root.rstrip('/')}/transactions")
    )
