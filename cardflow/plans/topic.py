"""Jobs over the topic's records and the archive's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import topic as ops
from cardflow.operators.envelope import TRANSACTION_FIELDS, classify_messages, decode_envelope, decoded
from cardflow.operators.refresh import read_totals, refresh_aggregates
from cardflow.session import fresh_dir, use_utc
from cardflow.sources.archive import archive_lines_of, day_of_key, key_of, read_archive, write_archive, write_batches
from cardflow.sources.tables import read_table, table_path
from cardflow.sources.topic import DEFAULT_TOPIC, read_topic


def records_of(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "topic_log")


def archive_of(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "archive_lines")


def read_topic_job(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, topic, path=table_path(root, "topic_log"))


def assign_batches_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.assign_batches(records_of(spark, root)).select(
        "topic", "kpartition", "koffset", "flush_at", "chunk", "batch_name"
    )


def archive_topic(records: DataFrame, root: str, batch_size: int = 100, flush_seconds: int = 30) -> DataFrame:
    """Archive a topic's records in batch files and return them as read back from there.

    A record's ``line`` is found by its place in its file.
    """
    batches = write_batches(records, root, batch_size, flush_seconds)
    stored = read_archive(batches.sparkSession, root, line_numbers=True).withColumnRenamed("line_no", "position")
    places = batches.drop("line").withColumn("object_key", key_of(F.col("dt"), F.col("batch_name"))).drop("dt")
    # Spark takes the lines to be as few bytes as the names of their files, and would broadcast them.
    return stored.hint("merge").join(places, ["object_key", "position"]).select("topic", "kpartition", "koffset", "dt", "batch_name", "line")


def archive_topic_job(spark: SparkSession, root: str) -> DataFrame:
    return archive_topic(records_of(spark, root), fresh_dir(spark, "archive"))


def write_archive_job(spark: SparkSession, root: str, batch_size: int = 100) -> DataFrame:
    out = fresh_dir(spark, "archive")
    write_archive(archive_lines_of(records_of(spark, root)), out, batch_size)
    return read_archive(spark, out).select("dt", "line")


def decode_envelope_job(spark: SparkSession, root: str) -> DataFrame:
    ok, _rejects = decode_envelope(archive_of(spark, root), "line")
    return ok.select("object_key", "line_no", *TRANSACTION_FIELDS)


def duplicate_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_deliveries(records_of(spark, root))


def topic_partition_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.partition_summary(records_of(spark, root))


def late_message_report_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_messages(records_of(spark, root))


def reconcile_topic_archive_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.reconcile(decoded(records_of(spark, root)), decoded(archive_of(spark, root), "line"))


def approx_distinct_accounts_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_accounts(records_of(spark, root))


def heavy_hitter_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.heavy_hitters(records_of(spark, root))


def apply_retention_job(spark: SparkSession, root: str, as_of: str = "2024-04-01T00:00:00Z") -> DataFrame:
    return ops.apply_retention(records_of(spark, root), as_of)


def archive_file_manifest(lines: DataFrame) -> DataFrame:
    """Per archive file: lines, decodable messages, rejects, distinct ids, creation range."""
    c = classify_messages(lines, "line")
    ok = F.col("reason").isNull()
    return c.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, 1)).alias("decoded"),
        F.count(F.when(~ok, 1)).alias("rejected"),
        F.count_distinct(F.when(ok, F.col("id"))).alias("distinct_ids"),
        F.min(F.when(ok, F.col("created_at"))).alias("min_created_at"),
        F.max(F.when(ok, F.col("created_at"))).alias("max_created_at"),
    ).select("object_key", day_of_key(F.col("object_key")).alias("dt"), "lines", "decoded", "rejected",
             "distinct_ids", "min_created_at", "max_created_at")


def archive_file_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return archive_file_manifest(archive_of(spark, root))


def refresh_transaction_aggregates_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "aggregates")
    refresh_aggregates(spark, archive_of(spark, root).select("object_key", "line_no", "line"), out)
    return read_totals(spark, out)


def daily_volume_forecast_job(spark: SparkSession, root: str, horizon: int = 14) -> DataFrame:
    """Refresh the daily aggregates from the archive, then forecast per currency."""
    from cardflow.operators.forecast import daily_volume_forecast

    totals = refresh_transaction_aggregates_job(spark, root)
    daily = totals.groupBy("dt", "currency").agg(
        F.sum("tx_count").alias("tx_count"), F.sum("total_amount").alias("total_amount")
    )
    return daily_volume_forecast(daily, horizon)
