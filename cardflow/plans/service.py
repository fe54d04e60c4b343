"""The whole service on landed requests: table, topic, batch archive and daily aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.envelope import TRANSACTION_FIELDS, decoded
from cardflow.operators.keyed import table_exists
from cardflow.operators.refresh import read_totals, winners
from cardflow.plans.requests import ingest_requests, requests_of
from cardflow.session import fresh_dir, use_utc
from cardflow.sources.archive import read_archive
from cardflow.sources.topic import DEFAULT_TOPIC, read_topic
from cardflow.streaming import jobs


def transaction_digest(tx: DataFrame) -> tuple:
    """The number of transactions and a checksum of their fields, whatever their order."""
    absent = [F.col(c).isNull() for c in TRANSACTION_FIELDS]
    row = tx.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*TRANSACTION_FIELDS, *absent).cast("decimal(38,0)"))).first()
    return tuple(row)


def check_stores(spark: SparkSession, root: str) -> None:
    """Fail unless the table, the topic and the archive under ``root`` hold the same transactions.

    A message that was published or archived more than once counts once.
    """
    fields = TRANSACTION_FIELDS[1:]
    stores = {
        "table": spark.read.parquet(f"{root}/transactions_table"),
        "topic": winners(decoded(read_topic(spark, DEFAULT_TOPIC, f"{root}/topic")), ("kpartition", "koffset"), fields),
        "archive": winners(decoded(read_archive(spark, root, line_numbers=True), "line"), ("object_key", "line_no"), fields),
    }
    digests = {name: transaction_digest(tx) for name, tx in stores.items()}
    if len(set(digests.values())) > 1:
        raise ValueError(f"table, topic and archive differ (transactions, checksum): {digests}")


def run_service(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """Take in the requests that ``root`` does not hold yet, and return the daily aggregates.

    Accepted requests go to the transactions table, the topic and the raw copies, others
    to quarantine.  A consumer then archives the topic from where it stopped, in batch
    files of at most 100 messages, and the daily aggregates take up the new files.
    """
    taken = [spark.read.parquet(path).select("request_seq") for path in (f"{root}/transactions_table", f"{root}/quarantine") if table_exists(spark, path)]
    for seen in taken:
        requests = requests.join(seen, "request_seq", "left_anti")
    ingest_requests(spark, requests, root, DEFAULT_TOPIC)
    records = read_topic(spark, DEFAULT_TOPIC, f"{root}/topic", streaming=True)
    jobs.archive_batches_stream(records, root, f"{root}/_archive_checkpoint").awaitTermination()
    jobs.etl_stream(spark, root, f"{root}/analytics", f"{root}/_etl_checkpoint").awaitTermination()
    check_stores(spark, root)
    return read_totals(spark, f"{root}/analytics")


def requests_to_aggregates_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return run_service(spark, requests_of(spark, root), fresh_dir(spark, "service"))
