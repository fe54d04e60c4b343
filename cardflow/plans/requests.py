"""Jobs over landed requests: parsing, admission, numbering and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.cards import mask_card_numbers
from cardflow.operators.envelope import encode_envelope
from cardflow.operators.ids import assign_ids
from cardflow.operators.keyed import table_exists
from cardflow.operators.requests import (
    REQUEST_FIELDS,
    accepted_transactions,
    apply_defaults,
    classify_requests,
    parse_body,
)
from cardflow.session import fresh_dir, use_utc
from cardflow.sources.aggregate_store import read_aggregate, write_aggregate
from cardflow.sources.jdbc import read_jdbc, write_jdbc
from cardflow.sources.requests import read_raw, read_requests, write_raw
from cardflow.sources.tables import read_table, table_path
from cardflow.sources.topic import read_topic, write_topic

TX_COLUMNS = ("id", "request_seq", "account_id", "amount", "currency", "transaction_type", "description",
              "created_at", "status")
# Declared column types of the transactions table.  Text columns keep the
# dialect's default character type (CLOB on Derby): Spark binds a NULL string
# as that type, which Derby refuses for a VARCHAR column.  On PostgreSQL add
# the VARCHAR(n) declarations.
TX_TABLE_TYPES = "id BIGINT, amount DECIMAL(18,2), created_at TIMESTAMP"


def requests_of(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "tx_requests")


def numbered_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests with defaults and dense ids 1, 2, ... in ``request_seq`` order.

    The parsed requests are written once, as numbering reads its input twice: for the
    ranges' cut points and for the rows.
    """
    req = requests_of(spark, root)
    tx = accepted_transactions(req).select(*(c for c in TX_COLUMNS if c != "id")).checkpoint()
    return assign_ids(tx, "request_seq", start=1, key_source=req.select("request_seq")).select(*TX_COLUMNS)


def read_requests_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_requests(spark, table_path(root, "tx_requests"))


def parse_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_body(requests_of(spark, root)).select("request_seq", "readable", *REQUEST_FIELDS)


def validate_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_requests(requests_of(spark, root)).select("request_seq", "accepted")


def apply_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    return accepted_transactions(requests_of(spark, root)).select("request_seq", "currency", "status", "created_at")


def assign_ids_job(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    req = requests_of(spark, root)
    tx = accepted_transactions(req).select("request_seq").checkpoint()
    return assign_ids(tx, "request_seq", start=start, key_source=req.select("request_seq")).select("request_seq", "id")


def encode_envelope_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_envelope(numbered_transactions(spark, root))


def ingest_quality_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily landed, readable, accepted and rejected requests, and repeated bodies.

    A body repeats when an earlier request (smaller ``request_seq``) carried
    the same text; the first request per body is found by a partial
    aggregation and joined back.  Both are keyed on the SHA-256 of the body,
    so the exchanges carry 32 bytes per row instead of bodies of up to
    thousands of characters.
    """
    req = requests_of(spark, root).withColumn("_h", F.sha2(F.col("body"), 256))
    c = classify_requests(req)
    first = req.filter(F.col("body").isNotNull()).groupBy("_h").agg(F.min("request_seq").alias("_first"))
    flagged = c.join(first, "_h", "left").withColumn(
        "_repeated", F.coalesce(F.col("request_seq") > F.col("_first"), F.lit(False))
    )
    return flagged.groupBy(F.to_date("received_at").alias("dt")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("readable"), 1)).alias("readable"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.count(F.when(F.col("_repeated"), 1)).alias("repeated"),
    )


def next_id(spark: SparkSession, table: str) -> int:
    """The id after the greatest one stored in ``table``, 1 if there is no table yet."""
    if not table_exists(spark, table):
        return 1
    return (spark.read.parquet(table).agg(F.max("id")).first()[0] or 0) + 1


def ingest_requests(spark: SparkSession, requests: DataFrame, root: str, topic: str = "card_tx") -> DataFrame:
    """Batch ingest: classify, number, then write table, topic, raw copies and quarantine.

    The classified requests are materialised once with ``checkpoint()`` and
    every sink reads that copy, so bodies are parsed once however many sinks
    there are.  Returns the transactions table as written.
    """
    table = f"{root}/transactions_table"
    classified = classify_requests(requests).checkpoint()
    accepted = apply_defaults(classified.filter(F.col("accepted")).drop("reason", "accepted", "readable"))
    tx = assign_ids(accepted, "request_seq", start=next_id(spark, table), key_source=requests.select("request_seq")).checkpoint()
    tx.select(*TX_COLUMNS).write.mode("append").parquet(table)
    write_topic(encode_envelope(tx), topic, f"{root}/topic")
    write_raw(tx.select("request_seq", "received_at", "body"), f"{root}/raw")
    classified.filter(~F.col("accepted")).select("request_seq", "received_at", "body", "reason").write.mode(
        "append"
    ).parquet(f"{root}/quarantine")
    return spark.read.parquet(table)


def store_masked_requests(parsed: DataFrame, area: str) -> DataFrame:
    """Copy readable requests to the analytics area by day, with card numbers masked.

    The raw bodies stay behind, since they may hold the numbers too.
    """
    masked = mask_card_numbers(parsed, "description").withColumn("dt", F.to_date("received_at"))
    masked = masked.select("request_seq", "received_at", *REQUEST_FIELDS, "card_numbers", "dt")
    write_aggregate(masked, area, "requests")
    return read_aggregate(parsed.sparkSession, area, "requests", masked.schema)


def ingest_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_requests(spark, requests_of(spark, root), fresh_dir(spark, "ingest")).select(*TX_COLUMNS)


def write_topic_job(spark: SparkSession, root: str, topic: str = "card_tx") -> DataFrame:
    transport = fresh_dir(spark, "topic")
    write_topic(encode_envelope(numbered_transactions(spark, root)), topic, transport)
    return read_topic(spark, topic, transport).select("topic", "msg_key", "msg_value")


def write_raw_requests_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "raw")
    write_raw(requests_of(spark, root), out)
    return read_raw(spark, out)


def derby_url(spark: SparkSession, name: str) -> str:
    """An embedded, in-memory Derby database private to this Spark application."""
    return f"jdbc:derby:memory:{name}-{fresh_dir(spark, 'db').rsplit('-', 1)[-1]};create=true"


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def write_transactions_to_database_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the numbered transactions to a JDBC table, twice; the second adds nothing."""
    tx = numbered_transactions(spark, root).drop("request_seq")
    url = derby_url(spark, "txdb")
    write_jdbc(tx, url, "TRANSACTIONS", column_types=TX_TABLE_TYPES, key="id", properties=DERBY)
    write_jdbc(tx, url, "TRANSACTIONS", column_types=TX_TABLE_TYPES, key="id", properties=DERBY)
    return read_jdbc(spark, url, "TRANSACTIONS", split="id", partitions=4, properties=DERBY).select(*tx.columns)
