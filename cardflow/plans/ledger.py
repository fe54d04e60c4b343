"""Jobs over incoming ledger rows and the ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import ledger as ops
from cardflow.operators.constraints import check_passes, typed_rows
from cardflow.operators.graph import connected_components
from cardflow.operators.keyed import load_table
from cardflow.session import fresh_dir, use_utc
from cardflow.sources.tables import read_table


def events_of(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "ledger_events")


def enforce_types_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    t = typed_rows(events_of(spark, root), ops.LEDGER_SPEC)
    return t.select("feed_seq", F.col("reason").isNull().alias("ok"), *ops.LEDGER_COLUMNS)


def enforce_check_state_job(spark: SparkSession, root: str) -> DataFrame:
    return events_of(spark, root).select(
        "feed_seq", check_passes(ops.state_check()).alias("passes"), F.lit("check_state").alias("check")
    )


def ledger_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.ledger_transactions(events_of(spark, root))


def load_ledger_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed into a new, empty ledger table and return the stored rows."""
    path = f"{fresh_dir(spark, 'ledger')}/ledger"
    load_table(spark, events_of(spark, root), ops.LEDGER_SPEC, path, "feed_seq")
    return spark.read.parquet(path).select(*ops.LEDGER_COLUMNS)


def ledger_daily_merchant_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_merchant_totals(ops.ledger_transactions(events_of(spark, root)))


def top_merchants_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_merchants(ops.ledger_transactions(events_of(spark, root)))


def ledger_state_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.state_funnel(events_of(spark, root))


def payment_edges(events: DataFrame) -> DataFrame:
    """Payer-merchant edges of the ledger's payments."""
    pay = events.filter(
        (F.col("type") == ops.PAYMENT_TYPE) & F.col("team_1").isNotNull() & F.col("team_2").isNotNull()
    )
    return pay.select(
        F.concat(F.lit("payer:"), "team_1").alias("src"), F.concat(F.lit("merchant:"), "team_2").alias("dst")
    )


def user_merchant_components_job(spark: SparkSession, root: str) -> DataFrame:
    return connected_components(payment_edges(events_of(spark, root)))


def ledger_duplicate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    summary, _skipped = ops.duplicate_ids(events_of(spark, root))
    return summary
