"""Aggregate reports over accepted transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import aggregates as agg
from cardflow.operators.envelope import TRANSACTION_FIELDS, decoded
from cardflow.operators.fraud import account_history
from cardflow.operators.fraud_model import learn_surprise, surprise
from cardflow.operators.refresh import POSITION, winners
from cardflow.operators.requests import accepted_transactions
from cardflow.operators.restore import restore_transactions
from cardflow.plans.requests import requests_of
from cardflow.schemas import TRANSACTION_TOTALS
from cardflow.session import fresh_dir, use_utc
from cardflow.sources.aggregate_store import read_aggregate, write_aggregate
from cardflow.sources.tables import read_table


def accepted(spark: SparkSession, root: str) -> DataFrame:
    return accepted_transactions(requests_of(spark, root))


def transaction_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.transaction_totals(accepted(spark, root))


def transaction_totals_by_account_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.transaction_totals(accepted(spark, root), by=("account_id",))


def daily_currency_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.daily_currency_mix(accepted(spark, root))


def top_accounts_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.top_accounts_daily(accepted(spark, root))


def hourly_transaction_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.hourly_transaction_profile(accepted(spark, root))


def account_activity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.account_activity_summary(accepted(spark, root))


def amount_quantiles_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.amount_quantiles(accepted(spark, root))


def write_aggregate_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all days, then February again from February's requests; read the area back."""
    area = fresh_dir(spark, "analytics")
    tx = accepted(spark, root)
    write_aggregate(agg.transaction_totals(tx), area, "transaction_totals")
    feb = tx.filter((F.col("received_at") >= F.lit("2024-02-01T00:00:00Z").cast("timestamp"))
                    & (F.col("received_at") < F.lit("2024-03-01T00:00:00Z").cast("timestamp")))
    write_aggregate(agg.transaction_totals(feb), area, "transaction_totals")
    return read_aggregate(spark, area, "transaction_totals", TRANSACTION_TOTALS)


def restore_transactions_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The transactions table as the archive and the topic's messages hold it."""
    use_utc(spark)
    lines, records = read_table(spark, root, "archive_lines"), read_table(spark, root, "topic_log")
    return restore_transactions(spark, lines, records, fresh_dir(spark, "restored")).table


def archived_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per archived transaction: the first copy by file and line number."""
    use_utc(spark)
    fields = TRANSACTION_FIELDS[1:]
    return winners(decoded(read_table(spark, root, "archive_lines"), "line"), POSITION, fields).drop(*POSITION)


def fraud_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Store what each account did before each transaction, by day, for fraud detection."""
    area = fresh_dir(spark, "analytics")
    features = account_history(archived_transactions(spark, root))
    write_aggregate(features, area, "fraud_features")
    return read_aggregate(spark, area, "fraud_features", features.schema)


def fraud_model_job(spark: SparkSession, root: str, new_days: int = 30) -> DataFrame:
    """Score the transactions of the last ``new_days`` days by what was ordinary before, and store the scores by day."""
    area = fresh_dir(spark, "analytics")
    history = account_history(archived_transactions(spark, root)).checkpoint()
    last = history.agg(F.max("dt")).first()[0]
    new = F.col("dt") > F.date_sub(F.lit(last), new_days)
    scored = surprise(history.filter(new), learn_surprise(history.filter(~new))).select("id", "dt", "account_id", "currency", "amount", "score")
    write_aggregate(scored, area, "fraud_scores")
    return read_aggregate(spark, area, "fraud_scores", scored.schema)
