"""Jobs over the bucket's server access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators.audit import access_errors, access_summary, audit_access
from cardflow.session import use_utc
from cardflow.sources.access_logs import read_access_logs
from cardflow.sources.tables import read_table


def records_of(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    records, _rejects = read_access_logs(read_table(spark, root, "access_log_lines"))
    return records


def read_access_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return records_of(spark, root)


def audit_access_job(spark: SparkSession, root: str) -> DataFrame:
    uncovered = audit_access(records_of(spark, root), read_table(spark, root, "role_grants"))
    return uncovered.select("ts", "principal", "action", "object_key", "http_status", "request_id", "log_object")


def access_summary_by_principal_job(spark: SparkSession, root: str) -> DataFrame:
    return access_summary(records_of(spark, root))


def access_error_report_job(spark: SparkSession, root: str) -> DataFrame:
    return access_errors(records_of(spark, root))
