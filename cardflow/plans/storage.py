"""Jobs over the bucket's version inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators import storage as ops
from cardflow.session import use_utc
from cardflow.sources.tables import read_table


def versions_of(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "object_versions")


def storage_tiers_job(spark: SparkSession, root: str, as_of: str = "2024-04-01T00:00:00Z") -> DataFrame:
    return ops.storage_tiers(versions_of(spark, root), as_of)


def snapshot_as_of_job(spark: SparkSession, root: str, as_of: str = "2024-03-01T00:00:00Z") -> DataFrame:
    return ops.snapshot_as_of(versions_of(spark, root), as_of)


def storage_bytes_by_tier_job(spark: SparkSession, root: str, as_of: str = "2024-04-01T00:00:00Z") -> DataFrame:
    return ops.bytes_by_tier(versions_of(spark, root), as_of)


def version_history_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.version_history(versions_of(spark, root))


def noncurrent_version_bytes_job(spark: SparkSession, root: str, as_of: str = "2024-04-01T00:00:00Z") -> DataFrame:
    return ops.noncurrent_bytes(versions_of(spark, root), as_of)
