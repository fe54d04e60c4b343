"""The versioned bucket, queried from its inventory of object versions.

A key's current version at a time ``as_of`` is its version with the greatest
``modified_at`` at or before ``as_of``, ties broken by the greatest
``version_id`` (code-point order).  Lifecycle transitions are by whole UTC
days of age: STANDARD, then STANDARD_IA at 30, GLACIER at 90 and DEEP_ARCHIVE
at 365 days.  Nothing expires.

Per-key work is a ``groupBy`` with ``max_by``: partial aggregation combines a
key's versions map side, so a key with very many versions is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lifecycle rule: (minimum age in days, storage class), highest first.
TIERS = ((365, "DEEP_ARCHIVE"), (90, "GLACIER"), (30, "STANDARD_IA"), (0, "STANDARD"))


def as_timestamp(as_of: str) -> Column:
    """A literal instant; ISO text with a zone is read in that zone."""
    return F.lit(as_of).cast("timestamp")


def existing(versions: DataFrame, as_of: str | None) -> DataFrame:
    """Versions that exist at ``as_of`` (all when it is None)."""
    if as_of is None:
        return versions
    return versions.filter(F.col("modified_at") <= as_of_ts(as_of))


def as_of_ts(as_of: str) -> Column:
    return as_timestamp(as_of)


def current_versions(versions: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row per key with its current version at ``as_of``."""
    order = F.struct("modified_at", "version_id")
    cur = F.max_by(F.struct("version_id", "modified_at", "size_bytes", "is_delete_marker"), order)
    return (
        existing(versions, as_of)
        .groupBy("object_key")
        .agg(cur.alias("_c"))
        .select("object_key", "_c.*")
    )


def snapshot_as_of(versions: DataFrame, as_of: str) -> DataFrame:
    """The bucket's contents at ``as_of``: keys whose current version is not a delete marker."""
    return (
        current_versions(versions, as_of)
        .filter(~F.col("is_delete_marker"))
        .select("object_key", "version_id", "modified_at", "size_bytes")
    )


def storage_class(age_days: Column) -> Column:
    expr = None
    for min_age, name in TIERS:
        cond = age_days >= min_age
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(TIERS[-1][1]))


def storage_tiers(versions: DataFrame, as_of: str) -> DataFrame:
    """Storage class of each current object at ``as_of``."""
    age = F.datediff(F.to_date(as_timestamp(as_of)), F.to_date("modified_at")).cast("int")
    return (
        snapshot_as_of(versions, as_of)
        .withColumn("age_days", age)
        .withColumn("storage_class", storage_class(F.col("age_days")))
    )


def top_prefix(key: Column) -> Column:
    """Text before the first '/', or the whole key when it has none."""
    return F.substring_index(key, "/", 1)


def bytes_by_tier(versions: DataFrame, as_of: str) -> DataFrame:
    """Objects and bytes per top-level prefix and storage class."""
    return (
        storage_tiers(versions, as_of)
        .groupBy(top_prefix(F.col("object_key")).alias("prefix"), "storage_class")
        .agg(F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum(F.coalesce("size_bytes", F.lit(0))), F.lit(0)).cast("bigint").alias("bytes"))
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Per key: versions, markers, time range, liveness, current and total bytes."""
    order = F.struct("modified_at", "version_id")
    cur = F.max_by(F.struct("is_delete_marker", "size_bytes"), order)
    live_bytes = F.when(~F.col("is_delete_marker"), F.coalesce("size_bytes", F.lit(0)))
    return (
        versions.groupBy("object_key")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count(F.when(F.col("is_delete_marker"), 1)).alias("delete_markers"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
            cur.alias("_c"),
            F.coalesce(F.sum(live_bytes), F.lit(0)).cast("bigint").alias("total_bytes"),
        )
        .select(
            "object_key", "versions", "delete_markers", "first_modified", "last_modified",
            (~F.col("_c.is_delete_marker")).alias("live"),
            F.when(~F.col("_c.is_delete_marker"), F.col("_c.size_bytes")).alias("current_size"),
            "total_bytes",
        )
    )


def noncurrent_bytes(versions: DataFrame, as_of: str) -> DataFrame:
    """Versions and bytes kept by noncurrent versions per top-level prefix.

    Per key, the non-marker versions are summed and the current one is taken
    off when it is not a marker; no join back to the versions is needed.
    """
    order = F.struct("modified_at", "version_id")
    cur = F.max_by(F.struct("is_delete_marker", "size_bytes"), order)
    not_marker = ~F.col("is_delete_marker")
    per_key = (
        existing(versions, as_of)
        .groupBy("object_key")
        .agg(
            F.count(F.when(not_marker, 1)).alias("_n"),
            F.coalesce(F.sum(F.when(not_marker, F.coalesce("size_bytes", F.lit(0)))), F.lit(0)).alias("_b"),
            cur.alias("_c"),
        )
        .select(
            "object_key",
            (F.col("_n") - F.when(~F.col("_c.is_delete_marker"), 1).otherwise(0)).alias("_n"),
            (F.col("_b") - F.when(~F.col("_c.is_delete_marker"), F.coalesce("_c.size_bytes", F.lit(0))).otherwise(0)).alias("_b"),
        )
    )
    return (
        per_key.groupBy(top_prefix(F.col("object_key")).alias("prefix"))
        .agg(F.sum("_n").cast("bigint").alias("versions"), F.sum("_b").cast("bigint").alias("bytes"))
        .filter(F.col("versions") > 0)
    )
