"""Access audit: accesses that no role grant covers, and access summaries.

An access is covered when a grant has the same principal and action and the
object key starts with the grant's prefix (case-sensitive; '' covers all).
Anonymous accesses and unknown actions are never covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Policy tables are small by nature; above this many grants the join is left
# to the planner instead of being broadcast.
MAX_BROADCAST_GRANTS = 100_000


def audit_access(records: DataFrame, grants: DataFrame) -> DataFrame:
    """Every access record no grant covers; repeats are kept."""
    g = grants.select(
        F.col("principal").alias("_gp"), F.col("action").alias("_ga"), F.col("prefix").alias("_gx")
    )
    if g.count() <= MAX_BROADCAST_GRANTS:
        g = F.broadcast(g)
    cond = (
        (records["principal"] == g["_gp"])
        & (records["action"] == g["_ga"])
        & records["object_key"].startswith(g["_gx"])
    )
    return records.join(g, cond, "left_anti")


def access_summary(records: DataFrame) -> DataFrame:
    """Daily requests, errors and bytes served per principal and action."""
    return records.groupBy(F.to_date("ts").alias("dt"), "principal", "action").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("http_status") >= 400, 1)).alias("errors"),
        F.coalesce(F.sum(F.coalesce("bytes_sent", F.lit(0))), F.lit(0)).cast("bigint").alias("bytes_sent"),
    )


def access_errors(records: DataFrame) -> DataFrame:
    """Failed and denied requests per principal, operation, status and error code."""
    return (
        records.filter(F.col("http_status") >= 400)
        .groupBy("principal", "operation", "http_status", "error_code")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def grant_usage(records: DataFrame, grants: DataFrame) -> DataFrame:
    """How often and when each grant was used: ``principal, action, prefix, uses, first_used, last_used``.

    An access uses every grant of its principal and action whose prefix its key starts
    with.  Keys are cut to the lengths that prefixes have, so that a prefix match becomes
    an equality, and counted before they meet the grants.  Unused grants stay, with 0.
    """
    lengths = [n for (n,) in grants.select(F.length("prefix")).distinct().collect() if n is not None]
    key = F.col("object_key")
    cuts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(key))
    used = (
        records.select("principal", "action", "ts", key, F.explode(cuts).alias("_n"))
        .groupBy("principal", "action", F.substring(key, F.lit(1), F.col("_n")).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("uses"), F.min("ts").alias("first_used"), F.max("ts").alias("last_used"))
    )
    return grants.join(used, ["principal", "action", "prefix"], "left").select(
        "principal", "action", "prefix", F.coalesce("uses", F.lit(0)).alias("uses"), "first_used", "last_used"
    )
