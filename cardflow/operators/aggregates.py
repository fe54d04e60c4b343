"""Aggregates over transactions and orders.

All of them are plain ``groupBy``/``agg`` plans: Spark aggregates partially on
the map side before the exchange, so a hot key (one account with a tenth of
the traffic) costs one partial row per task, not one task with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTALS_KEYS = ("transaction_type", "status")


def with_day(tx: DataFrame, ts_col: str = "created_at", dt_col: str = "dt") -> DataFrame:
    """Add the UTC calendar day of ``ts_col``."""
    return tx.withColumn(dt_col, F.to_date(F.col(ts_col)))


def transaction_totals(tx: DataFrame, by: tuple[str, ...] = TOTALS_KEYS) -> DataFrame:
    """``tx_count`` and ``total_amount`` per day, currency and ``by``.

    Currency is always a key, since amounts in different currencies do not add.
    Amounts are not netted by type.
    """
    return (
        with_day(tx)
        .groupBy("dt", "currency", *by)
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount"))
    )


def daily_currency_mix(tx: DataFrame) -> DataFrame:
    """Per day and currency: count, total and the share of the day's count.

    The day's count is a window over the aggregated rows (one per currency),
    so the input is aggregated once and only the small result is re-shuffled.
    """
    per = transaction_totals(tx, by=())
    day_count = F.sum("tx_count").over(Window.partitionBy("dt"))
    return per.select(
        "dt", "currency", "tx_count", "total_amount",
        (F.col("tx_count") / day_count).cast("double").alias("count_share"),
    )


def top_accounts_daily(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts moving the most money per day and currency.

    Per-account totals are aggregated first (partially, map side); ranking
    then runs per (day, currency) over one row per account.
    """
    per = transaction_totals(tx, by=("account_id",))
    w = Window.partitionBy("dt", "currency").orderBy(F.col("total_amount").desc(), F.col("account_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("dt", "currency", F.col("rank").cast("int"), "account_id", "tx_count", "total_amount")
    )


def hourly_transaction_profile(tx: DataFrame) -> DataFrame:
    """Counts and amounts by UTC hour of day and type over the whole period."""
    return (
        tx.groupBy(F.hour("created_at").cast("int").alias("hour"), "transaction_type")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount"))
    )


def account_activity_summary(tx: DataFrame) -> DataFrame:
    """Per account and currency: first and last activity, active days, count, total."""
    return (
        with_day(tx)
        .groupBy("account_id", "currency")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.count_distinct("dt").alias("active_days"),
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def amount_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of amounts per type and currency.

    ``percentile_approx`` keeps a mergeable summary per group, so the rank
    error is at most ``n / accuracy`` and hot groups aggregate map side.
    """
    q = F.percentile_approx(F.col("amount"), [0.5, 0.9, 0.99], accuracy)
    return (
        tx.groupBy("transaction_type", "currency")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "transaction_type", "currency", "n",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def order_status_stats(sale: DataFrame) -> DataFrame:
    """Orders per day and status, as the ``order_status_stats`` table holds them.

    Rows with a NULL date or status are left out, as the table's key forbids
    them.  Status text is compared exactly.
    """
    return (
        sale.filter(F.col("order_date").isNotNull() & F.col("order_status_name").isNotNull())
        .groupBy(F.col("order_date").alias("dt"), "order_status_name")
        .agg(F.count(F.lit(1)).cast("int").alias("orders_count"))
    )


def orders_daily_revenue(sale: DataFrame) -> DataFrame:
    """Daily order count, revenue and average amount per status."""
    return (
        sale.filter(F.col("order_date").isNotNull() & F.col("order_status_name").isNotNull())
        .groupBy(F.col("order_date").alias("dt"), "order_status_name")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
            (F.sum("amount") / F.count("amount")).cast("double").alias("average_amount"),
        )
    )


def customer_order_summary(sale: DataFrame) -> DataFrame:
    """Per customer: orders, spend, first and last order day, completed orders."""
    return (
        sale.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.count(F.when(F.col("order_status_name") == "completed", 1)).alias("completed_orders"),
        )
    )


def top_customers(sale: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest total order amount.

    The global ranking runs over one row per customer after a partial
    aggregation; Spark plans the ``orderBy``+``limit`` as a top-k that keeps
    only ``k`` rows per task before the final merge.
    """
    per = (
        sale.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_amount"), F.count(F.lit(1)).alias("orders"))
        .filter(F.col("total_amount").isNotNull())
    )
    top = per.orderBy(F.col("total_amount").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "total_amount", "orders")


def order_status_rollup(sale: DataFrame) -> DataFrame:
    """Order counts at four levels: (month, day, status), (month, day), month, overall.

    Orders are counted per day and status first, so that only these counts are repeated
    for the levels.
    """
    daily = sale.filter(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("dt"), "order_status_name")
    base = daily.agg(F.count(F.lit(1)).alias("_n")).withColumn("month", F.date_format("dt", "yyyy-MM"))
    rolled = base.rollup("month", "dt", "order_status_name").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("orders_count"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return rolled.select(level.cast("int").alias("level"), "month", "dt", "order_status_name", "orders_count")
