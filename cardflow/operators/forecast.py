"""Planning forecast of daily transaction volume per currency.

From daily totals, a least-squares trend per currency (``regr_slope`` and
``regr_intercept``, aggregated like any sum) is scaled by a day-of-week
factor, the currency's mean ratio of actual to trend on that weekday.  The
forecast covers the ``horizon`` days after the last day seen in any currency,
and days on which a currency has no transactions count as zero from its first
day on.  All work is grouped by currency, so it is a handful of small
aggregates whatever the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "2024-01-01"


def every_day(daily: DataFrame) -> DataFrame:
    """``daily`` with a row of zeros where a currency has none, up to the last day of any currency."""
    spans = daily.groupBy("currency").agg(F.min("dt").alias("_first"), F.max("dt").alias("_last"))
    spans = spans.withColumn("_last", F.max("_last").over(Window.partitionBy()))  # one row per currency
    zeros = spans.select(
        F.explode(F.sequence("_first", "_last")).alias("dt"), "currency",
        F.lit(0).alias("tx_count"), F.lit(0).alias("total_amount"),
    )
    rows = daily.select("dt", "currency", "tx_count", "total_amount").unionByName(zeros)
    return rows.groupBy("dt", "currency").agg(F.sum("tx_count").alias("tx_count"), F.sum("total_amount").alias("total_amount"))


def daily_volume_forecast(daily: DataFrame, horizon: int = 14) -> DataFrame:
    """``currency, dt, tx_count_forecast, amount_forecast, trend_tx_per_day, weekday_factor``.

    ``daily`` holds ``dt, currency, tx_count, total_amount`` with one row per
    day and currency; rows with a NULL day are ignored.
    """
    d = every_day(daily.filter(F.col("dt").isNotNull())).select(
        "currency", "dt",
        F.datediff("dt", F.lit(EPOCH).cast("date")).cast("double").alias("x"),
        F.col("tx_count").cast("double").alias("n"),
        F.col("total_amount").cast("double").alias("a"),
        F.dayofweek("dt").alias("dow"),
    )
    fit = d.groupBy("currency").agg(
        F.regr_slope("n", "x").alias("sn"), F.regr_intercept("n", "x").alias("in_"),
        F.regr_slope("a", "x").alias("sa"), F.regr_intercept("a", "x").alias("ia"),
        F.avg("n").alias("mn"), F.avg("a").alias("ma"), F.max("dt").alias("last_dt"),
    )
    trend_n = F.coalesce(F.col("in_") + F.col("sn") * F.col("x"), F.col("mn"))
    trend_a = F.coalesce(F.col("ia") + F.col("sa") * F.col("x"), F.col("ma"))
    seasonal = d.join(fit, "currency").groupBy("currency", "dow").agg(
        F.avg(F.when(trend_n > 0, F.col("n") / trend_n)).alias("fn"),
        F.avg(F.when(trend_a > 0, F.col("a") / trend_a)).alias("fa"),
    )
    future = fit.select(
        "*", F.explode(F.sequence(F.date_add("last_dt", 1), F.date_add("last_dt", horizon))).alias("dt")
    ).withColumn("x", F.datediff("dt", F.lit(EPOCH).cast("date")).cast("double")).withColumn("dow", F.dayofweek("dt"))
    out = future.join(seasonal, ["currency", "dow"], "left")
    return out.select(
        "currency", "dt",
        F.greatest(F.lit(0.0), trend_n * F.coalesce("fn", F.lit(1.0))).alias("tx_count_forecast"),
        F.greatest(F.lit(0.0), trend_a * F.coalesce("fa", F.lit(1.0))).alias("amount_forecast"),
        F.coalesce("sn", F.lit(0.0)).alias("trend_tx_per_day"),
        F.coalesce("fn", F.lit(1.0)).alias("weekday_factor"),
    )
