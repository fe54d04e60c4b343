"""The ledger table: payments recorded as typed rows.

Its columns carry payment data under generic names: ``team_1`` is the payer
(``user_N``), ``team_2`` the merchant (``merchant_N``) and ``score`` the amount
as text.  ``state`` is ``created``, ``active``, ``finished`` or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.text import PLAIN_DECIMAL_MINUS, date_from_text, decimal_from_text, strip_ws
from cardflow.operators.constraints import ColumnSpec, TableSpec, check_passes, typed_rows

PAYMENT_TYPE = "transaction"
# The states the ledger's check_state admits.
LEDGER_STATES = ("created", "active", "finished")


def state_check() -> Column:
    return F.col("state").isin(*LEDGER_STATES)


LEDGER_SPEC = TableSpec(
    name="ledger_events",
    columns=(
        ColumnSpec("type", "varchar", 255),
        ColumnSpec("team_1", "varchar", 255),
        ColumnSpec("team_2", "varchar", 255),
        ColumnSpec("event_date", "varchar", 255),
        ColumnSpec("score", "varchar", 50),
        ColumnSpec("state", "varchar", 50),
    ),
    key=("id",),
    checks=(("check_state", state_check),),
)
LEDGER_COLUMNS = ("id", "type", "team_1", "team_2", "event_date", "score", "state")


def numbered_suffix(c: Column, prefix: str) -> Column:
    """The number after ``prefix`` when the text is exactly it and 1-18 digits."""
    return F.when(c.rlike(f"^{prefix}[0-9]{{1,18}}\\z"), F.substring(c, len(prefix) + 1, 18).cast("bigint"))


def ledger_transactions(events: DataFrame) -> DataFrame:
    """Rows of type ``transaction`` as typed payments; unparseable text is NULL."""
    return events.filter(F.col("type") == PAYMENT_TYPE).select(
        "feed_seq",
        "id",
        numbered_suffix(F.col("team_1"), "user_").alias("user_id"),
        numbered_suffix(F.col("team_2"), "merchant_").alias("merchant_id"),
        date_from_text(F.col("event_date")).alias("event_date"),
        decimal_from_text(strip_ws(F.col("score")), "decimal(10,2)", PLAIN_DECIMAL_MINUS).alias("amount"),
        "state",
    )


def daily_merchant_totals(payments: DataFrame) -> DataFrame:
    """Per day and merchant: payments, total amount and finished payments."""
    return (
        payments.filter(F.col("event_date").isNotNull() & F.col("merchant_id").isNotNull())
        .groupBy("event_date", "merchant_id")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
            F.count(F.when(F.col("state") == "finished", 1)).alias("finished_count"),
        )
    )


def top_merchants(payments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the largest finished payment totals."""
    from pyspark.sql import Window

    per = (
        payments.filter(
            (F.col("state") == "finished") & F.col("merchant_id").isNotNull() & F.col("amount").isNotNull()
        )
        .groupBy("merchant_id")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_amount"), F.count(F.lit(1)).alias("tx_count"))
    )
    order = [F.col("total_amount").desc(), F.col("merchant_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "merchant_id", "total_amount", "tx_count"
    )


def state_funnel(events: DataFrame) -> DataFrame:
    """Per real payment day: payments per exact state, without state, or other."""
    pay = events.filter(F.col("type") == PAYMENT_TYPE).withColumn("_d", date_from_text(F.col("event_date")))
    s = F.col("state")
    return (
        pay.filter(F.col("_d").isNotNull())
        .groupBy(F.col("_d").alias("event_date"))
        .agg(
            F.count(F.when(s == "created", 1)).alias("created"),
            F.count(F.when(s == "active", 1)).alias("active"),
            F.count(F.when(s == "finished", 1)).alias("finished"),
            F.count(F.when(s.isNull(), 1)).alias("no_state"),
            F.count(F.when(s.isNotNull() & ~s.isin(*LEDGER_STATES), 1)).alias("other"),
        )
    )


def duplicate_ids(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Supplied ids that several feed rows carry, and the rows that loading them skips.

    Returns ``(summary, skipped)``.  Per id, ``stored_seq`` is the row that an empty ledger
    would store, the first that passes the table's rules; the other passing rows are
    skipped as conflicts, whatever they say.  Rows that fail a rule are no conflicts.
    """
    rules = typed_rows(events.filter("id is not null"), LEDGER_SPEC)
    passes = F.col("reason").isNull() & check_passes(state_check())
    seq = F.when(passes, F.col("feed_seq"))
    summary = (
        rules.groupBy("id")
        .agg(F.count(F.lit(1)).alias("feed_rows"), F.count_if(~passes).alias("rejected_rows"), F.min(seq).alias("stored_seq"), F.count(seq).alias("_passing"))
        .filter("feed_rows > 1")
    )
    others = F.greatest(F.col("_passing") - 1, F.lit(0)).alias("skipped_rows")
    skipped = rules.filter(passes).join(summary.select("id", "stored_seq"), "id").filter("feed_seq > stored_seq")
    return summary.select("id", "feed_rows", "rejected_rows", "stored_seq", others), skipped.select(*events.columns)
