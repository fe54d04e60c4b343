"""What an account did before each of its transactions, and how unusual the transaction is for it.

"Before" means strictly earlier by creation time.  Sums over the last 24 hours are running
sums of what happens to a window: each transaction enters it at its own time and leaves it
24 hours later.  An account's time is cut into slots, and the sums reached at the end of one
slot are carried into the next.  So each task sorts one slot of one account, however much of
the traffic a single account has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
DAY = 86_400 * SECOND
SLOT_SECONDS = 3600


def account_history(tx: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Each transaction's ``count_24h``, ``amount_24h``, ``usual_amount`` and ``seconds_since_last``.

    ``tx`` holds one row per ``id`` with ``account_id``, ``currency``, ``amount`` and
    ``created_at``; rows without an account or time are left out.  The count and the last
    time take all currencies together, the amounts only the transaction's own.
    """
    nothing, money = F.lit(None).cast("bigint"), "decimal(28,2)"
    at = F.unix_micros("created_at")
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast(money)
    enters = F.struct(
        at.alias("at"), F.lit(1).alias("n"), amount.alias("recent"), amount.alias("spent"),
        F.col("amount").isNotNull().cast("int").alias("priced"), at.alias("last"), F.col("id"), F.col("amount"),
    )
    leaves = F.struct(
        (at + DAY).alias("at"), F.lit(-1).alias("n"), (-amount).cast(money).alias("recent"), F.lit(0).cast(money).alias("spent"),
        F.lit(0).alias("priced"), nothing.alias("last"), nothing.alias("id"), F.lit(None).cast("decimal(18,2)").alias("amount"),
    )
    width = slot_seconds * SECOND
    moves = (
        tx.filter("account_id is not null and created_at is not null")
        .select("account_id", "currency", F.inline(F.array(enters, leaves)))
        .withColumn("slot", F.floor(F.col("at") / width))
    )

    def carried(keys: list[str], sums: dict[str, Column]) -> DataFrame:
        """Running sums of all earlier slots, as a row just before each slot of ``keys``."""
        slots = moves.groupBy(*keys, "slot").agg(*[s.alias(c) for c, s in sums.items()])
        before = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
        total = {c: (F.max(c) if c == "last" else F.sum(c)).over(before) for c in sums}
        slots = slots.select(*keys, "slot", *[t.alias(c) for c, t in total.items()])
        return slots.withColumn("at", F.col("slot") * width - 1)

    per_account = carried(["account_id"], {"n": F.sum("n"), "last": F.max("last")})
    per_currency = carried(["account_id", "currency"], {c: F.sum(c) for c in ("recent", "spent", "priced")})
    rows = moves.unionByName(per_account, allowMissingColumns=True).unionByName(per_currency, allowMissingColumns=True)

    def earlier(*keys: str) -> Window:
        return Window.partitionBy("account_id", "slot", *keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    both, own = earlier(), earlier("currency")
    seen = rows.select(
        "id", "account_id", "currency", "amount", "at",
        F.coalesce(F.sum("n").over(both), F.lit(0)).cast("bigint").alias("count_24h"),
        F.coalesce(F.sum("recent").over(own), F.lit(0)).cast(money).alias("amount_24h"),
        (F.sum("spent").over(own).cast("double") / F.nullif(F.sum("priced").over(own), F.lit(0))).alias("usual_amount"),
        F.floor((F.col("at") - F.max("last").over(both)) / SECOND).alias("seconds_since_last"),
    )
    return seen.filter("id is not null").select(
        "id", F.to_date(F.timestamp_micros("at")).alias("dt"), "account_id", "currency", "amount",
        "count_24h", "amount_24h", "usual_amount", "seconds_since_last",
    )
