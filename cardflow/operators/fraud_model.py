"""How surprising a transaction is, learned from how often stored ones looked alike.

No transaction is known to be fraudulent, so the model describes what is ordinary.  Each
measure of a transaction falls into a bin on a logarithmic scale, half a power of two wide,
and a bin's surprise is the negative logarithm of its share among the transactions learned
from.  A transaction's score is the mean surprise of its measures: high where an account
suddenly spends much more than it used to, far more often, or right after its last payment.
A measure that can't be taken, as an account's first payment has no usual amount, has a bin
of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = -1000


def _bin(value: Column) -> Column:
    """The bin of a value: 0 for nothing, above and below by size and sign."""
    size = F.floor(2 * F.log2(F.abs(value) + 1)).cast("int")
    return F.coalesce(F.when(value < 0, -size).otherwise(size), F.lit(UNKNOWN))


def measures() -> dict[str, Column]:
    """The bins of the account histories that ``account_history`` makes."""
    amount = F.col("amount").cast("double")
    usual = F.abs("usual_amount") + 1
    return {
        "amount": _bin(amount),
        "against_usual": _bin(F.when(F.abs(amount) >= usual, 8 * (F.abs(amount) / usual - 1)).otherwise(8 * (1 - usual / (F.abs(amount) + 1)))),
        "count_24h": _bin(F.col("count_24h")),
        "amount_24h": _bin(F.col("amount_24h").cast("double") + F.coalesce(amount, F.lit(0.0))),
        "seconds_since_last": _bin(F.col("seconds_since_last")),
    }


def learn_surprise(history: DataFrame) -> dict[str, dict[int, float]]:
    """The surprise of every bin met, by measure.

    Bins are logarithmic, so there are at most a few hundred of them however many
    transactions there are.  A bin never met counts as if it had been met once.
    """
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), b.alias("bin")) for name, b in measures().items()]))
    found: dict[str, dict[int, int]] = {name: {} for name in measures()}
    for measure, bin_, n in history.select(each.alias("m")).groupBy("m.measure", "m.bin").count().collect():
        found[measure][bin_] = n
    return {name: {b: math.log((sum(bins.values()) + 1) / n) for b, n in bins.items()} | {None: math.log(sum(bins.values()) + 1)} for name, bins in found.items()}


def surprise(history: DataFrame, model: dict[str, dict[int, float]]) -> DataFrame:
    """``history`` with ``score``, the mean surprise of each transaction's measures."""
    total = F.lit(0.0)
    for name, b in measures().items():
        bins = {k: v for k, v in model[name].items() if k is not None}
        known = F.create_map(*[F.lit(x) for pair in bins.items() for x in pair]) if bins else F.lit(None).cast("map<int,double>")
        total = total + F.coalesce(F.try_element_at(known, b), F.lit(model[name][None]))
    return history.withColumn("score", total / len(model))
