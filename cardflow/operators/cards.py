"""Card numbers in free text, found by their check digit and masked inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The longest run of digits with at most one space or hyphen between neighbours, if it has
# 13 digits or more.  A shorter run matches from none of its digits.
LONG_RUN = "[0-9](?:[ -]?[0-9]){12,}+"
MOST_DIGITS = 19
# A run's first six digits, what lies between, and its last four.
RUN_PARTS = "^((?:[0-9][ -]?){6})(.*?)((?:[ -]?[0-9]){4})$"


def passes_luhn(digits: Column) -> Column:
    """True where the last of ``digits`` checks the others: every second one from the right counts double."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, n: total + n - F.when(n > 9, 9).otherwise(0)) % 10 == 0


def is_card_number(run: Column) -> Column:
    """True where a run of at least 13 digits is a card number."""
    digits = F.translate(run, " -", "")
    return F.when(F.length(digits) <= MOST_DIGITS, passes_luhn(digits)).otherwise(False)


def masked_number(run: Column) -> Column:
    """A card number with ``*`` for all digits but the first six and last four."""
    first, middle, last = (F.regexp_extract(run, RUN_PARTS, i) for i in (1, 2, 3))
    return F.concat(first, F.translate(middle, "0123456789", "*" * 10), last)


def mask_card_numbers(df: DataFrame, column: str, count: str = "card_numbers") -> DataFrame:
    """``df`` with the card numbers in ``column`` masked, and in ``count`` how many there were.

    A card number has 13 to 19 digits, at most one space or hyphen between neighbours, no
    further digit on either side, and a right check digit.  Everything else stays as it
    is, and so does a masked text.  A null text stays null and holds none.
    """
    text = F.col(column)
    runs = F.transform(
        F.regexp_extract_all(text, F.lit(LONG_RUN), F.lit(0)),
        lambda run: F.struct(run.alias("run"), is_card_number(run).alias("card")),
    )
    found = df.withColumn("_runs", runs)
    shown = F.transform("_runs", lambda r: F.when(r["card"], masked_number(r["run"])).otherwise(r["run"]))
    between = F.split(text, LONG_RUN)
    whole = F.array_join(F.flatten(F.zip_with(between, shown, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    cards = F.coalesce(F.size(F.filter("_runs", lambda r: r["card"])), F.lit(0)).cast("bigint")
    return found.withColumns({count: F.when(text.isNull(), 0).otherwise(cards).cast("bigint"), column: F.when(F.size("_runs") > 0, whole).otherwise(text)}).drop("_runs")
