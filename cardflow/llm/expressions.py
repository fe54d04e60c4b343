"""Column expressions shared by the text operators; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    none = F.array().cast("array<string>")
    return let(F.trim(text, F.lit(SPACES)), lambda t: F.when(F.length(t) > 0, F.split(t, SPACE_RUN)).otherwise(none))


def total(values: Column) -> Column:
    """Sum of an array of whole numbers, 0 if empty."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda s, x: s + x)
