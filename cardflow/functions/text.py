"""Conversions of text to typed values under strict, declared rules.

These mirror the conversions a relational table applies on insert: a value
either converts exactly or the row is refused.  ``try_cast`` is always gated
by a pattern, because Spark's casts accept forms (``'2024'`` as a date,
exponents as decimals) that the rules do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same with an optional minus only.
PLAIN_DECIMAL_MINUS = r"^-?[0-9]+(\.[0-9]+)?\z"
# A decimal integer with an optional sign.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# A calendar date written YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# YYYY-MM-DD, T or space, HH:MM:SS, optional fraction, optional Z.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def decimal_from_text(c: Column, sql_type: str, pattern: str = PLAIN_DECIMAL) -> Column:
    """A plain decimal text rounded half away from zero to ``sql_type``.

    NULL when the text is not a plain decimal or does not fit after rounding.
    """
    return F.when(c.rlike(pattern), c.try_cast(sql_type))


def int_from_text(c: Column, sql_type: str = "int") -> Column:
    """A decimal integer within the range of ``sql_type``, else NULL."""
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast(sql_type))


def date_from_text(c: Column) -> Column:
    """A real calendar date written exactly YYYY-MM-DD, else NULL."""
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def utc_timestamp_from_text(c: Column) -> Column:
    """An ISO date and time read as UTC, else NULL.

    The zone designator is appended explicitly, so the result does not depend
    on the session time zone.
    """
    return F.when(
        c.rlike(ISO_TIMESTAMP),
        F.concat(F.regexp_replace(c, "Z$", ""), F.lit("Z")).try_cast("timestamp"),
    )


def fit_length(c: Column, limit: int) -> tuple[Column, Column]:
    """Apply a ``varchar(limit)`` rule: ``(ok, value)``.

    Over-long text is refused unless the excess is only trailing spaces, which
    are cut to the limit.  NULL passes.  Lengths count Unicode code points.
    """
    fits = F.length(c) <= limit
    fits_after_cut = F.length(F.rtrim(c)) <= limit
    ok = c.isNull() | fits | fits_after_cut
    value = F.when(fits, c).when(fits_after_cut, F.substring(c, 1, limit))
    return ok, value


def utf8_length(c: Column) -> Column:
    """Byte length of text in UTF-8, 0 for NULL."""
    return F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint")
