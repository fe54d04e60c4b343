"""From landed request bodies to accepted transactions.

A body is readable when it is one standard JSON object whose members have
the declared JSON types: ``account_id``, ``currency``, ``transaction_type`` and
``description`` strings (or null) and ``amount`` a number that fits
``decimal(18,2)`` after rounding half away from zero.  Missing members are
null and unknown members are ignored; strings are kept byte for byte.

A readable request is accepted when ``account_id`` and ``amount`` are present
and ``transaction_type`` is exactly one of the vocabulary.  Nothing else is
checked: zero and negative amounts pass, text is never normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.json import Member, json_object, read_members, settle
from cardflow.operators.split import first_failure, split

# Members of a request body, in their documented order.
REQUEST_MEMBERS = (
    Member("account_id", "string"),
    Member("amount", "number", "decimal(18,2)"),
    Member("currency", "string"),
    Member("transaction_type", "string"),
    Member("description", "string"),
)
REQUEST_FIELDS = tuple(m.name for m in REQUEST_MEMBERS)

# The admissible transaction types, matched case-sensitively.
TRANSACTION_TYPES = ("deposit", "withdraw", "transfer")

DEFAULT_CURRENCY = "USD"
INITIAL_STATUS = "pending"


def parse_body(df: DataFrame, body_col: str = "body", keep_body: bool = True) -> DataFrame:
    """Add ``readable`` and the five typed request fields parsed from ``body_col``.

    The fields are NULL when the body is not readable.  The input columns are
    kept, except any that share a field name, and the body itself when
    ``keep_body`` is false (so later stages do not carry the raw text).
    """
    keep = [c for c in df.columns if c not in REQUEST_FIELDS and (keep_body or c != body_col)]
    staged = df.select(*keep, json_object(F.col(body_col)).alias("_v"), F.col(body_col).alias("_t"))
    staged = read_members(staged, "_v", REQUEST_MEMBERS, keep=keep + ["_v"], text="_t")
    readable = F.col("_v").isNotNull() & F.col("_members_ok")
    return settle(
        staged.select(
            *keep,
            readable.alias("readable"),
            *[F.when(readable, F.col(n)).alias(n) for n in REQUEST_FIELDS],
        ),
        ["readable", *REQUEST_FIELDS],
    )


def parse_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ok, rejects)`` of readable and unreadable requests.

    ``ok`` carries the five typed fields; ``rejects`` keeps the input row and
    a ``reason``.
    """
    parsed = parse_body(requests).withColumn(
        "reason", first_failure([("unreadable body", F.col("readable"))])
    )
    return split(parsed.drop("readable"))


def admission_rules() -> list[tuple[str, F.Column]]:
    """The admission rules, in the order their failure is reported."""
    return [
        ("unreadable body", F.col("readable")),
        ("missing account_id", F.col("account_id").isNotNull()),
        ("missing amount", F.col("amount").isNotNull()),
        ("invalid transaction_type", F.col("transaction_type").isin(*TRANSACTION_TYPES)),
    ]


def classify_requests(requests: DataFrame, keep_body: bool = True) -> DataFrame:
    """Parsed requests with ``accepted`` (never NULL) and the first failed rule as ``reason``."""
    parsed = parse_body(requests, keep_body=keep_body)
    reason = first_failure(admission_rules())
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def validate_transactions(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ok, rejects)`` of parsed requests under the admission rules."""
    if "readable" not in parsed.columns:
        parsed = parsed.withColumn("readable", F.lit(True))
    return split(parsed.withColumn("reason", first_failure(admission_rules())))


def apply_defaults(accepted: DataFrame, received_col: str = "received_at") -> DataFrame:
    """Fill the currency, the initial status and the creation time.

    A missing or null currency becomes USD; other values, ``usd`` included,
    stay.  ``created_at`` is the arrival time cut to the whole second, never
    the wall clock, so a replay gives identical rows.
    """
    return (
        accepted.withColumn("currency", F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY)))
        .withColumn("status", F.lit(INITIAL_STATUS))
        .withColumn("created_at", F.date_trunc("second", F.col(received_col)))
    )


def accepted_transactions(requests: DataFrame) -> DataFrame:
    """Accepted requests with defaults applied, without ids."""
    classified = classify_requests(requests, keep_body=False).filter(F.col("accepted"))
    return apply_defaults(classified.drop("reason", "accepted", "readable"))
