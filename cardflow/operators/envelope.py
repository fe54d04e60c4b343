"""The create message a transaction travels as, and its recovery.

A message is ``{"action": "create", "data": {...}}`` with all eight fields
under ``data``, nulls written out, the amount as a number and ``created_at``
as ``YYYY-MM-DDTHH:MM:SSZ``.

Decoding is strict: the text must be one standard JSON object, ``action``
exactly ``create``, ``data`` an object whose ``id`` is a non-null JSON integer
and whose other members have their declared JSON types.  ``created_at`` is
read as UTC when it is an ISO date and time, else it is NULL.  Everything else
is a reject with a reason; rejects are left where they are (for example in the
archive), never repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.json import Member, json_object, kind, member, read_members, settle
from cardflow.functions.text import utc_timestamp_from_text
from cardflow.operators.split import first_failure, split

CREATE_ACTION = "create"

# Members under "data", in message order.
MESSAGE_MEMBERS = (
    Member("id", "integer"),
    Member("account_id", "string"),
    Member("amount", "number", "decimal(18,2)"),
    Member("currency", "string"),
    Member("transaction_type", "string"),
    Member("description", "string"),
    Member("created_at", "string"),
    Member("status", "string"),
)
TRANSACTION_FIELDS = tuple(m.name for m in MESSAGE_MEMBERS)

MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def envelope_value(tx: DataFrame | None = None) -> Column:
    """The JSON text of the create message for the transaction columns in scope."""
    data = F.struct(
        F.col("id").cast("bigint").alias("id"),
        F.col("account_id"),
        F.col("amount"),
        F.col("currency"),
        F.col("transaction_type"),
        F.col("description"),
        F.date_format(F.col("created_at"), MESSAGE_TIME_FORMAT).alias("created_at"),
        F.col("status"),
    )
    return F.to_json(F.struct(F.lit(CREATE_ACTION).alias("action"), data.alias("data")), {"ignoreNullFields": "false"})


def encode_envelope(tx: DataFrame) -> DataFrame:
    """``id, msg_key, msg_value`` per transaction; the key is the account id."""
    return tx.select(F.col("id"), F.col("account_id").alias("msg_key"), envelope_value().alias("msg_value"))


def classify_messages(messages: DataFrame, value_col: str, keep_text: bool = True) -> DataFrame:
    """Messages with the eight typed fields and ``reason`` (NULL when they decode).

    ``created_at`` becomes a UTC timestamp; other input columns are kept, the
    message text only when ``keep_text`` is true.
    """
    keep = [c for c in messages.columns if c not in TRANSACTION_FIELDS and (keep_text or c != value_col)]
    staged = messages.select(*keep, json_object(F.col(value_col)).alias("_v"), F.col(value_col).alias("_t"))
    staged = staged.select(
        *keep, "_v", "_t",
        member(F.col("_v"), "$.action").alias("_action"),
    )
    # Only an object has members; naming the type of a whole object lists all of them.
    is_data = member(F.col("_v"), "$.data.id").isNotNull() | kind(member(F.col("_v"), "$.data")).startswith("OBJECT")
    staged = staged.select(
        *keep, "_v", "_t",
        F.when(kind(F.col("_action")) == "STRING", F.try_variant_get(F.col("_action"), "$", "string")).alias("_act"),
        F.coalesce(is_data, F.lit(False)).alias("_data_ok"),
    )
    staged = read_members(staged, "_v", MESSAGE_MEMBERS, prefix="$.data", keep=keep + ["_v", "_act", "_data_ok"], text="_t")
    reason = first_failure(
        [
            ("unreadable message", F.col("_v").isNotNull()),
            ("action is not create", F.col("_act") == CREATE_ACTION),
            ("data is not an object", F.col("_data_ok")),
            ("member of wrong type", F.col("_members_ok")),
            ("missing id", F.col("id").isNotNull()),
        ]
    )
    return settle(
        staged.select(
            *keep,
            *[
                (utc_timestamp_from_text(F.col(n)) if n == "created_at" else F.col(n)).alias(n)
                for n in TRANSACTION_FIELDS
            ],
            reason.alias("reason"),
        ).select(
            *keep,
            *[F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n in TRANSACTION_FIELDS],
            "reason",
        ),
        [*TRANSACTION_FIELDS, "reason"],
    )


def decode_envelope(messages: DataFrame, value_col: str = "msg_value") -> tuple[DataFrame, DataFrame]:
    """``(ok, rejects)``: decoded transactions, and the other messages with a reason."""
    classified = classify_messages(messages, value_col)
    ok, rejects = split(classified)
    return ok, rejects.drop(*TRANSACTION_FIELDS)


def decoded(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Only the messages that decode, with their typed fields; the text is dropped."""
    classified = classify_messages(messages, value_col, keep_text=False)
    return classified.filter(F.col("reason").isNull()).drop("reason")
