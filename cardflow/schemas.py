"""Declared schemas of every dataset the engine reads or writes.

Schemas are always declared, never inferred, so that a dirty input cannot
change the type of a column.  Money is ``decimal`` end to end.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


MONEY = DecimalType(18, 2)
ORDER_MONEY = DecimalType(10, 2)

# Landed HTTP requests: the raw body as received.
TX_REQUESTS = _schema(("request_seq", LongType()), ("received_at", TimestampType()), ("body", StringType()))

# Records of the transaction topic as a consumer reads them.
TOPIC_LOG = _schema(
    ("topic", StringType()),
    ("kpartition", IntegerType()),
    ("koffset", LongType()),
    ("msg_key", StringType()),
    ("msg_value", StringType()),
    ("broker_ts", TimestampType()),
)

# Lines of archived batch files.
ARCHIVE_LINES = _schema(("object_key", StringType()), ("line_no", IntegerType()), ("line", StringType()))

# Incoming rows for the ledger table, all text.
LEDGER_EVENTS = _schema(
    ("feed_seq", LongType()),
    ("id", LongType()),
    ("type", StringType()),
    ("team_1", StringType()),
    ("team_2", StringType()),
    ("event_date", StringType()),
    ("score", StringType()),
    ("state", StringType()),
)

# The stored order table.
SHOP_ORDERS = _schema(
    ("id", LongType()),
    ("order_date", DateType()),
    ("order_status_name", StringType()),
    ("amount", ORDER_MONEY),
    ("customer_id", IntegerType()),
)

# New order rows as text.
ORDER_FEED = _schema(
    ("feed_seq", LongType()),
    ("id", LongType()),
    ("order_date", StringType()),
    ("order_status_name", StringType()),
    ("amount", StringType()),
    ("customer_id", StringType()),
)

# Inventory of the versioned bucket.
OBJECT_VERSIONS = _schema(
    ("object_key", StringType()),
    ("version_id", StringType()),
    ("modified_at", TimestampType()),
    ("size_bytes", LongType()),
    ("is_delete_marker", BooleanType()),
)

# Server access log of the bucket, one raw line per row.
ACCESS_LOG_LINES = _schema(("log_object", StringType()), ("line", StringType()))

# What each role may do: an access is allowed when principal and action match
# and the key starts with the prefix.
ROLE_GRANTS = _schema(("principal", StringType()), ("action", StringType()), ("prefix", StringType()))

# A validated, numbered transaction: the transactions table and the payload of
# a create message.
TRANSACTION = _schema(
    ("id", LongType()),
    ("account_id", StringType()),
    ("amount", MONEY),
    ("currency", StringType()),
    ("transaction_type", StringType()),
    ("description", StringType()),
    ("created_at", TimestampType()),
    ("status", StringType()),
)

# Daily transaction aggregates.
TRANSACTION_TOTALS = _schema(
    ("dt", DateType()),
    ("currency", StringType()),
    ("transaction_type", StringType()),
    ("status", StringType()),
    ("tx_count", LongType()),
    ("total_amount", DecimalType(28, 2)),
)

TABLE_SCHEMAS = {
    "tx_requests": TX_REQUESTS,
    "topic_log": TOPIC_LOG,
    "archive_lines": ARCHIVE_LINES,
    "ledger_events": LEDGER_EVENTS,
    "shop_orders": SHOP_ORDERS,
    "order_feed": ORDER_FEED,
    "object_versions": OBJECT_VERSIONS,
    "access_log_lines": ACCESS_LOG_LINES,
    "role_grants": ROLE_GRANTS,
}
