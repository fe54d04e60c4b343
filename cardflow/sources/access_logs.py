"""Server access log lines of the bucket, parsed into typed access records.

Fields are separated by single spaces; the time is in brackets and the
request line, referrer and user agent are in double quotes, where a backslash
escapes a quote.  A line is readable when its first twelve fields are present
and well formed; ``-`` stands for NULL.  Parsing is one regular expression
evaluated in the JVM per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.json import settle
from cardflow.operators.split import split

# The first twelve fields of a line: owner, bucket, [time], remote IP,
# requester, request id, operation, key, "request line", HTTP status, error
# code, bytes sent; a space or the end of the line must follow.
LINE_PATTERN = (
    r'(?s)^(\S+) (\S+) \[([^\]]*)\] (\S+) (\S+) (\S+) (\S+) (\S+) "([^"\\]*+(?:\\.[^"\\]*+)*+)" (\S+) (\S+) (\S+)(?: |$)'
)
FIELDS = (
    "owner", "bucket", "time", "remote_ip", "requester", "request_id", "operation", "key",
    "request_line", "status", "error_code", "bytes_sent",
)
TIME_PATTERN = r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000\z"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
ROLE_PATTERN = r"^arn:aws:sts::[^:]*:assumed-role/([^/]+)/.+$"
LISTING = "REST.GET.BUCKET"

# The folder that log files are delivered to.
LOG_FOLDER = "access-logs"

# Operations and the action a grant names for them.
ACTIONS = (
    ("REST.PUT.OBJECT", "put"),
    ("REST.GET.OBJECT", "get"),
    ("REST.HEAD.OBJECT", "get"),
    ("REST.GET.BUCKET", "list"),
    ("REST.DELETE.OBJECT", "delete"),
)


def dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def percent_decode(c: Column) -> Column:
    """Decode %XX escapes only; a plus sign stays a plus sign.

    Text with a malformed escape is kept as it is rather than lost.
    """
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def action_of(operation: Column) -> Column:
    expr = None
    for op, action in ACTIONS:
        expr = F.when(operation == op, F.lit(action)) if expr is None else expr.when(operation == op, F.lit(action))
    return expr


def classify_access_lines(lines: DataFrame) -> DataFrame:
    """Typed access records with ``reason`` NULL for readable lines.

    The line pattern is matched once per line: the match is rewritten into
    its twelve groups joined by a separator and split into an array.
    """
    line = F.coalesce(F.col("line"), F.lit(""))
    sep = "\u0001"
    groups = sep.join(f"${i + 1}" for i in range(len(FIELDS)))
    whole = LINE_PATTERN[:-len("(?: |$)")] + "(?: .*)?$"
    parts = F.when(line.rlike(LINE_PATTERN), F.split(F.regexp_replace(line, whole, groups), sep))
    staged = settle(lines.select("log_object", "line", parts.alias("_p")), ["_p"])
    staged = staged.select(
        "log_object", "line", F.col("_p").isNotNull().alias("_m"),
        *[F.get("_p", F.lit(i)).alias(f"_{n}") for i, n in enumerate(FIELDS)],
    )
    ts = F.try_to_timestamp(F.col("_time"), F.lit(TIME_FORMAT))
    well_formed = (
        F.col("_m")
        & F.col("_time").rlike(TIME_PATTERN)
        & ts.isNotNull()
        & F.col("_status").rlike(r"^[0-9]+$")
        & F.col("_bytes_sent").rlike(r"^([0-9]+|-)$")
    )
    prefix_param = F.regexp_extract(F.col("_request_line"), r"[?&]prefix=([^& ]*)", 1)
    key = F.when(
        F.col("_operation") == LISTING, percent_decode(prefix_param)
    ).otherwise(percent_decode(dash_null(F.col("_key"))))
    requester = dash_null(F.col("_requester"))
    role = F.regexp_extract(requester, ROLE_PATTERN, 1)
    out = staged.select(
        "log_object",
        ts.alias("ts"),
        dash_null(F.col("_remote_ip")).alias("remote_ip"),
        requester.alias("requester"),
        F.when(role != "", role).alias("principal"),
        dash_null(F.col("_request_id")).alias("request_id"),
        dash_null(F.col("_operation")).alias("operation"),
        action_of(F.col("_operation")).alias("action"),
        key.alias("object_key"),
        F.col("_status").try_cast("int").alias("http_status"),
        dash_null(F.col("_error_code")).alias("error_code"),
        dash_null(F.col("_bytes_sent")).try_cast("bigint").alias("bytes_sent"),
        "line",
        F.when(~F.coalesce(well_formed, F.lit(False)), F.lit("unreadable line")).alias("reason"),
    )
    return settle(out)


def read_access_logs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)``; rejects keep ``log_object`` and the raw line."""
    ok, rejects = split(classify_access_lines(lines))
    return ok.drop("line"), rejects.select("log_object", "line", "reason")
