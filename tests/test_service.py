"""The service from landed requests to aggregates, and what can be rebuilt or reviewed from its stores."""

import datetime as dt
import json

import pytest

from cardflow.operators.audit import grant_usage
from cardflow.operators.ledger import duplicate_ids
from cardflow.schemas import LEDGER_EVENTS, TX_REQUESTS

START = dt.datetime(2024, 2, 5, 23, tzinfo=dt.timezone.utc)


def requests(spark, numbers):
    """Requests made up for the tests; every fifth is refused, and many bodies repeat."""
    rows = []
    for i in numbers:
        body = {"account_id": f"A{i % 3}", "amount": i % 7 + 0.5, "transaction_type": "refund" if i % 5 == 0 else "deposit"}
        rows.append((i, START + dt.timedelta(minutes=i), json.dumps(body)))
    return spark.createDataFrame(rows, TX_REQUESTS)


def totals(df):
    return sorted((str(r["dt"]), r["currency"], r["transaction_type"], r["tx_count"], str(r["total_amount"])) for r in df.collect())


def message(i, status, created="2024-01-01T10:00:00Z"):
    data = {"id": i, "account_id": "A", "amount": 1.5, "currency": "USD", "transaction_type": "deposit", "description": "x", "created_at": created, "status": status}
    return json.dumps({"action": "create", "data": data})


def test_grant_usage_equals_brute_force(spark):
    times = [START + dt.timedelta(hours=i) for i in range(40)]
    keys = ["archive/a", "archive", "Archive/a", "", None, "transactions/é", "transactions/é/1"]
    accesses = [(f"role{i % 3}" if i % 7 else None, ("get", "put", None)[i % 3 if i % 4 else 0], t, keys[i % len(keys)]) for i, t in enumerate(times)]
    grants = [(f"role{r}", action, prefix) for r in range(3) for action in ("get", "put") for prefix in ("", "archive/", "transactions/é", "nothing/")]
    records = spark.createDataFrame(accesses, "principal string, action string, ts timestamp, object_key string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in grant_usage(records, spark.createDataFrame(grants, "principal string, action string, prefix string")).collect()}
    for grant in grants:
        used = [t for who, action, t, key in accesses if (who, action) == grant[:2] and key is not None and key.startswith(grant[2])]
        n, first, last = found.pop(grant)
        assert n == len(used)
        assert [x and x.astimezone(dt.timezone.utc) for x in (first, last)] == [min(used, default=None), max(used, default=None)]
    assert not found


def test_duplicate_ledger_ids(spark):
    def row(seq, id_, state="active"):
        return seq, id_, "transaction", "user_1", "merchant_1", "2024-01-01", "1.00", state

    rows = [row(1, 5, "lost"), row(2, 5), row(3, 5), row(4, 5), row(5, 6), row(6, None), row(7, None), row(8, 7, "lost"), row(9, 7, "gone"), row(10, 8), row(11, 8, None)]
    summary, skipped = duplicate_ids(spark.createDataFrame(rows, LEDGER_EVENTS))
    assert {tuple(r) for r in summary.collect()} == {(5, 4, 1, 2, 2), (7, 2, 2, None, 0), (8, 2, 0, 10, 1)}
    assert sorted(r["feed_seq"] for r in skipped.collect()) == [3, 4, 11]
