import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.operators.aggregates import order_status_stats
from cardflow.operators.constraints import enforce_check, enforce_types
from cardflow.operators.ledger import LEDGER_SPEC, state_check

FEED = "feed_seq long, id long, order_date string, order_status_name string, amount string, customer_id string"
SALE = "id long, order_date date, order_status_name string, amount decimal(10,2), customer_id int"

# Sales made up for the tests.
SEED = [
    (2, dt.date(2024, 3, 6), "cancelled", Decimal("19.99"), 17),
    (1, dt.date(2024, 3, 7), "completed", Decimal("8.40"), 23),
    (3, dt.date(2024, 3, 6), "completed", Decimal("310.00"), 17),
    (4, dt.date(2024, 3, 7), "pending", Decimal("42.10"), 5),
    (5, dt.date(2024, 3, 7), "completed", Decimal("0.75"), 61),
]


def feed(spark, rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], FEED)


def test_varchar_limits_and_state_check(spark):
    rows = [(1, None, "transaction", "u", "m", "2024-01-19", "1", "a" * 51),
            (2, None, "transaction", "u", "m", "2024-01-19", "1", "a" * 50 + " "),
            (3, None, "transaction", "u", "m", "2024-01-19", "1", None),
            (4, None, "transaction", "u", "m", "2024-01-19", "1", "failed"),
            (5, None, "transaction", "u", "m", "2024-01-19", "1", "Finished")]
    df = spark.createDataFrame(rows, "feed_seq long, id long, type string, team_1 string, team_2 string, event_date string, score string, state string")
    ok, rejects = enforce_types(df, LEDGER_SPEC)
    assert {r["feed_seq"] for r in rejects.collect()} == {1}
    assert {r["feed_seq"]: r["state"] for r in ok.collect()}[2] == "a" * 50
    passed, failed = enforce_check(df, "check_state", state_check())
    assert {r["feed_seq"] for r in passed.collect()} == {3}
    assert {r["feed_seq"]: r["reason"] for r in failed.collect()}[4] == "check_state"


def test_order_status_stats_of_seed_sales(spark):
    sale = spark.createDataFrame(SEED + [(6, None, "completed", None, 1), (7, dt.date(2024, 3, 6), None, None, 1)], SALE)
    got = sorted(tuple(r) for r in order_status_stats(sale).collect())
    assert got == [
        (dt.date(2024, 3, 6), "cancelled", 1),
        (dt.date(2024, 3, 6), "completed", 1),
        (dt.date(2024, 3, 7), "completed", 2),
        (dt.date(2024, 3, 7), "pending", 1),
    ]
