"""The fraud model on accounts and transactions made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.operators.fraud import account_history
from cardflow.operators.fraud_model import learn_surprise, surprise

START = dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc)
SCHEMA = "id long, account_id string, currency string, amount decimal(18,2), created_at timestamp"


def test_odd_transactions_rank_above_ordinary_ones_on_new_days(spark):
    draw, rows = random.Random(1), []
    for account in range(40):
        for day in range(30):
            at = START + dt.timedelta(days=day, seconds=draw.randrange(36_000))
            rows.append((len(rows), f"A{account}", "USD", Decimal(draw.randrange(1000, 6000)) / 100, at))
    ordinary = len(rows)
    # On the last days two accounts pay far more than usual, and one pays ten times within a minute.
    for account in (3, 4):
        rows.append((len(rows), f"A{account}", "USD", Decimal(90_000), START + dt.timedelta(days=27, hours=12)))
    for i in range(10):
        rows.append((len(rows), "A5", "USD", Decimal(2500 + i), START + dt.timedelta(days=28, hours=12, seconds=6 * i)))
    history = account_history(spark.createDataFrame(rows, SCHEMA)).checkpoint()
    cut = F.lit("2024-01-25").cast("date")
    scored = surprise(history.filter(F.col("dt") >= cut), learn_surprise(history.filter(F.col("dt") < cut)))
    scores = {r["id"]: r["score"] for r in scored.collect()}
    odd = [s for i, s in scores.items() if i >= ordinary]
    usual = sorted(s for i, s in scores.items() if i < ordinary)
    assert len(odd) == 12 and len(usual) > 200
    assert min(odd) > usual[int(0.98 * len(usual))]


def test_nothing_to_learn_from(spark):
    none = account_history(spark.createDataFrame([], SCHEMA))
    one = account_history(spark.createDataFrame([(1, "A", None, None, START)], SCHEMA))
    assert [r["score"] for r in surprise(one, learn_surprise(none)).collect()] == [0.0]
    assert surprise(none, learn_surprise(one)).count() == 0
