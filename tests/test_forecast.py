import datetime as dt
from decimal import Decimal

from cardflow.operators.forecast import daily_volume_forecast


def test_forecast_extends_a_linear_history(spark):
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), "USD", 10 + 2 * i, Decimal(100 + 5 * i)) for i in range(56)]
    daily = spark.createDataFrame(rows, "dt date, currency string, tx_count long, total_amount decimal(28,2)")
    got = {r["dt"]: r for r in daily_volume_forecast(daily, horizon=7).collect()}
    assert sorted(got) == [start + dt.timedelta(days=56 + i) for i in range(7)]
    for i in range(7):
        r = got[start + dt.timedelta(days=56 + i)]
        assert abs(r["tx_count_forecast"] - (10 + 2 * (56 + i))) < 1e-6
        assert abs(r["amount_forecast"] - (100 + 5 * (56 + i))) < 1e-6
        assert abs(r["weekday_factor"] - 1.0) < 1e-9


def test_forecast_covers_every_currency_and_is_never_negative(spark, sf):
    from cardflow.plans.topic import daily_volume_forecast_job

    out = daily_volume_forecast_job(spark, sf, horizon=5).collect()
    per = {}
    for r in out:
        per.setdefault(r["currency"], []).append(r)
        assert r["tx_count_forecast"] >= 0 and r["amount_forecast"] >= 0
    assert all(len(v) == 5 for v in per.values()) and per


def test_rare_currencies_count_empty_days_and_share_the_start(spark):
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), "USD", 10, Decimal(100)) for i in range(28)]
    rows += [(start + dt.timedelta(days=i), "PLN", 7, Decimal(70)) for i in (0, 7, 14)]
    daily = spark.createDataFrame(rows, "dt date, currency string, tx_count long, total_amount decimal(28,2)")
    got = daily_volume_forecast(daily, horizon=7).collect()
    days = {c: sorted(r["dt"] for r in got if r["currency"] == c) for c in ("USD", "PLN")}
    assert days["USD"] == days["PLN"] == [start + dt.timedelta(days=28 + i) for i in range(7)]
    assert sum(r["tx_count_forecast"] for r in got if r["currency"] == "PLN") < 7
