import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardflow.operators.aggregates import transaction_totals
from cardflow.operators.requests import accepted_transactions, classify_requests, parse_body
from cardflow.schemas import TX_REQUESTS
from cardflow.sources.tables import read_table
from tests.rules import parse_request

UTC = dt.timezone.utc

texts = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["deposit", "withdraw", "transfer", "Deposit", "USD", "usd"]))
amounts = st.one_of(
    st.none(),
    st.integers(min_value=-10**19, max_value=10**19),
    st.decimals(min_value=Decimal("-1e17"), max_value=Decimal("1e17"), places=3, allow_nan=False),
    st.text(max_size=4),
    st.booleans(),
)
members = st.fixed_dictionaries(
    {},
    optional={"account_id": st.one_of(texts, st.integers()), "amount": amounts, "currency": texts,
              "transaction_type": texts, "description": texts, "extra": st.integers()},
)


def body_text(m):
    parts = []
    for k, v in m.items():
        value = str(v) if isinstance(v, Decimal) else json.dumps(v, ensure_ascii=False)
        parts.append(f"{json.dumps(k)}: {value}")
    return "{" + ", ".join(parts) + "}"


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(members, min_size=50, max_size=80))
def test_parse_agrees_with_plain_python_rules(spark, bodies):
    texts_ = [body_text(m) for m in bodies]
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(i, t, b) for i, b in enumerate(texts_)], TX_REQUESTS)
    got = {r["request_seq"]: r for r in parse_body(df).collect()}
    for i, b in enumerate(texts_):
        expected = parse_request(b)
        assert got[i]["readable"] == (expected is not None), b
        if expected is not None:
            assert {k: got[i][k] for k in expected} == expected, b


def test_accepted_plus_rejected_is_the_input(spark, sf):
    req = read_table(spark, sf, "tx_requests")
    c = classify_requests(req)
    assert c.filter("accepted").count() + c.filter("not accepted").count() == req.count()
    assert c.filter("accepted is null").count() == 0


def test_partitioning_changes_nothing(spark, sf):
    req = read_table(spark, sf, "tx_requests")
    one = sorted(map(tuple, transaction_totals(accepted_transactions(req.coalesce(1))).collect()), key=repr)
    many = sorted(map(tuple, transaction_totals(accepted_transactions(req.repartition(7))).collect()), key=repr)
    assert one == many
