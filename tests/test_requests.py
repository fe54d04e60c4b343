import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.operators.envelope import decode_envelope, encode_envelope
from cardflow.operators.ids import assign_ids
from cardflow.operators.requests import accepted_transactions, classify_requests, parse_body
from cardflow.operators.topic import assign_batches
from cardflow.schemas import TX_REQUESTS

UTC = dt.timezone.utc


def requests(spark, bodies, start=dt.datetime(2024, 5, 2, 9, 14, 8, tzinfo=UTC)):
    rows = [(i + 1, start + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TX_REQUESTS)


def by_seq(df):
    return {r["request_seq"]: r for r in df.collect()}


def test_unreadable_bodies_are_rejected(spark):
    bodies = [
        "",
        None,
        '{"account_id": "A", "amount": 1',
        '[{"account_id": "A", "amount": 1, "transaction_type": "deposit"}]',
        '{"account_id": "A", "amount": "x", "transaction_type": "deposit"}',
        '{"account_id": "A", "amount": "12.50", "transaction_type": "deposit"}',
        '{"account_id": "A",  // note\n"amount": 1, "transaction_type": "deposit"}',
        "account_id=A&amount=5",
        '{"account_id": 17, "amount": 1, "transaction_type": "deposit"}',
        '{"account_id": "A", "amount": 1, "transaction_type": "deposit"} trailing',
        '{"account_id": "A", "amount": 123456789012345678, "transaction_type": "deposit"}',
    ]
    got = by_seq(parse_body(requests(spark, bodies)))
    assert [got[i + 1]["readable"] for i in range(len(bodies))] == [False] * len(bodies)
    assert all(got[i + 1]["account_id"] is None for i in range(len(bodies)))


def test_amounts_keep_every_digit_and_round_half_away_from_zero(spark):
    bodies = [
        '{"account_id": "A", "amount": 1234567890123456.78, "transaction_type": "deposit"}',
        '{"account_id": "A", "amount": 1.005, "transaction_type": "deposit"}',
        '{"account_id": "A", "amount": -1.005, "transaction_type": "deposit"}',
        '{"account_id": "A", "amount": 724.5e2, "transaction_type": "deposit"}',
        '{\n  "transaction_type": "deposit",\n  "amount": 0,\n  "account_id": "A",\n  "extra": [1, 2]\n}',
    ]
    got = by_seq(parse_body(requests(spark, bodies)))
    assert got[1]["amount"] == Decimal("1234567890123456.78")
    assert got[2]["amount"] == Decimal("1.01")
    assert got[3]["amount"] == Decimal("-1.01")
    assert got[4]["amount"] == Decimal("72450.00")
    assert got[5]["readable"] and got[5]["amount"] == Decimal("0.00")


def test_admission_rules(spark):
    bodies = [
        '{"account_id": "A", "amount": 1, "transaction_type": "refund"}',
        '{"account_id": "A", "amount": 1, "transaction_type": "Deposit"}',
        '{"account_id": "A", "amount": 1, "transaction_type": null}',
        '{"account_id": "A", "amount": 1, "transaction_type": "withdraw "}',
        '{"amount": 1, "transaction_type": "deposit"}',
        '{"account_id": "A", "transaction_type": "deposit"}',
        '{"account_id": "A", "amount": 0, "transaction_type": "deposit"}',
        '{"account_id": " acc-1", "amount": -5, "transaction_type": "transfer", "currency": "usd"}',
    ]
    got = by_seq(classify_requests(requests(spark, bodies)))
    assert [got[i]["accepted"] for i in range(1, 9)] == [False] * 6 + [True, True]
    assert got[5]["reason"] == "missing account_id"
    assert got[1]["reason"] == "invalid transaction_type"
    tx = by_seq(accepted_transactions(requests(spark, bodies)))
    assert tx[8]["currency"] == "usd" and tx[8]["account_id"] == " acc-1"
    assert tx[7]["currency"] == "USD" and tx[7]["status"] == "pending"


def test_sample_request_gives_sample_message_and_batch_name(spark):
    body = json.dumps(
        {"account_id": "CARD-77", "amount": 18.4, "currency": "USD", "transaction_type": "deposit",
         "description": "Обід у місті"},
        ensure_ascii=False,
    )
    tx = accepted_transactions(requests(spark, [body]))
    tx = assign_ids(tx, "request_seq", start=9001)
    msg = encode_envelope(tx).collect()[0]
    value = json.loads(msg["msg_value"])
    assert msg["msg_key"] == "CARD-77"
    assert value == {
        "action": "create",
        "data": {"id": 9001, "account_id": "CARD-77", "amount": 18.4, "currency": "USD",
                 "transaction_type": "deposit", "description": "Обід у місті",
                 "created_at": "2024-05-02T09:14:08Z", "status": "pending"},
    }
    records = msg_records(spark, [(0, 0, dt.datetime(2024, 5, 2, 9, 14, 8, tzinfo=UTC))])
    assert assign_batches(records).collect()[0]["batch_name"] == "transactions_2024-05-02-09-14-30.json"


def msg_records(spark, positions):
    rows = [("card_tx", p, o, "k", "{}", ts) for p, o, ts in positions]
    return spark.createDataFrame(rows, "topic string, kpartition int, koffset long, msg_key string, msg_value string, broker_ts timestamp")


def test_round_trip_keeps_text(spark):
    bodies = [
        '{"account_id": "A", "amount": 1, "transaction_type": "deposit", "description": null}',
        '{"account_id": "A", "amount": 2, "transaction_type": "deposit", "description": "кава \\u2615 🍕"}',
        '{"account_id": "A", "amount": 3, "transaction_type": "deposit", "description": "line\\nbreak\\ttab"}',
    ]
    tx = assign_ids(accepted_transactions(requests(spark, bodies)), "request_seq")
    ok, rejects = decode_envelope(encode_envelope(tx))
    assert rejects.count() == 0
    back = {r["id"]: r for r in ok.collect()}
    orig = {r["id"]: r for r in tx.collect()}
    for i, r in orig.items():
        for c in ("account_id", "amount", "currency", "transaction_type", "description", "created_at", "status"):
            assert back[i][c] == r[c]


def test_decode_rejects_other_actions_and_missing_ids(spark):
    lines = [
        '{"action": "update", "data": {"id": 1}}',
        '{"action": "create", "data": {"account_id": "A"}}',
        '{"action": "create", "data": {"id": null}}',
        '{"action": "create", "data": {"id": "7"}}',
        '{"action": "create", "data": {"id": 7, "amount": "1.00"}}',
        '{"action": "create", "data": "x"}',
        "",
        '{"action": "create", "data": {"id": 8, "created_at": "2024-01-07 09:06:14"}}',
        '{"action": "create", "data": {"id": 9, "created_at": "2024-02-30T00:00:00Z"}}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "n int, msg_value string")
    ok, rejects = decode_envelope(df)
    got = {r["id"]: r for r in ok.select("id", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("c")).collect()}
    assert set(got) == {8, 9}
    assert got[8]["c"] == "2024-01-07 09:06:14"
    assert got[9]["c"] is None
    assert rejects.count() == 7


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"), F.lit("x").alias("v"))
    one = {r["seq"]: r["id"] for r in assign_ids(df.coalesce(1), "seq", start=1).collect()}
    seven = {r["seq"]: r["id"] for r in assign_ids(df.repartition(7), "seq", start=1, ranges=5).collect()}
    assert one == seven
    assert sorted(one.values()) == list(range(1, 5001))
    assert [one[s] for s in sorted(one)] == list(range(1, 5001))


def test_parse_matches_python_json_on_stored_requests(spark, sf):
    from tests.rules import parse_request

    from cardflow.sources.tables import read_table

    rows = parse_body(read_table(spark, sf, "tx_requests")).collect()
    bodies = {r["request_seq"]: r for r in read_table(spark, sf, "tx_requests").collect()}
    for r in rows:
        expected = parse_request(bodies[r["request_seq"]]["body"])
        assert r["readable"] == (expected is not None)
        if expected is not None:
            for k, v in expected.items():
                assert r[k] == v
