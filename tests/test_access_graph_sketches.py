import collections
import math

from pyspark.sql import functions as F

from cardflow.operators.audit import audit_access
from cardflow.operators.graph import connected_components
from cardflow.plans import topic, transactions
from cardflow.sources.access_logs import read_access_logs

# Made-up access-log lines in the public server access log layout.
LINES = [
    'own bkt [19/Jan/2024:10:00:38 +0000] 192.0.2.3 arn:aws:sts::111122223333:assumed-role/consumer/s1 R1 REST.PUT.OBJECT archive/a%20b.json "PUT /archive/a%20b.json HTTP/1.1" 200 - - 512 20 10 "-" "agent \\"q\\" 1.0" -',
    'own bkt [19/Jan/2024:10:00:39 +0000] 192.0.2.3 arn:aws:sts::111122223333:assumed-role/producer/s1 R2 REST.PUT.OBJECT archive/x.json "PUT /archive/x.json HTTP/1.1" 403 AccessDenied 243 - 10 5 "-" "agent" -',
    'own bkt [19/Jan/2024:10:00:40 +0000] 192.0.2.3 arn:aws:sts::111122223333:assumed-role/etl/s1 R3 REST.GET.BUCKET - "GET /?list-type=2&prefix=archive%2F HTTP/1.1" 200 - 900 - 10 5 "-" "agent" -',
    'own bkt [19/Jan/2024:10:00:41 +0000] 192.0.2.3 - R4 REST.GET.OBJECT transactions/t.json "GET /transactions/t.json HTTP/1.1" 200 - 10 10 1 1 "-" "agent" -',
    "own bkt [19/Jan/2024:10:00:4",
    "",
]
GRANTS = [("producer", "put", "transactions/"), ("consumer", "put", "archive/"), ("etl", "list", "")]


def test_access_log_parsing_and_audit(spark):
    df = spark.createDataFrame([("access-logs/f1", l) for l in LINES], "log_object string, line string")
    records, rejects = read_access_logs(df)
    got = {r["request_id"]: r for r in records.collect()}
    assert set(got) == {"R1", "R2", "R3", "R4"}
    assert rejects.count() == 2
    assert got["R1"]["object_key"] == "archive/a b.json" and got["R1"]["principal"] == "consumer"
    assert got["R2"]["error_code"] == "AccessDenied" and got["R2"]["http_status"] == 403
    assert got["R3"]["action"] == "list" and got["R3"]["object_key"] == "archive/"
    assert got["R4"]["principal"] is None and got["R4"]["requester"] is None
    grants = spark.createDataFrame(GRANTS, "principal string, action string, prefix string")
    assert {r["request_id"] for r in audit_access(records, grants).collect()} == {"R2", "R4"}


def test_components_match_union_find(spark):
    edges = [("a", "x"), ("b", "x"), ("c", "y"), ("d", "z"), ("d", "y"), ("a", "x")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(df).collect()}
    assert got["x"] == ("a", 3) and got["b"] == ("a", 3)
    assert got["z"] == ("c", 4) and got["y"] == ("c", 4)


def test_sketch_tolerances(spark, sf):
    from cardflow.operators.envelope import decoded
    from cardflow.operators.requests import accepted_transactions
    from cardflow.sources.tables import read_table

    dec = decoded(read_table(spark, sf, "topic_log")).collect()
    exact = collections.defaultdict(set)
    for r in dec:
        if r["created_at"] is not None and r["account_id"] is not None:
            exact[r["created_at"].date()].add(r["account_id"])
    est = {r["dt"]: r["accounts_estimate"] for r in topic.approx_distinct_accounts_daily_job(spark, sf).collect()}
    for d, s in exact.items():
        assert abs(est[d] - len(s)) <= 0.05 * len(s)
    counts = collections.Counter(r["account_id"] for r in dec)
    total = sum(counts.values())
    hh = {r["account_id"]: r["est_records"] for r in topic.heavy_hitter_accounts_job(spark, sf).collect()}
    for a, n in counts.items():
        if a is not None and n >= 0.01 * total:
            assert abs(hh[a] - n) <= 0.05 * n
    assert all(counts[a] >= 0.005 * total for a in hh)
    tx = accepted_transactions(read_table(spark, sf, "tx_requests")).collect()
    groups = collections.defaultdict(list)
    for r in tx:
        groups[(r["transaction_type"], r["currency"])].append(float(r["amount"]))
    for r in transactions.amount_quantiles_by_type_job(spark, sf).collect():
        v = sorted(groups[(r["transaction_type"], r["currency"])])
        n = len(v)
        assert r["n"] == n
        for q, p in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_keys_keep_plus_signs_and_malformed_escapes(spark):
    # Made-up access-log lines.
    lines = [
        'own bkt [19/Jan/2024:10:00:38 +0000] 192.0.2.3 - R1 REST.GET.OBJECT a+b%20c.json "GET /a+b%20c.json HTTP/1.1" 200 - 1 1 1 1 "-" "x" -',
        'own bkt [19/Jan/2024:10:00:38 +0000] 192.0.2.3 - R2 REST.GET.OBJECT d%2x.json "GET /d%2x.json HTTP/1.1" 200 - 1 1 1 1 "-" "x" -',
    ]
    df = spark.createDataFrame([("access-logs/f", l) for l in lines], "log_object string, line string")
    records, _ = read_access_logs(df)
    got = {r["request_id"]: r["object_key"] for r in records.collect()}
    assert got == {"R1": "a+b c.json", "R2": "d%2x.json"}
