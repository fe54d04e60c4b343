import datetime as dt

from cardflow.operators.storage import snapshot_as_of, storage_tiers
from cardflow.operators.topic import apply_retention, assign_batches

UTC = dt.timezone.utc
VERSIONS = "object_key string, version_id string, modified_at timestamp, size_bytes long, is_delete_marker boolean"


def test_tier_boundaries(spark):
    as_of = dt.datetime(2024, 4, 1, tzinfo=UTC)
    ages = [29, 30, 89, 90, 364, 365]
    rows = [(f"k{a}", "v", as_of - dt.timedelta(days=a, hours=-1), 1, False) for a in ages]
    got = {r["age_days"]: r["storage_class"] for r in storage_tiers(spark.createDataFrame(rows, VERSIONS), "2024-04-01T00:00:00Z").collect()}
    assert got == {29: "STANDARD", 30: "STANDARD_IA", 89: "STANDARD_IA", 90: "GLACIER", 364: "GLACIER", 365: "DEEP_ARCHIVE"}


def test_put_delete_put(spark):
    t = lambda d: dt.datetime(2024, 1, d, tzinfo=UTC)
    rows = [("a", "v1", t(1), 10, False), ("a", "v2", t(2), None, True), ("a", "v3", t(3), 30, False),
            ("b", "x1", t(1), 5, False), ("b", "x2", t(1), 6, False)]
    df = spark.createDataFrame(rows, VERSIONS)
    present = lambda as_of: {r["object_key"]: r["version_id"] for r in snapshot_as_of(df, as_of).collect()}
    assert present("2024-01-01T12:00:00Z") == {"a": "v1", "b": "x2"}
    assert present("2024-01-02T12:00:00Z") == {"b": "x2"}
    assert present("2024-01-03T12:00:00Z") == {"a": "v3", "b": "x2"}


RECORDS = "topic string, kpartition int, koffset long, msg_key string, msg_value string, broker_ts timestamp"


def test_batches_cut_by_count_and_time(spark):
    base = dt.datetime(2024, 7, 21, 12, 34, 30, tzinfo=UTC)
    rows = [("t", 1, i, "k", "v", base + dt.timedelta(milliseconds=i)) for i in range(101)]
    rows += [("t", 2, i, "k", "v", base + dt.timedelta(milliseconds=i)) for i in range(100)]
    rows += [("t", 0, 0, "k", "v", dt.datetime(2024, 7, 21, 12, 35, 0, tzinfo=UTC))]
    got = assign_batches(spark.createDataFrame(rows, RECORDS)).collect()
    names = {(r["kpartition"], r["chunk"]) for r in got}
    assert names == {(1, 0), (1, 1), (2, 0), (0, 0)}
    last = [r for r in got if r["kpartition"] == 0][0]
    assert last["batch_name"] == "transactions_2024-07-21-12-35-30.json"


def test_retention_limits_are_inclusive(spark):
    as_of = dt.datetime(2024, 1, 31, tzinfo=UTC)
    rows = [("t", 0, 1, "k", "x" * 10, as_of - dt.timedelta(hours=24)),
            ("t", 0, 2, "k", "x" * 10, as_of - dt.timedelta(hours=24, seconds=1)),
            ("t", 1, 1, "k", "x" * 10, as_of), ("t", 1, 2, "k", "x" * 10, as_of),
            ("t", 1, 3, "k", "x" * 10, as_of + dt.timedelta(seconds=1))]
    kept = apply_retention(spark.createDataFrame(rows, RECORDS), "2024-01-31T00:00:00Z", hours=24, max_bytes=20)
    got = {(r["kpartition"], r["koffset"]) for r in kept.collect()}
    assert got == {(0, 1), (1, 1), (1, 2)}


def test_retention_blocks_do_not_change_the_result(spark, sf):
    from cardflow.sources.tables import read_table

    records = read_table(spark, sf, "topic_log")
    args = ("2024-03-31T00:00:00Z", 24 * 30, 200_000)
    one = {tuple(r) for r in apply_retention(records, *args).collect()}
    many = {tuple(r) for r in apply_retention(records, *args, offsets_per_block=7).collect()}
    assert one == many and len(one) > 0
