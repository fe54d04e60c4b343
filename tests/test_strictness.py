"""Inputs at the edge of the rules: trailing text, exact digits, long lines, old files."""

import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.functions.text import date_from_text
from cardflow.operators.graph import connected_components
from cardflow.operators.ledger import numbered_suffix
from cardflow.operators.requests import parse_body
from cardflow.plans.requests import ingest_requests
from cardflow.sources.access_logs import classify_access_lines
from cardflow.sources.requests import read_requests

REST = '"account_id":"A-1","currency":"EUR","transaction_type":"deposit","description":null'


def test_only_one_whole_object_is_readable(spark):
    good = '{"amount":1,%s}' % REST
    bodies = [good, f" {good}\n", f"{good} {good}", good + " junk }", good + "]", good + "],[" + good, good + "," + good]
    df = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    assert [r["readable"] for r in parse_body(df).orderBy("n").collect()] == [True, True] + [False] * 5


def test_amounts_with_an_exponent_keep_every_digit(spark):
    df = spark.createDataFrame([('{"amount":123456789012345678e-2,%s}' % REST,)], "body string")
    assert parse_body(df).first()["amount"] == Decimal("1234567890123456.78")


def test_filters_on_other_columns_pass_the_parse(spark, tmp_path):
    path = str(tmp_path / "requests")
    spark.sql("select 1L request_seq, timestamp'2024-01-01' received_at, '{}' body").write.parquet(path)
    df = parse_body(read_requests(spark, path)).filter("received_at > timestamp'2024-01-02'").select("amount")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(received_at" in plan and "request_seq" not in plan.split("ReadSchema")[1]


def test_patterns_end_with_the_text(spark):
    df = spark.createDataFrame([("user_5", "2024-01-19"), ("user_5\n", "2024-01-19\n")], "u string, d string")
    got = df.select(numbered_suffix(F.col("u"), "user_"), date_from_text(F.col("d")).cast("string")).collect()
    assert [tuple(r) for r in got] == [(5, "2024-01-19"), (None, None)]


def test_long_request_lines_and_odd_separators_parse(spark):
    # Made-up log lines.
    line = 'o b [19/Jan/2024:10:00:00 +0000] 1.1.1.1 - R1 REST.GET.OBJECT k "GET /%s" 200 - 10 10 1 1 "-" "agent%s"'
    df = spark.createDataFrame([("f", line % ("x" * 10_000, "")), ("f", line % ("x", "\u0085 y"))], "log_object string, line string")
    assert [r["reason"] for r in classify_access_lines(df).collect()] == [None, None]


def test_a_second_batch_continues_the_ids(spark, tmp_path):
    body = '{"amount":1,%s}' % REST
    df = spark.range(3).select(F.col("id").alias("request_seq"), F.current_timestamp().alias("received_at"), F.lit(body).alias("body"))
    for _ in range(2):
        table = ingest_requests(spark, df, str(tmp_path / "out"))
    assert sorted(r["id"] for r in table.collect()) == [1, 2, 3, 4, 5, 6]


def test_streams_read_files_with_old_times(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for n, age in enumerate((0, 10 * 86_400)):
        spark.sql(f"select {n}L request_seq, current_timestamp() received_at, '' body").coalesce(1).write.mode("append").parquet(source)
        newest = max((os.path.join(source, f) for f in os.listdir(source) if f.endswith(".parquet")), key=os.path.getmtime)
        os.utime(newest, (time.time() - age,) * 2)
        query = read_requests(spark, source, streaming=True).writeStream.option("checkpointLocation", str(tmp_path / "ck"))
        query.trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == 2


def test_long_chains_are_one_component(spark):
    edges = spark.range(300).select(F.format_string("n%04d", "id").alias("src"), F.format_string("n%04d", F.col("id") + 1).alias("dst"))
    assert {(r["component"], r["component_size"]) for r in connected_components(edges).collect()} == {("n0000", 301)}
