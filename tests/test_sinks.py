import datetime as dt
import json

from pyspark.sql import functions as F

from cardflow.plans.requests import ingest_requests
from cardflow.schemas import TX_REQUESTS
from cardflow.session import fresh_dir
from cardflow.sources.requests import read_requests
from cardflow.sources.tables import read_table, table_path
from cardflow.sources.topic import read_topic, write_topic

UTC = dt.timezone.utc


def collect_stream(spark, stream, name):
    out, ck = fresh_dir(spark, name), fresh_dir(spark, "ck")
    stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck).trigger(
        availableNow=True
    ).start().awaitTermination()
    return spark.read.parquet(out)


def test_requests_read_as_a_stream_give_the_same_rows(spark, sf):
    batch = read_requests(spark, table_path(sf, "tx_requests"))
    src = fresh_dir(spark, "requests")
    batch.repartition(3).write.parquet(src)
    streamed = collect_stream(spark, read_requests(spark, src, streaming=True, max_files_per_trigger=1), "streamed")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_topic_read_as_a_stream_gives_the_same_rows(spark, sf):
    path = table_path(sf, "topic_log")
    src = fresh_dir(spark, "topic")
    spark.read.parquet(path).write.parquet(src)
    batch = read_topic(spark, path=src)
    streamed = collect_stream(spark, read_topic(spark, path=src, streaming=True), "streamed")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_file_transport_keeps_id_order_per_key(spark):
    msgs = spark.createDataFrame(
        [(i, f"A{i % 4}", json.dumps({"i": i})) for i in range(1, 200)], "id long, msg_key string, msg_value string"
    )
    transport = fresh_dir(spark, "transport")
    write_topic(msgs.repartition(5), "card_tx", transport)
    back = read_topic(spark, "card_tx", transport)
    per_key = {}
    for r in back.orderBy("kpartition", "koffset").collect():
        per_key.setdefault(r["msg_key"], []).append((r["kpartition"], json.loads(r["msg_value"])["i"]))
    for key, seen in per_key.items():
        assert len({p for p, _ in seen}) == 1
        assert [i for _, i in seen] == sorted(i for _, i in seen)


def test_ingest_writes_every_sink_and_accounts_for_every_request(spark, sf):
    root = fresh_dir(spark, "ingest")
    req = read_table(spark, sf, "tx_requests")
    table = ingest_requests(spark, req, root)
    n = table.count()
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert n + quarantined.count() == req.count()
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
    topic = read_topic(spark, "card_tx", f"{root}/topic")
    ids = {json.loads(r["msg_value"])["data"]["id"] for r in topic.collect()}
    assert ids == {r["id"] for r in table.collect()} and len(ids) == n
    raw = spark.read.json(f"{root}/raw/transactions")
    assert raw.count() == n
