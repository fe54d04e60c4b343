"""Text files listed, read and taken up by tasks."""

import datetime as dt

from cardflow.operators.ids import assign_ids
from cardflow.plans.topic import archive_topic
from cardflow.schemas import TOPIC_LOG
from cardflow.session import fresh_dir
from cardflow.streaming.arrivals import take_files

FILES = "object_key string, position int, line string"


def test_archived_topic_is_not_broadcast(spark):
    record = ("card_tx", 0, 1, None, "x", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    archived = archive_topic(spark.createDataFrame([record], TOPIC_LOG), fresh_dir(spark, "files"))
    assert archived.count() == 1
    assert "Broadcast" not in archived._jdf.queryExecution().executedPlan().toString()


def test_numbered_rows_lie_in_many_parts(spark):
    numbered = assign_ids(spark.range(250_000).withColumnRenamed("id", "n"), "n", rows=250_000)
    assert numbered.filter("id <> n + 1").isEmpty()
    assert numbered.rdd.getNumPartitions() == 3


def test_a_repeated_batch_gets_its_own_files_again(spark):
    log = fresh_dir(spark, "taken")

    def take(names, batch_id):
        files = spark.createDataFrame([(n,) for n in names], "object_key string")
        return sorted(r["object_key"] for r in take_files(spark, files, log, batch_id).collect())

    assert take("ab", 0) == ["a", "b"]
    assert take("abc", 0) == ["a", "b"]
    assert take("abc", 1) == ["c"]
    assert take("abc", 2) == []
    assert take("abcd", 2) == ["d"]
