"""The transactions table rebuilt from the messages that carried its rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.envelope import TRANSACTION_FIELDS, classify_messages
from cardflow.operators.refresh import id_block, winners
from cardflow.sources.versions import read_newest, write_version

PLACE = ("source", "name", "part", "place")


class Restored(NamedTuple):
    """A restored table, the next id it leaves free and the messages that hold no transaction."""

    table: DataFrame
    next_id: int
    rejects: DataFrame


def restore_transactions(spark: SparkSession, lines: DataFrame, records: DataFrame, root: str) -> Restored:
    """Write one row per transaction found in archived ``lines`` or topic ``records`` as the table at ``root``.

    Where copies of an id differ, archived lines come before topic records; among lines
    the first by file and line number counts, among records the first by topic, partition
    and offset.  The table is a new version, so readers keep the former one until it is
    complete.  ``rejects`` tells where each message without a transaction lies, and why.
    """
    archived = lines.select(
        F.lit(0).alias("source"), F.col("object_key").alias("name"), F.lit(0).alias("part"), F.col("line_no").cast("bigint").alias("place"),
        F.col("line").alias("message"),
    )
    held = records.select(
        F.lit(1).alias("source"), F.col("topic").alias("name"), F.col("kpartition").alias("part"), F.col("koffset").alias("place"),
        F.col("msg_value").alias("message"),
    )
    found = classify_messages(archived.unionByName(held), "message")
    fields = TRANSACTION_FIELDS[1:]
    table = winners(found.filter("reason is null").select("id", *PLACE, *fields), PLACE, fields).select("id", *fields)
    write_version(table.repartition(id_block(F.col("id"))).sortWithinPartitions("id"), root)
    table = read_newest(spark, root)
    greatest = table.agg(F.max("id")).first()[0]
    return Restored(table, 1 if greatest is None else greatest + 1, found.filter("reason is not null").select(*PLACE, "message", "reason"))
