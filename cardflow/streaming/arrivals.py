"""Streams over files that arrive by the million.

Spark's file source keeps the name of every file in the driver and looks each one up
again when it is read.  Here each micro-batch lists the folders in tasks, leaves out the
files that a log under the checkpoint names, and enters the rest there before they are
handed on.  So a file is taken up once, and a micro-batch that is repeated gets its own
files again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardflow.operators.ids import assign_ids
from cardflow.sources.versions import complete_versions, write_version, version_path

TAKEN = "taken_files"


def take_files(spark: SparkSession, files: DataFrame, log: str, batch_id: int) -> DataFrame:
    """The files ``object_key`` that belong to a micro-batch: those entered for it, or all new ones."""
    versions = complete_versions(spark, log)
    if versions:
        taken = spark.read.parquet(*[version_path(log, v) for v in versions])
        mine = taken.filter(F.col("batch_id") == batch_id)
        if not mine.isEmpty():
            return mine.select("object_key")
        files = files.join(taken, "object_key", "left_anti")
    fresh = files.select("object_key", F.lit(batch_id).cast("bigint").alias("batch_id")).checkpoint()
    if not fresh.isEmpty():
        write_version(fresh, log)
    return fresh.select("object_key")


def file_stream(
    spark: SparkSession, list_files: Callable[[], DataFrame], per_batch: Callable[[DataFrame, int], None], checkpoint: str,
    most_files: int | None = None,
) -> DataStreamWriter:
    """A stream that hands the files which ``list_files`` newly finds to ``per_batch``, at most ``most_files`` at once.

    Each trigger is one micro-batch, with or without new files.
    """

    def take(_tick: DataFrame, batch_id: int) -> None:
        files = take_files(spark, list_files(), f"{checkpoint}/{TAKEN}", batch_id)
        count = files.count()
        if not most_files or count <= most_files:
            if count:
                per_batch(files, batch_id)
            return
        numbered = assign_ids(files, "object_key", start=0, rows=count).checkpoint()
        for first in range(0, count, most_files):
            per_batch(numbered.filter(F.col("id").between(first, first + most_files - 1)).select("object_key"), batch_id)

    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load().writeStream.foreachBatch(take)
