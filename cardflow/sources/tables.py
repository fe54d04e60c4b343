"""Reading the stored Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardflow.schemas import TABLE_SCHEMAS


# Tables whose rows carry raw text that every job parses; their scans are
# spread over the cluster's cores when they arrive in too few splits.
TEXT_TABLES = frozenset({"tx_requests", "topic_log", "archive_lines", "access_log_lines"})
SPREAD_FACTOR = 8

# File streams take new files however old their modification time is, as copies and restores keep theirs.
MAX_FILE_AGE = "36500d"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root``; known tables get their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return spread(df) if name in TEXT_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one file with one row group is read by a single task,
    which would then parse every body alone.  Such a scan is redistributed
    round-robin over up to eight times as many tasks, at most the default
    parallelism; a large table, which already arrives in many splits, is left
    as it is, so no shuffle is added at scale.  Filters and column pruning
    still reach the scan below the repartition.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    target = min(cores, splits * SPREAD_FACTOR)
    return df.repartition(target) if splits < target else df


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream.

    The file source watches a folder, so the table's folder is watched with a
    name filter; a table stored as a folder of files is watched directly.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, asked of the path's Hadoop file system."""
    try:
        hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
        return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
    except AttributeError:
        return os.path.isdir(path.removeprefix("file:"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path`` in its Hadoop file system."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)
