"""The analytics area: aggregates stored as Parquet partitioned by day.

Writes use dynamic partition overwrite, so a write replaces exactly the days
present in the written rows and leaves every other day as it was.  Always
write complete days: a day written with only some of its keys loses the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def aggregate_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_aggregate(df: DataFrame, root: str, name: str, day_col: str = "dt") -> None:
    """Replace the days present in ``df`` under ``root/name/dt=DATE/``.

    Small days get one file each; adaptive execution splits a large one over several tasks.
    """
    (
        df.hint("rebalance", F.col(day_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(aggregate_path(root, name))
    )


def read_aggregate(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read an aggregate back; with ``schema``, in that schema's column order."""
    if schema is None:
        return spark.read.parquet(aggregate_path(root, name))
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(aggregate_path(root, name)).select(*schema.fieldNames())
