"""Session settings and shared scratch locations.

All date arithmetic in the library is in UTC, so the plan functions pin the
session time zone.  Intermediate tables, stream checkpoints and file sinks go
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Only a
local session may leave that setting out; it gets a private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make the session evaluate dates and timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``.

    Where a local session names none, a temporary folder is created once and
    registered as the checkpoint directory.  On a cluster, whose machines would
    not see that folder, this is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the scratch root for one run of ``name``."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
