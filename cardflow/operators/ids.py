"""Dense, increasing ids over a whole table, as a serial key gives.

A global ``row_number`` would sort everything in one task.  Instead the rows
are range-partitioned on the order key (Spark samples the key to choose the
cut points), sorted within each range, and numbered locally; each range's
offset is the running count of the ranges before it.  The numbered rows are
written once with ``checkpoint()`` so the counts and the final ids come from
the same materialised ranges, and a lost executor does not renumber anything.
The offsets table has one row per range, a size set by the number of ranges
and not by the data, so it is broadcast.  The result does not depend on how
the input is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per range when the range count is derived from the input size.  What is made of
# the numbered rows, such as messages, is written and read in as many parts.
ROWS_PER_RANGE = 100_000
LOCAL_BITS = 33


def range_count(df: DataFrame, key_source: DataFrame | None, rows: int | None = None) -> int:
    """Ranges to number in: one per ``ROWS_PER_RANGE`` rows when the size is known.

    The size comes from ``rows`` or from counting ``key_source`` (a cheap
    frame such as one Parquet column, whose count the footers answer);
    without either, the session's shuffle partitions are used.
    """
    if rows is None and key_source is not None:
        rows = key_source.count()
    if rows is None:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return max(1, math.ceil(rows / ROWS_PER_RANGE))


def assign_ids(
    df: DataFrame,
    order_by: str | list[str],
    start: int = 1,
    id_col: str = "id",
    ranges: int | None = None,
    key_source: DataFrame | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Give rows ids ``start, start+1, ...`` in ``order_by`` order.

    ``key_source`` is an optional cheap frame with as many or more rows (for
    example the raw table's key column) used only to size the ranges;
    ``rows`` may give that size directly.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    n = ranges or range_count(df, key_source, rows)
    staged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    located = staged.withColumn("_range", F.shiftright("_mid", LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    )
    counts = located.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return located.join(F.broadcast(offsets), "_range").select(
        (F.lit(start) + F.col("_offset") + F.col("_local")).cast("bigint").alias(id_col),
        *[c for c in df.columns if c != id_col],
    )
