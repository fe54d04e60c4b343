"""Operators over the records of the transaction topic.

Records are ``topic, kpartition, koffset, msg_key, msg_value, broker_ts``.
Offsets rise by one per partition; redelivered copies carry the same value
at a later offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.text import utf8_length
from cardflow.operators.envelope import TRANSACTION_FIELDS, decoded

DEFAULT_TOPIC = "card_tx"
MICROS = 1_000_000


def archive_line(value: Column) -> Column:
    """A message as one archive line: raw CR and LF become spaces, NULL is empty."""
    for end in "\r\n":
        value = F.replace(value, F.lit(end), F.lit(" "))
    return F.coalesce(value, F.lit(""))


def flush_at(ts: Column, flush_seconds: int) -> Column:
    """End of the epoch-aligned, half-open window holding ``ts``.

    It is the first multiple of ``flush_seconds`` strictly after ``ts``, so
    12:34:56 and 12:35:00 flush at 12:35:00 and 12:35:30.
    """
    width = F.lit(flush_seconds * MICROS)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width) + width)


def batch_name(end: Column, kpartition: Column, chunk: Column) -> Column:
    """``transactions_YYYY-MM-DD-HH-MM-SS[-pP-cC].json``; the suffix is left out when both are 0."""
    stamp = F.date_format(end, "yyyy-MM-dd-HH-mm-ss")
    suffix = F.when(
        (kpartition == 0) & (chunk == 0), F.lit("")
    ).otherwise(F.concat(F.lit("-p"), kpartition.cast("string"), F.lit("-c"), chunk.cast("string")))
    return F.concat(F.lit("transactions_"), stamp, suffix, F.lit(".json"))


def assign_batches(records: DataFrame, batch_size: int = 100, flush_seconds: int = 30) -> DataFrame:
    """Each record's flush batch: window end, chunk and batch file name.

    Within a (topic, partition) and window, records in offset order are cut
    into chunks of ``batch_size``.  The numbering is a window function over
    one flush window of one partition, which holds at most the records of
    ``flush_seconds`` of one partition.
    """
    end = flush_at(F.col("broker_ts"), flush_seconds)
    staged = records.withColumn("flush_at", end)
    w = Window.partitionBy("topic", "kpartition", "flush_at").orderBy("koffset")
    staged = staged.withColumn("chunk", ((F.row_number().over(w) - 1) / F.lit(batch_size)).cast("int"))
    return staged.withColumn("batch_name", batch_name(F.col("flush_at"), F.col("kpartition"), F.col("chunk")))


def message_day(records: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``dt``: UTC day of the decoded ``created_at``, NULL when it does not decode."""
    from cardflow.operators.envelope import classify_messages

    classified = classify_messages(records, value_col)
    return classified.withColumn("dt", F.to_date("created_at")).drop(*TRANSACTION_FIELDS, "reason")


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, gaps, time range and value bytes."""
    return (
        records.groupBy("topic", "kpartition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("koffset").alias("min_offset"),
            F.max("koffset").alias("max_offset"),
            F.min("broker_ts").alias("first_ts"),
            F.max("broker_ts").alias("last_ts"),
            F.sum(utf8_length(F.col("msg_value"))).cast("bigint").alias("value_bytes"),
        )
        .select(
            "topic", "kpartition", "records", "min_offset", "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
            "first_ts", "last_ts", "value_bytes",
        )
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Transactions carried by two or more decoding records."""
    return (
        decoded(records)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_ts").alias("first_ts"),
            F.max("broker_ts").alias("last_ts"),
            F.count_distinct("kpartition").alias("partitions"),
        )
        .filter(F.col("copies") >= 2)
    )


def late_messages(records: DataFrame) -> DataFrame:
    """Messages that arrived on a later UTC day than they were created."""
    d = decoded(records).filter(F.col("created_at").isNotNull())
    d = d.select(
        F.to_date("broker_ts").alias("arrival_dt"),
        F.to_date("created_at").alias("created_dt"),
        F.floor((F.unix_micros("broker_ts") - F.unix_micros("created_at")) / F.lit(MICROS)).cast("bigint").alias("_lag"),
    ).filter(F.col("created_dt") < F.col("arrival_dt"))
    return d.groupBy("arrival_dt", "created_dt").agg(
        F.count(F.lit(1)).alias("messages"), F.max("_lag").alias("max_lag_seconds")
    )


def first_delivery(tx: DataFrame, position: list[str]) -> DataFrame:
    """One row per id: the copy first in ``position`` order.

    ``min_by`` over a struct of the fields is a partial aggregate, so an id
    delivered many times is combined map side.
    """
    fields = [c for c in TRANSACTION_FIELDS if c != "id"]
    best = F.min_by(F.struct(*fields), F.struct(*position))
    return tx.groupBy("id").agg(best.alias("_b")).select("id", *[F.col(f"_b.{c}").alias(c) for c in fields])


def id_copies(tx: DataFrame) -> DataFrame:
    return tx.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))


def reconcile(topic_tx: DataFrame, archive_tx: DataFrame) -> DataFrame:
    """Ids found on only one side, with the number of copies on that side."""
    t = id_copies(topic_tx).withColumnRenamed("copies", "_t")
    a = id_copies(archive_tx).withColumnRenamed("copies", "_a")
    both = t.join(a, "id", "full_outer")
    return both.filter(F.col("_t").isNull() | F.col("_a").isNull()).select(
        "id",
        F.when(F.col("_a").isNull(), F.lit("topic_only")).otherwise(F.lit("archive_only")).alias("side"),
        F.coalesce("_t", "_a").alias("copies"),
    )


def heavy_hitters(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts whose share of decoding records is at least ``min_share``.

    Counts per account are exact and aggregated map side.  They are written
    once with ``checkpoint()`` (one row per account), so the messages are
    decoded once; the total is summed from them and joined as a one-row
    broadcast.
    """
    per = decoded(records).groupBy("account_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = per.agg(F.sum("_n").alias("_total"))
    return (
        per.crossJoin(F.broadcast(total))
        .filter(F.col("account_id").isNotNull() & (F.col("_n") >= F.col("_total") * F.lit(min_share)))
        .select("account_id", F.col("_n").cast("double").alias("est_records"))
    )


def approx_distinct_accounts(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct accounts per creation day.

    The Apache DataSketches HLL sketch (``hll_sketch_agg``) is mergeable, so
    each task builds one per day and the exchange carries sketches, not
    accounts.  With ``lg_k`` 14 the relative standard error is under 1%, and
    small days are counted exactly.
    """
    d = decoded(records).filter(F.col("created_at").isNotNull())
    return d.groupBy(F.to_date("created_at").alias("dt")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)).cast("double").alias("accounts_estimate")
    )


def apply_retention(
    records: DataFrame,
    as_of: str,
    hours: int = 24,
    max_bytes: int = 268_435_456,
    offsets_per_block: int = 1_000_000,
) -> DataFrame:
    """Records kept by the topic's age and size limits at ``as_of``.

    A record is kept when it is at most ``hours`` old and the bytes of it and
    all newer records (greater offsets) of its partition are at most
    ``max_bytes``; both limits are inclusive and apply per record.  Records before a
    partition's first one that is young enough neither stay nor count, so only the log's
    end is sorted.

    The running byte sum from the head of each partition is computed in
    blocks of ``offsets_per_block`` offsets: block totals are a small
    aggregate whose suffix sums give each block's offset, and the sum within a
    block is a window over at most one block.  No task holds more than one
    block of one partition, however long the partition.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    young = F.col("broker_ts") >= as_of_ts - F.expr(f"INTERVAL {int(hours)} HOURS")
    records = records.filter(F.col("broker_ts") <= as_of_ts)
    first = records.filter(young).groupBy("topic", "kpartition").agg(F.min("koffset").alias("_first"))
    # One row a topic partition.
    existing = records.join(F.broadcast(first), ["topic", "kpartition"]).filter("koffset >= _first").select(
        "topic", "kpartition", "koffset", "broker_ts", utf8_length(F.col("msg_value")).alias("size_bytes"),
        F.floor(F.col("koffset") / F.lit(offsets_per_block)).cast("bigint").alias("_block"),
    )
    blocks = existing.groupBy("topic", "kpartition", "_block").agg(F.sum("size_bytes").alias("_bytes"))
    later = Window.partitionBy("topic", "kpartition").orderBy(F.col("_block").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = blocks.select(
        "topic", "kpartition", "_block", F.coalesce(F.sum("_bytes").over(later), F.lit(0)).alias("_after")
    )
    within = Window.partitionBy("topic", "kpartition", "_block").orderBy(F.col("koffset").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    newer = existing.withColumn("_in_block", F.sum("size_bytes").over(within)).join(
        block_offsets, ["topic", "kpartition", "_block"]
    )
    return newer.filter(young & (F.col("_after") + F.col("_in_block") <= max_bytes)).select("topic", "kpartition", "koffset", "broker_ts", "size_bytes")
