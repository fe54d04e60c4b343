"""From raw documents to token sequences for training, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``.  ``run`` writes what a
stage returns as Parquet in the shared scratch folder and hands the rows read
back to the next, so a lost executor costs one stage at most.  All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import jaccard_join, mixing, personal_data, piece_encoding, quality
from cardflow.llm.expressions import words
from cardflow.operators.ids import assign_ids
from cardflow.session import fresh_dir
from cardflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the quality rules reject; scripts without spaces need no spaces."""
    return docs.filter(quality.verdict(F.col("text"))["good"])


def _with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id in every row."""
    without = F.col("doc_id").isNull()
    greatest, missing = docs.agg(F.max("doc_id"), F.count_if(without)).first()
    if not missing:
        return docs
    start = 1 if greatest is None else greatest + 1
    given = assign_ids(docs.filter(without), ["text", "source"], start=start, id_col="doc_id", rows=missing)
    return docs.filter(~without).unionByName(given)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the least id, of each group of near copies.

    Documents without an id are given new ones above all others first.  Rows that share an
    id are one document, so different documents need different ids.
    """
    docs = _with_ids(docs)
    groups = jaccard_join.similar_documents(docs)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, up to three times."""
    sizes = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"))
    times = F.array_repeat(F.lit(0), F.col("copies"))
    taken = mixing.mix(sizes).filter("copies > 0").select("doc_id", times.alias("_times"))
    return docs.join(taken, "doc_id").withColumn("_times", F.explode("_times")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, with an end id."""
    codec = piece_encoding.PieceCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = docs.select("doc_id", "source", codec.encode(F.col("text")).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
