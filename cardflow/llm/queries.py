"""The text operators applied to stored tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import (
    fill_in_middle,
    html_text,
    importance,
    jaccard_join,
    language,
    line_quality,
    mixing,
    personal_data,
    piece_encoding,
    quality,
    secrets,
    vector_search,
)
from cardflow.llm.expressions import words
from cardflow.sources.tables import read_table


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = quality.judge(docs).select("doc_id", "quality.*")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(column: str, kind: str) -> Column:
    return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("bigint")


def _found(docs: DataFrame, column: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of each kind, a digest of the listed kinds' spans, and all spans."""
    known = F.filter(column, lambda s: s["kind"].isin(*kinds))
    return docs.select(
        "doc_id",
        *(_count(column, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col(column)).alias("spans"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, with their places."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return _found(secrets.find_secrets(docs), "secrets", ("assign", "access", "hex"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, with its places."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).drop("text")
    return _found(found, "personal_data", ("email", "ip", "card", "phone"))


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and digests of every document's encoding and of the text decoded from it.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; the environment variable
    TOKENIZER_DIR names it if it is not given.
    """
    codec = piece_encoding.PieceCodec(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return docs.withColumn("decoded", codec.decode(F.col("ids"))).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = language.learn_profiles(docs.filter(~F.col("held_out")))
    return language.identify(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    docs = read_table(spark, sf_dir, "documents")
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"))
    return mixing.mix(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, sf_dir, "documents"), width=3, percent=90)


def middle_filling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, parts and digests of every document rearranged for filling in its middle."""
    docs = fill_in_middle.fill_in_middle(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n"),
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"),
    )


def target_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth drawn by it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    drawn = importance.resample(docs, read_table(spark, sf_dir, "benchmark").select("text"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_quality(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score, learned from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("good"))
    score = F.col("quality.score")
    return line_quality.score(docs, line_quality.learn(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted")
    )
