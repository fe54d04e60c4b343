"""Choosing texts by how much they resemble a target, by importance resampling.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
A text's features are all runs of one up to ``longest`` words, joined by one space; a
feature's bucket is the CRC-32 of its bytes modulo ``buckets``.  How much more often the
target uses a bucket than the corpus is the bucket's gain, a document's mean gain is its
weight, and weight plus Gumbel noise from a hash of its key is its score.  The highest
scores are a random sample in which a document's odds follow its likeness to the target.

The distinct words of each batch of rows form a dictionary that an Aho-Corasick automaton
scans for, each between two blanks and carrying its checksum and length.  The checksum of
several words follows from those of its words, so no text is hashed twice.  A dictionary
lives as long as its batch; words of more than ``LONG_WORD`` bytes are told apart by a
pattern instead, so that they can't swell it.  Buckets are counted within each task before
they are shuffled, and only their ``buckets`` gains pass through Spark's driver.

A null text has no words, a text without words has weight 0, and a null key is hashed as
an empty one.  Repeated rows are rows of their own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.operators.ids import assign_ids

BUCKETS = 10_000
LONG_WORD = 64

_LONG = re.compile(rb"(?<= )[^ ]{%d,}" % (LONG_WORD + 1))
_CLEAN = bytes(c if chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(128)) + bytes(range(128, 256))


def _shifted(table: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """Each checksum's bytes looked up in ``table`` and joined."""
    return table[0][checksums & 255] ^ table[1][checksums >> 8 & 255] ^ table[2][checksums >> 16 & 255] ^ table[3][checksums >> 24]


def _shift_tables() -> list[np.ndarray]:
    """Tables that move a checksum before 1, 2, 4, ... further bytes.

    The checksum of joined texts is that of the second XOR the first one's, moved so.
    """
    tables, bits = [], np.array([zlib.crc32(b"\0", 1 << i) ^ zlib.crc32(b"\0") for i in range(32)], dtype=np.uint32)
    for _ in range(31):
        table = np.zeros((4, 256), dtype=np.uint32)
        for i, moved in enumerate(bits):
            byte, bit = divmod(i, 8)
            table[byte, 1 << bit : 2 << bit] = table[byte, : 1 << bit] ^ moved
        tables.append(table)
        bits = _shifted(table, bits)
    return tables


_SHIFTS = _shift_tables()


def joined(first: np.ndarray, second: np.ndarray | int, lengths: np.ndarray | int) -> np.ndarray:
    """Checksums of texts made of two parts, from the parts' checksums and the second's length."""
    lengths = np.broadcast_to(lengths, first.shape)
    for k in range(int(lengths.max(initial=0)).bit_length()):
        first = np.where(lengths >> k & 1, _shifted(_SHIFTS[k], first), first)
    return first ^ np.asarray(second, dtype=np.uint32)


def _payload(word: bytes) -> int:
    return zlib.crc32(word) << 31 | len(word)


def _scan(dictionary: ahocorasick.Automaton, text: bytes) -> Iterator[int]:
    """Payloads of the words of a cleaned text in order."""
    start, readable = 0, text.decode("latin-1")
    for long in _LONG.finditer(text):
        yield from (found for _, found in dictionary.iter(readable, start, long.start()))
        yield _payload(long[0])
        start = long.end()
    yield from (found for _, found in dictionary.iter(readable, start, len(text)))


def features(texts: pd.Series, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words of each text and the buckets of its features."""
    cleaned = [f" {text or ''} ".encode().translate(_CLEAN) for text in texts]
    distinct: set[bytes] = set()
    for text in cleaned:
        distinct.update(text.split())
    dictionary = ahocorasick.Automaton()
    dictionary.add_word("\n", 0)  # no cleaned text holds one, but an automaton needs a word
    for word in distinct:
        if len(word) <= LONG_WORD:
            dictionary.add_word(f" {word.decode('latin-1')} ", _payload(word))
    dictionary.make_automaton()
    for text in cleaned:
        found = np.fromiter(_scan(dictionary, text), dtype=np.int64)
        words, lengths = (found >> 31).astype(np.uint32), found & 0x7FFFFFFF
        runs = [words]
        for n in range(1, min(longest, len(words))):
            runs.append(joined(joined(runs[-1][:-1], zlib.crc32(b" "), 1), words[n:], lengths[n:]))
        yield len(words), np.concatenate(runs).astype(np.int64) % buckets


def count_buckets(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, found in features(batch["text"], longest, buckets):
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "n": counts[used]})

    found = docs.select(F.col(text).alias("text")).mapInPandas(counted, "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row a bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much oftener the target uses each bucket, rounded down."""
    size = len(corpus)
    odds = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("bigint")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row of ``docs``.

    Both tables have a column ``text``.  Of the documents with at least ``least_words``
    words, ``percent`` in a hundred are drawn, rounded down: those with the highest
    scores, ties going to the smaller id.  ``rank`` counts them from 1 and is null for
    all others.  Ranks come from sorted ranges of narrow rows, never from one task.
    """
    gains = bucket_gains(count_buckets(docs, "text", longest, buckets), count_buckets(target, "text", longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        found = ((words, len(at), gains[at].sum() // max(len(at), 1)) for words, at in features(texts, longest, buckets))
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"])

    scored = docs.select("doc_id", weighed("text").alias("_w")).select("doc_id", "_w.*")
    scored = scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).checkpoint()
    usable = F.col("n_words") >= least_words
    rows, candidates = scored.agg(F.count(F.lit(1)), F.count_if(usable)).first()
    best_first = [usable.desc(), F.col("score").desc(), F.col("doc_id").asc()]
    placed = assign_ids(scored, best_first, id_col="rank", rows=rows)
    drawn = usable & (F.col("rank") <= percent * candidates // 100)
    return placed.select(*scored.columns, F.when(drawn, F.col("rank")).alias("rank"))
