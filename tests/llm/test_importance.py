"""Importance resampling against a plain statement of its rules; all texts are made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pandas as pd
import pytest

from cardflow.llm import importance, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None, "", " -- \n", "One two, THREE two", "É é\x85x\xa0y 日本   a1", "w" * 300 + " tail " + "v" * 65, "u" * 64 + "  " + "u" * 65,
    " ".join(f"w{i % 9}" for i in range(40)), " ".join(f"w{i % 9}" for i in range(40)), "Target words stand here " * 9, "x " * 3000,
]


def feature_texts(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest=1, percent=10, least=20, buckets=importance.BUCKETS):
    def found(text):
        return [zlib.crc32(f.encode()) % buckets for f in feature_texts(text, longest)]

    s, t = Counter(b for _, text in docs for b in found(text)), Counter(b for text in target for b in found(text))
    all_s, all_t, out = sum(s.values()), sum(t.values()), {}
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in found(text)]
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        out[doc_id] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    usable = sorted((-out[i][2], i) for i, text in docs if len(feature_texts(text, 1)) >= least)
    ranks = {i: n + 1 for n, (_, i) in enumerate(usable[: percent * len(usable) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in out.items()}


def test_features_are_runs_of_words():
    for longest in (1, 2, 4):
        for text, (words, found) in zip(TEXTS, importance.features(pd.Series(TEXTS), longest, 1 << 32), strict=True):
            assert words == len(feature_texts(text, 1))
            assert found.tolist() == [zlib.crc32(f.encode()) for f in feature_texts(text, longest)]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_rules(spark, longest):
    docs = [(i, TEXTS[i % len(TEXTS)]) for i in range(12 * len(TEXTS))]
    target = ["target WORDS", "w1 w2 w3", None, ""]
    df = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, score int").repartition(5)
    rows = importance.resample(df, spark.createDataFrame([(x,) for x in target], "text string"), percent=50, longest=longest).collect()
    assert {r["doc_id"]: tuple(r)[2:] for r in rows} == expected(docs, target, longest, percent=50)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    twice = spark.createDataFrame([(1, "word " * 30)] * 2 + [(None, "word " * 30)], none.schema)
    assert importance.resample(none, twice).count() == 0
    assert sorted(r["rank"] for r in importance.resample(twice, none, percent=100).collect()) == [1, 2, 3]


def test_stored_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    target = [r["text"] for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    assert {r["doc_id"]: tuple(r)[1:] for r in queries.target_like_documents(spark, tables).collect()} == expected(docs, target)
