"""Texts rearranged for filling in their middle; all texts are made up for the tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from cardflow.llm import fill_in_middle as fim
from cardflow.llm import queries

TEXTS = [None, "", "a", "ab", "é日本𝔘 \x00 ▁", "holds <P> itself", "<M>", "<S", "P>", "<<S>", "x\n" * 5000, "same", "same", "<<PP>> <", "𝔘" * 999]


def expected(doc_id, text, seed=1):
    """The rules stated with slices of the text."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    parts = f"<P>{text[:a]}", f"<S>{text[b:]}", f"<M>{text[a:b]}"
    form = "spm" if h4 % 100 < 20 else "psm"
    return form, a, b - a, "".join([parts[1], parts[0], parts[2]] if form == "spm" else parts)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(20 * len(TEXTS))]
    return spark.createDataFrame(rows, "doc_id long, text string, fim string")


def test_equals_slicing(docs):
    back = fim.restored(F.col("fim.output"), F.col("fim.form"))
    rows = fim.fill_in_middle(docs).withColumn("back", back).collect()
    assert len(rows) == docs.count() and {r["fim"]["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r["fim"]) == expected(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")


def test_every_cut_restores():
    draw = random.Random(4)
    for text in ("", "é<S日>", "<P<M", ">", "abcdef"):
        for _ in range(30):
            a, b = sorted(draw.randrange(len(text) + 1) for _ in range(2))
            for form in (fim.PSM, fim.SPM):
                assert fim.restore(fim.rearrange(text, a, b, form), form) == text


def test_shares_and_null_keys(spark):
    df = spark.range(4000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("some text").alias("text"))
    forms = dict(fim.fill_in_middle(df, plain_percent=50, spm_percent=0).groupBy("fim.form").count().collect())
    assert set(forms) == {"plain", "psm"} and abs(forms["plain"] - 2000) < 200
    assert fim.fill_in_middle(df.limit(0)).count() == 0


def test_stored_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    texts = dict(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.middle_filling_texts(spark, tables).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        form, prefix, middle, output = expected(r["doc_id"], texts[r["doc_id"]])
        text = texts[r["doc_id"]] or ""
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text)]
        assert tuple(r)[1:] == (len(text), form, prefix, middle, *digests)
