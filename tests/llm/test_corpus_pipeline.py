"""Stages of the corpus pipeline, on small texts made up for the tests."""

import os

import pytest

import corpus_pipeline

PROSE = "Every morning the old fisherman walked to the river and looked at the water until the sun rose above the {}."


def test_near_copies_keep_documents_without_an_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("tree", "river", "stone")]
    rows = [(7, texts[0], "a"), (None, texts[0], "a"), (None, texts[1], "b"), (None, texts[2], None), (None, texts[2], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["text"]: r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert kept.keys() == set(texts) and kept[texts[0]] == 7
    assert None not in kept.values() and len(set(kept.values())) == 3


@pytest.fixture(scope="module")
def docs(spark):
    texts = [PROSE.format(place) for place in ("forest", "roofs", "far hills")] + [f"{PROSE.format('sea')} Write to a.b@mail.example.", "too short", "", None]
    rows = [(i, t, "en", f"s{i % 2}" if i else None, len(t or ""), "clash", 7, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality string, copies int, personal_data string")


def test_stages_keep_columns_of_clashing_names(spark, docs):
    kept = corpus_pipeline.keep_good(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 3}
    for name, stage in corpus_pipeline.STAGES[:4]:
        for rows in (kept, kept.limit(0)):
            out = stage(spark, rows, "")
            assert out.columns == docs.columns, name
            assert all((r["quality"], r["copies"], r["personal_data"]) == ("clash", 7, "clash") for r in out.collect())
    masked = {r["doc_id"]: r for r in corpus_pipeline.mask_personal_data(spark, kept, "").collect()}
    assert masked[3]["text"].endswith("Write to [email].") and masked[3]["n_chars"] == len(masked[3]["text"])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_encoding_ends_every_text(spark, docs):
    rows = corpus_pipeline.encode(spark, docs, "").collect()
    assert len(rows) == 7 and all(r["n_tokens"] == len(r["ids"]) >= 1 for r in rows)
    assert [r["n_tokens"] for r in rows if r["doc_id"] in (5, 6)] == [1, 1]
