"""Line labels and text scores of the quality field; all texts are made up for the tests."""

import math
import os
from itertools import product

import numpy as np
import pytest

from cardflow.llm import line_quality, queries
from cardflow.llm.line_quality import FEATURES, Chains, LineField, line_features

CLEAN = "The river ran past the old mill.\nChildren played there in summer, and nobody minded."
JUNK = "BUY!! NOW!! BUY!! NOW!!\n### $$$ &&& %%%\n### $$$ &&& %%%"


def test_chances_equal_all_labellings():
    draw = np.random.default_rng(2)
    counts, moves = [3, 1, 6, 4, 3], draw.normal(size=(2, 2))
    odds = draw.normal(size=sum(counts))
    found, pairs = Chains(counts).chances(odds, moves)
    expected, follow, at = [], np.zeros((2, 2)), 0
    for n in counts:
        weights, good, moved = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in product((0, 1), repeat=n):
            steps = list(zip(labels, labels[1:]))
            weight = math.exp(sum(odds[at + i] for i in range(n) if labels[i]) + sum(moves[s] for s in steps))
            weights, good = weights + weight, good + weight * np.array(labels)
            for s in steps:
                moved[s] += weight
        expected, follow, at = [*expected, *(good / weights)], follow + moved / weights, at + n
    assert np.allclose(found, expected) and np.allclose(pairs, follow)


def test_line_features_are_bounded():
    for text in (None, "", "\n\n", CLEAN, JUNK, "é日𝔘 \x00", "x" * 2_000_000, "a b " * 300_000, "line\n" * 20_000):
        rows, lengths = line_features(text)
        assert rows.shape == ((text or "").count("\n") + 1, FEATURES) and len(rows) == len(lengths)
        assert rows.min() >= 0 and rows.max() <= 1


@pytest.fixture(scope="module")
def field(spark):
    rows = [(i, (JUNK if i % 3 == 0 else CLEAN) + f"\nLine {i}.") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = [(i, int(i % 3 > 0)) for i in range(90)] + [(None, 1), (7, None), (999, 0)]
    return line_quality.learn(docs, spark.createDataFrame(labels, "doc_id long, good int"))


def test_scores(spark, field):
    years = "".join(f"In the year {i}, {line}\n" for i in range(10) for line in CLEAN.split("\n"))
    texts = [CLEAN, JUNK, years + JUNK, None, "", "line\n" * 20_000, CLEAN]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    rows = {r["doc_id"]: r["quality"] for r in line_quality.score(docs, field, rows=2).collect()}
    assert [len(rows[i]["lines"]) for i in range(7)] == [(t or "").count("\n") + 1 for t in texts]
    assert all(0 <= q["score"] <= 1 for q in rows.values())
    assert rows[0]["score"] > 0.9 > 0.1 > rows[1]["score"] and rows[0]["score"] == rows[6]["score"]
    assert max(rows[2]["lines"][-2:]) < 0.5 < min(rows[2]["lines"][:15])
    assert rows[3] == rows[4]
    assert line_quality.score(docs.limit(0), field).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, CLEAN)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, good int")
    assert line_quality.score(docs, line_quality.learn(docs, none)).first()["quality"]["score"] == 0.5
    assert isinstance(line_quality.learn(docs.limit(0), none), LineField)


def test_held_out_documents(spark, sf):
    scores = {r["doc_id"]: r for r in queries.document_quality(spark, sf).collect()}
    assert len(scores) == spark.read.parquet(os.path.join(sf, "documents.parquet")).count()
    labels = spark.read.parquet(os.path.join(sf, "labels.parquet")).collect()
    judged = [(r["quality"], scores[r["doc_id"]]["predicted"]) for r in labels if scores[r["doc_id"]]["held_out"]]
    assert len(judged) > 50 and sum(a == b for a, b in judged) >= 0.95 * len(judged)
