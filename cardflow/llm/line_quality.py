"""Quality of texts from their lines, labelled good or bad by a conditional random field.

Every line is described by its length, its shares of capitals, digits, symbols and so on,
and by how much it repeats; a line's label depends on these numbers of the line and of
both its neighbours, and on its neighbours' labels.  Forward and backward sums over the
chain give each line's chance to be good, and their mean, weighted by length, is the
text's score from 0 to 1.

The field learns from texts with a label, whose lines all take it.  About ``SAMPLE``
labelled texts chosen by a hash of their id are ample for some forty weights; those of
more than ``MOST_LINES`` lines don't teach.  Every text is scored whole, in time and
memory in proportion to its length.

A null text counts as empty, and an empty text has one empty line.  Repeated rows score
alike.  Labels that are null, or belong to no text, teach nothing; without any, every
text scores a half.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 4000
MOST_LINES = 300
#: Steps of the fit, and the penalty for large weights.
STEPS = 300
DECAY = 1e-4

CAPITALS, DIGITS, SYMBOLS, PUNCTUATION, CALLS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]=_~^\\", b".,;:", b"!?",
)
SPACES = b" \t\x0b\f\r"
FEATURES = 11
WEIGHTS = 1 + 3 * FEATURES


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """One row of numbers for each line, each from 0 to about 1, and the lines' lengths in bytes."""
    seen: set[bytes] = set()
    rows, lengths = [], []
    for line in (text or "").encode().split(b"\n"):
        size, words = len(line), line.split()
        shares = [(size - len(line.translate(None, c))) / max(size, 1) for c in (CAPITALS, DIGITS, SYMBOLS, PUNCTUATION, CALLS, SPACES)]
        count = max(len(words), 1)
        repeated = sum(a == b for a, b in zip(words, words[1:]))
        rows.append((
            *shares, min(np.log1p(size) / 10, 1.0), min(size / count / 30, 1.0),
            1 - len(set(words)) / count, repeated / count, float(size > 0 and line in seen),
        ))
        seen.add(line)
        lengths.append(size)
    return np.array(rows), np.array(lengths)


def with_neighbours(lines: np.ndarray) -> np.ndarray:
    """Each line's numbers after a constant 1, followed by those of the line before and after."""
    none = np.zeros((1, lines.shape[1]))
    return np.hstack([np.ones((len(lines), 1)), lines, np.vstack([none, lines[:-1]]), np.vstack([lines[1:], none])])


class Chains:
    """The lines of several texts, one text after another, as chains that are worked on side by side."""

    def __init__(self, counts: Sequence[int]):
        counts = np.asarray(counts)
        starts = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        # The n-th lines of all texts that have so many, longest texts first.
        self.ranks = [starts[order[:n]] + i for i, n in enumerate(_longer_than(counts))]
        self.starts, self.counts = starts, counts

    def chances(self, odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance to be good, and how often each label is expected after each.

        ``odds`` holds every line's log odds and ``moves[a, b]`` the log weight of label
        ``b`` after ``a``.
        """
        local = np.stack([np.zeros_like(odds), odds], axis=1)
        forward, backward = local.copy(), np.zeros_like(local)
        for before, here in zip(self.ranks, self.ranks[1:]):
            sums = forward[before[: len(here)], :, None] + moves
            forward[here] += np.logaddexp(sums[:, 0], sums[:, 1])
        for before, here in zip(self.ranks[-2::-1], self.ranks[:0:-1]):
            sums = moves + (local[here] + backward[here])[:, None, :]
            backward[before[: len(here)]] = np.logaddexp(sums[:, :, 0], sums[:, :, 1])
        both = forward + backward
        whole = np.logaddexp(both[:, 0], both[:, 1])
        later = np.ones(len(odds), dtype=bool)
        later[self.starts] = False
        here = np.flatnonzero(later)
        pairs = forward[here - 1, :, None] + moves + (local + backward)[here, None, :] - whole[here, None, None]
        return np.exp(both[:, 1] - whole), np.exp(pairs).sum(axis=0)


def _longer_than(counts: np.ndarray) -> np.ndarray:
    """How many texts have more than 0, 1, 2, ... lines."""
    return len(counts) - np.cumsum(np.bincount(counts))[:-1]


class LineField:
    """Weights of the numbers that describe a line, and of one label after another."""

    def __init__(self, weights: np.ndarray | None = None, moves: np.ndarray | None = None):
        self.weights = np.zeros(WEIGHTS) if weights is None else weights
        self.moves = np.zeros((2, 2)) if moves is None else moves

    @classmethod
    def fit(cls, texts: Sequence[np.ndarray], good: np.ndarray) -> LineField:
        """The field under which the labels are likeliest, less a penalty for large weights.

        ``texts`` holds the numbers of each text's lines and ``good`` each text's label.
        """
        counts = np.array([len(x) for x in texts])
        chains, lines = Chains(counts), np.vstack([with_neighbours(x) for x in texts])
        spread = lines.std(axis=0)
        scale = np.where(spread > 1e-6, 1 / np.maximum(spread, 1e-6), 1.0)
        lines *= scale
        labels = np.repeat(good, counts)
        follow = np.diag([((counts - 1) * (1 - good)).sum(), ((counts - 1) * good).sum()])
        state = np.zeros(WEIGHTS + 4)
        speed, size = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, STEPS + 1):
            found, pairs = chains.chances(lines @ state[:WEIGHTS], state[WEIGHTS:].reshape(2, 2))
            slope = np.concatenate([(labels - found) @ lines, (follow - pairs).ravel()]) / len(lines) - DECAY * state
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            state += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        return cls(state[:WEIGHTS] * scale, state[WEIGHTS:].reshape(2, 2))

    def line_chances(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """The chance to be good of every line of every text."""
        counts = np.array([len(x) for x in texts])
        odds = np.concatenate([with_neighbours(x) @ self.weights for x in texts])
        return np.split(Chains(counts).chances(odds, self.moves)[0], np.cumsum(counts)[:-1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """A field for ``docs`` of ``doc_id, text`` from ``labels`` of ``doc_id, good``, good being 0 or 1."""
    labels = labels.filter("doc_id is not null and good is not null").select("doc_id", F.col("good").cast("double").alias("good"))
    share = min(1.0, sample / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    @F.pandas_udf("array<array<double>>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([line_features(t)[0].tolist() for t in texts], dtype=object)

    def fitted(taught: pd.DataFrame) -> pd.DataFrame:
        taught = taught.sort_values("doc_id", kind="stable")
        field = LineField.fit([np.array(list(map(list, x))) for x in taught["lines"]], taught["good"].to_numpy())
        return pd.DataFrame({"values": [np.concatenate([field.weights, field.moves.ravel()])]})

    short = F.size(F.split(F.coalesce("text", F.lit("")), "\n")) <= MOST_LINES
    taught = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(short)
    row = taught.select("doc_id", "good", described("text").alias("lines")).groupBy().applyInPandas(fitted, "values array<double>").first()
    if row is None:
        return LineField()
    values = np.array(row[0])
    return LineField(values[:WEIGHTS], values[WEIGHTS:].reshape(2, 2))


def score(docs: DataFrame, field: LineField, text: str = "text", rows: int = 1000) -> DataFrame:
    """``docs`` with ``quality``: the text's ``score``, and in ``lines`` each line's chance to be good.

    A column of that name is replaced.  Texts are taken ``rows`` at a time.
    """

    @F.pandas_udf("score double, lines array<float>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for at in range(0, len(batch), rows):
                described = [line_features(t) for t in batch.iloc[at : at + rows]]
                good = field.line_chances([x for x, _ in described])
                parts += [(float(np.average(g, weights=n + 1)), g.astype(np.float32)) for g, (_, n) in zip(good, described, strict=True)]
            yield pd.DataFrame(parts, columns=["score", "lines"])

    return docs.withColumn("quality", scored(text))
