"""Language identification by rank-order profiles.

A profile lists the most frequent runs of one to three letters of a language in
order.  A text is compared with every profile by how far its own most frequent
runs are out of place; the nearest language wins.  Profiles are learned from at
most ``SAMPLE`` labelled documents of each language, chosen by a hash of their
id, which is ample for a few hundred ranks.  The languages' counts tell below
which hash to look, so only about twice the sample is moved.

Case, digits and punctuation do not matter.  A text that is null or has no
letter is ``und`` with score 0; ties go to the language that sorts first.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 300
RANKS = 400
UNKNOWN = "und"
_BLANK = 32


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank."""
    table = np.full(0x110000, _BLANK, dtype=np.int64)
    for c in range(0x32000):
        char = chr(c)
        if char.isalpha():
            low = char.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def ranked_runs(text: str | None, ranks: int = RANKS) -> np.ndarray:
    """The most frequent runs of up to three letters, as numbers; equal counts by number."""
    if not text:
        return np.empty(0, dtype=np.int64)
    codes = _letters()[np.frombuffer((" " + text + " ").encode("utf-32-le", "replace"), dtype=np.uint32)]
    blank = codes == _BLANK
    codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))]
    if len(codes) < 3:
        return np.empty(0, dtype=np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    runs = np.sort(np.concatenate([codes[codes != _BLANK], pairs, pairs[:-1] << 21 | codes[2:]]))
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    counts = np.diff(np.append(first, len(runs)))
    return runs[first[np.argsort(-counts, kind="stable")[:ranks]]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> dict[str, np.ndarray]:
    """The profile of each language in ``lang``; rows without a text or label teach nothing."""
    usable = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text is not null and lang is not null")
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per language
    share = F.lit(0.0)
    for lang_, n in counts:
        share = F.when(F.col("lang") == lang_, min(1.0, 2 * SAMPLE / n)).otherwise(share)
    usable = usable.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30))
    order = Window.partitionBy("lang").orderBy(F.pmod(F.xxhash64("key"), F.lit(1 << 30)), "key", "text")
    sample = usable.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= SAMPLE)

    def profile(docs: pd.DataFrame) -> pd.DataFrame:
        runs = ranked_runs("  ".join(docs["text"].sort_values()))
        return pd.DataFrame({"lang": docs["lang"].iloc[0], "run": runs, "rank": np.arange(len(runs))})

    rows = sample.groupBy("lang").applyInPandas(profile, "lang string, run long, rank int").toPandas()
    return {name: rows[rows["lang"] == name].sort_values("rank")["run"].to_numpy() for name in sorted(rows["lang"].unique())}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` from 0 to 1; columns of these names are replaced."""
    names = list(profiles)
    orders = [np.argsort(profiles[n], kind="stable") for n in names]
    tables = [(profiles[n][o], o) for n, o in zip(names, orders, strict=True) if len(o)]
    names = [n for n, o in zip(names, orders, strict=True) if len(o)]

    def nearest(value: str | None) -> tuple[str, float]:
        runs = ranked_runs(value)
        if not len(runs) or not names:
            return UNKNOWN, 0.0
        at, best, found = np.arange(len(runs)), None, UNKNOWN
        for name, (known, rank) in zip(names, tables, strict=True):
            place = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            apart = np.where(known[place] == runs, np.abs(rank[place] - at), RANKS).sum()
            if best is None or apart < best:
                best, found = apart, name
        return found, 1.0 - float(best) / (RANKS * len(runs))

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn("_guess", guess(F.col(text))).withColumns(
        {"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}
    ).drop("_guess")
