"""Mixing sources to target weights by balanced sampling.

Every source gets a target share of all words; documents are taken whole, up to
``MOST`` times each.  A source's share divided by its size says how often each
of its documents should be taken; the whole part is given to all, and the
fraction is a probability that balanced sampling turns into yes or no.

The cube method moves the probabilities of three documents at a time along the
one direction that changes neither the expected number of documents nor that
of words, until one of them reaches 0 or 1.  Blocks of a source are settled in
parallel; each leaves at most two documents open, and these meet in the next
level until one block is left, where the last two are settled so that the words
come nearest to the target, and a few others are exchanged if that comes nearer
still.  Documents of size 0 change no total and are taken like others.  Moves are drawn from a generator seeded by the
block, so a rerun gives the same mix.
"""

from __future__ import annotations

import random
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST = 3
BLOCK_ROWS = 8192


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``source, source_size, docs, target`` from one row ``source, size`` per document.

    Sources in code-point order, null last, take the weights in turn.  A target
    ends at ``most`` times its source's size and the rest is shared again by
    weight.  Sorted by the level at which they are full, sources fill up one
    after another, so the common level follows from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full_at = F.col("cap") / F.col("weight")
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("full_at", full_at)
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("level", left / sharing)
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.withColumn("common", level).select(
        "source", "source_size", "docs", F.least(F.col("cap").cast("double"), F.col("common") * F.col("weight")).alias("target")
    )


def settle(chances: list[float], sizes: list[int], land: bool, seed: str) -> list[float]:
    """Move chances to 0 or 1 with both totals kept; up to two stay open unless they must ``land``."""
    draw, out = random.Random(seed), list(chances)
    open_, wanted = [], sum(c * s for c, s in zip(chances, sizes, strict=True))
    for k, chance in enumerate(chances):
        if 0.0 < chance < 1.0:
            open_.append(k)
        while len(open_) == 3:
            a, b, c = (sizes[i] for i in open_)
            way = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
            up = min(((1 - out[i]) / w if w > 0 else out[i] / -w) for i, w in zip(open_, way, strict=True) if w)
            down = min((out[i] / w if w > 0 else (1 - out[i]) / -w) for i, w in zip(open_, way, strict=True) if w)
            step = up if draw.random() * (up + down) < down else -down
            for i, w in zip(open_, way, strict=True):
                moved = out[i] + step * w
                out[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            open_ = [i for i in open_ if 0.0 < out[i] < 1.0]
    if land and open_:
        others = sum(x * s for k, (x, s) in enumerate(zip(out, sizes, strict=True)) if k not in open_)
        best = min(product((0.0, 1.0), repeat=len(open_)), key=lambda xs: abs(others + sum(x * sizes[i] for x, i in zip(xs, open_, strict=True)) - wanted))
        for i, x in zip(open_, best, strict=True):
            out[i] = x
    if land:
        _exchange(out, sizes, [k for k, chance in enumerate(chances) if 0.0 < chance < 1.0], wanted)
    return out


def _exchange(out: list[float], sizes: list[int], free: list[int], wanted: float) -> None:
    """Turn one or two choices among ``free`` at a time while that brings the total size nearer to ``wanted``."""
    gap = wanted - sum(x * s for x, s in zip(out, sizes, strict=True))
    while len(free) > 1:
        steps = np.array([sizes[k] * (1 - 2 * out[k]) for k in free])
        order = np.argsort(steps, kind="stable")
        # For each choice the partner that, turned with it, comes nearest: a neighbour of what is left of the gap.
        after = np.searchsorted(steps[order], gap - steps)
        partner = np.stack([order[np.clip(after + d, 0, len(free) - 1)] for d in (-2, -1, 0, 1)])
        left = np.abs(gap - steps - np.where(partner == np.arange(len(free)), 0, steps[partner]))
        way, k = np.unravel_index(np.argmin(left), left.shape)
        if left[way, k] >= abs(gap) - 1e-6:
            break
        for i in {int(k), int(partner[way, k])}:
            gap -= steps[i]
            out[free[i]] = 1 - out[free[i]]


def _settle_block(docs: pd.DataFrame) -> pd.DataFrame:
    docs = docs.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")  # small ones stay open
    first = docs.iloc[0]
    seed = f"{first['source']}/{first['block']}/{first['blocks']}"
    return docs.assign(chance=settle(docs["chance"].tolist(), docs["size"].tolist(), bool(first["blocks"] == 1), seed))


def mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` from ``doc_id, source, size``.

    ``copies`` says how often the mix takes the document.  A null source is a
    source of its own, and repeated rows are documents of their own.
    """
    sizes = sizes.select("doc_id", "source", "size").checkpoint()
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "_source")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    todo = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("whole", F.floor(rate + 1e-12).cast("int"))
        .withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .drop("_source")
    )
    settled = []
    while True:
        blocks = F.ceil(F.col("docs") / block_rows).cast("int")
        dealt = todo.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id", "blocks"), "blocks").cast("int"))
        done = dealt.groupBy("source", "block").applyInPandas(_settle_block, dealt.schema).drop("block").checkpoint()
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.filter(~is_open).drop("blocks"))
        rest = done.filter(is_open).drop("docs", "blocks")
        if rest.isEmpty():
            break
        counts = rest.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("docs"))
        todo = rest.join(counts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    copies = F.col("whole") + F.col("chance").cast("int")
    return reduce(DataFrame.unionByName, settled).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
