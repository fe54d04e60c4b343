"""Exact top-k search by inner product with a pivot table.

A few dozen vectors of the table serve as pivots, and each vector's distances
to all of them are computed once.  For a query q and a candidate x the triangle
inequality gives a lower bound on their distance, the greatest difference of
their distances to one pivot.  That bounds the inner product from above, as
2 <q, x> = |q|^2 + |x|^2 - |q - x|^2.  Candidates are evaluated in order of
their bounds until no bound reaches the k-th best score so far, so no neighbour
is missed.  How many candidates are left out depends on the vectors: most where
they form clusters, few where they lie evenly around.

Queries and candidates are dealt to blocks by a hash of their id, and each pair
of blocks is one task of bounded size.  A block of queries takes ``QUERY_BYTES``,
as every candidate is sent to each of them.  Vectors are whole numbers, so scores
are exact; shorter vectors count as padded with zeros.  Rows that share an id
or a vector are candidates of their own, but for queries of the same id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 48
PIVOT_SAMPLE = 4096
QUERY_BYTES = 2**25
CANDIDATE_ROWS = 8192


def scaled(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale).cast("bigint")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> pd.DataFrame:
    """Up to ``pivots`` rows that lie far apart, from the ``PIVOT_SAMPLE`` rows of least hash."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toPandas()
    if sample.empty:
        return sample
    points = _matrix(sample["vector"], int(sample["vector"].map(len).max()))
    chosen, apart = [0], ((points - points[0]) ** 2).sum(1)
    while len(chosen) < min(pivots, len(points)) and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((points - points[chosen[-1]]) ** 2).sum(1))
    return sample.iloc[chosen]


def pivot_table(vectors: DataFrame, pivots: pd.DataFrame, width: int) -> DataFrame:
    """``vectors`` with the distances of each to all pivots."""
    points = _matrix(pivots["vector"], width)

    @F.pandas_udf("array<float>")
    def distances(column: pd.Series) -> pd.Series:
        x = _matrix(column, width)
        squares = (x**2).sum(1)[:, None] + (points**2).sum(1)[None, :] - 2 * x @ points.T
        return pd.Series(list(np.sqrt(np.maximum(squares, 0)).astype(np.float32)))

    return vectors.withColumn("pivots", distances("vector"))


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query among those of one block."""
    q, x = _matrix(queries["vector"], width), _matrix(candidates["vector"], width)
    q_far, x_far = np.stack(queries["pivots"]), np.stack(candidates["pivots"])
    q_ids, x_ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    x_norm = (x**2).sum(1)
    slack = 2.0 + 4e-6 * (x_norm.max() + (q**2).sum(1).max())  # for the distances' rounding
    found = []
    for i in range(len(q)):
        apart = np.abs(x_far - q_far[i]).max(1).astype(np.float64)
        bound = ((q[i] ** 2).sum() + x_norm - apart**2) / 2 + slack
        order = np.argsort(-bound, kind="stable")
        best_score, best_id = np.empty(0), np.empty(0, dtype=np.int64)
        at, step = 0, 64
        while at < len(order) and (len(best_score) < k or bound[order[at]] >= best_score[-1]):
            part = order[at : at + step]
            part = part[x_ids[part] != q_ids[i]]
            score, ids = np.concatenate([best_score, x[part] @ q[i]]), np.concatenate([best_id, x_ids[part]])
            top = np.lexsort((ids, -score))[:k]
            best_score, best_id = score[top], ids[top]
            at, step = at + step, step * 2
        found.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": best_id, "score": best_score.astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best ``k`` other rows for each query row.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows
    without a vector take no part.  Ties go to the smaller id.
    """
    usable = vectors.select("vec_id", "vector").filter("vector is not null")
    schema = "query_id long, vec_id long, score long"
    totals = usable.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count(F.when(is_query, 1))).first()
    rows, width, asked = totals
    if not rows or not width or not asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    table = pivot_table(usable, choose_pivots(usable), width).checkpoint()
    q_blocks, x_blocks = -(-asked * (8 * width + 4 * PIVOTS) // QUERY_BYTES), -(-rows // CANDIDATE_ROWS)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint")))
        )

    queries = dealt(table.filter(is_query), "q_block", q_blocks, "x_block", x_blocks)
    candidates = dealt(table, "x_block", x_blocks, "q_block", q_blocks)

    def search(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if q.empty or x.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(q, x, width, k)

    found = queries.groupBy("q_block", "x_block").cogroup(candidates.groupBy("q_block", "x_block")).applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
