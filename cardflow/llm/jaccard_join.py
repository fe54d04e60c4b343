"""Exact similarity join of texts by the Jaccard similarity of their word n-grams.

Equal sets are first reduced to one.  The rest is partitioned into groups of
similar sets: near copies mostly share their least n-gram hash, and large groups
are dealt into parts of bounded size.  A token-group matrix, stored as rows
``token, group``, holds the union of each group's tokens.  A query of n tokens can
only reach the threshold t with a member if they share t n tokens or more.  The
first k of these stand among the first (1 - t) n + k tokens of both, so only these
are stored, and a group whose union holds fewer than k of the query's is never
opened.  Any order of tokens serves for that, as long as all sets use the same;
tokens met in many documents come last, so common passages do not make groups
qualify.

Opened groups are checked exactly.  First each group is compared within itself
and with the leading set of its family, which joins most families at once;
then linked sets are grouped by component, the others by their most common token,
and queries open the groups of other components that they qualify for.  All
links count, though only those that join components are written.

Texts without words have an empty set, linked with nothing.  A text with fewer
words than an n-gram is one n-gram.  Rows that share an id are one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.expressions import let, words
from cardflow.operators.graph import component_labels

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most rows of a group, of the queries compared with it at a time, and about the most tokens of either.
GROUP_ROWS = 512
QUERY_ROWS = 512
PART_TOKENS = 1_000_000
#: Tokens ordered last: those that open at least ``COMMON_IN`` documents, at most ``COMMON_MOST`` of them (8 bytes each).
COMMON_IN = 24
COMMON_MOST = 250_000
#: Tokens that a query must share with a group's union, k above; fewer if the threshold asks for fewer.
LEAST_SHARED = 4
#: Up to so many rows of ids or keys are sent to the rows they belong to; beyond that, both sides are shuffled.
BROADCAST_ROWS = 1_000_000
_COLUMNS = 2_048


def shingles(text: Column, width: int) -> Column:
    """Sorted distinct hashes of a text's ``width``-word n-grams; A to Z count as lower case."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    hashes = F.transform(words(lowered), lambda w: F.xxhash64(w))

    def grams(h: Column) -> Column:
        full = F.transform(F.slice(h, 1, F.size(h) - (width - 1)), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, width))))
        short = F.array(F.xxhash64(*(F.get(h, F.lit(k)) for k in range(width - 1))))
        return F.when(F.size(h) >= width, F.sort_array(F.array_distinct(full))).when(F.size(h) > 0, short).otherwise(h)

    return let(hashes, grams)


def _must_share(n: Column, percent: int) -> Column:
    """How many tokens a set of ``n`` must share with one that is similar enough."""
    return F.ceil(n * percent / F.lit(100.0) - 1e-9).cast("int")


def _first(n: Column, percent: int, shared: int) -> Column:
    """How many first tokens hold the first ``shared`` common ones of any similar set."""
    least = _must_share(n, percent)
    return n - least + F.least(least, F.lit(shared))


def _common_last(common: np.ndarray):
    """A column function: the first ``n`` tokens of a set, with ``common`` ones ordered last."""

    @F.arrow_udf("array<bigint>")
    def first(tokens: pa.Array, n: pa.Array) -> pa.Array:
        flat, sizes = tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy()
        wanted = np.minimum(n.to_numpy(), sizes)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        late = common[np.minimum(np.searchsorted(common, flat), len(common) - 1)] == flat if len(common) else np.zeros(len(flat), dtype=bool)
        order = np.argsort(doc * 2 + late, kind="stable")
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        offsets = np.concatenate([[0], np.cumsum(wanted)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat[order][place < np.repeat(wanted, sizes)]))

    return first


def _similar(rows: list[np.ndarray], others: int, percent: int) -> np.ndarray:
    """Which of all ``rows`` reach the threshold with which of the first ``others`` rows."""
    sizes = np.array([len(r) for r in rows], dtype=np.int64)
    row = np.repeat(np.arange(len(rows)), sizes)
    _, column, met = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    shared = met > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(rows), others), dtype=np.float32)
    for low in range(0, int(shared.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        dense = np.zeros((len(rows), _COLUMNS), dtype=np.float32)
        dense[row[part], column[part] - low] = 1
        both += dense @ dense[:others].T
    similar = np.empty(both.shape, dtype=bool)
    for low in range(0, others, 64):
        met = both[:, low : low + 64].astype(np.int64)
        similar[:, low : low + 64] = 100 * met >= percent * (sizes[:, None] + sizes[None, low : min(low + 64, others)] - met)
    return similar


def _edges(ids: np.ndarray, similar: np.ndarray) -> pd.DataFrame:
    """Edges from each row that has a link to the first row connected with it."""
    others, label = similar.shape[1], np.arange(len(ids))
    linked = similar.copy()
    linked[np.arange(others), np.arange(others)] = True
    while True:
        near = np.where(linked, label[None, :others], len(ids)).min(1)
        new = np.minimum(label, near)
        back = np.where(linked, new[:, None], len(ids)).min(0)
        new[:others] = np.minimum(new[:others], back)
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(ids))
    return pd.DataFrame({"src": ids[moved], "dst": ids[label[moved]]})


def _sent(rows: DataFrame) -> DataFrame:
    """Narrow ``rows`` to join with, broadcast if they are few enough, so that no hot key draws its rows into one task."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _parts(rows: DataFrame, key: str, most: int, out: str) -> DataFrame:
    """Deal the rows of each ``key`` into parts of about ``most`` rows or ``PART_TOKENS`` tokens, by a hash of their id."""
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / most), F.ceil(F.sum("n") / PART_TOKENS))
    several = _sent(rows.groupBy(key).agg(parts.alias("_parts")).filter("_parts > 1"))
    return rows.join(several, key, "left").withColumn(out, F.pmod(F.xxhash64("id"), F.coalesce("_parts", F.lit(1)))).drop("_parts")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Documents are linked if 100 * intersection >= ``percent`` * union;
    ``component_id`` is the least id reachable by links.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sets = source.select("id", shingles(F.col("text"), width).alias("tokens")).withColumn("n", F.size("tokens"))

    opening = sets.select(F.explode(F.slice("tokens", F.lit(1), _first(F.col("n"), percent, 1))).alias("token"))
    often = opening.groupBy("token").count().filter(F.col("count") >= COMMON_IN).orderBy(F.desc("count"), "token").limit(COMMON_MOST)
    common = np.sort(often.select("token").toPandas()["token"].to_numpy(dtype=np.int64))

    signed = sets.select(
        "id", "n", F.xxhash64("tokens").alias("sign"), F.xxhash64(F.lit(1), "tokens").alias("sign2"),
        F.get("tokens", F.lit(0)).alias("family"), _common_last(common)(F.col("tokens"), _first(F.col("n"), percent, LEAST_SHARED)).alias("first"),
    ).checkpoint()
    same = ["n", "sign", "sign2"]
    distinct = signed.filter("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("family").alias("family"))
    members = _parts(distinct, "family", GROUP_ROWS, "part").withColumn("group", F.xxhash64("family", "part")).checkpoint()

    def with_tokens(rows: DataFrame) -> DataFrame:
        """``rows`` with the tokens of their documents, made from the texts so that whole sets move only once, to their group."""
        chosen = source.join(_sent(rows), "id")
        return chosen.select(*(F.col(c).alias(c) for c in rows.columns), shingles(F.col("text"), width).alias("tokens"))

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        return _edges(rows["id"].to_numpy(), _similar(list(rows["tokens"]), len(rows), percent))

    # Links within each group and to the leading set of its family.
    edge, several = "src long, dst long", F.count(F.lit(1)).alias("rows")
    groups = members.groupBy("group", "family").agg(several)
    families = members.groupBy("family").agg(F.min("id").alias("leader"), several).filter("rows > 1")
    inside = members.join(_sent(groups.filter("rows > 1").select("group")), "group").select("id", "group")
    leaders = groups.join(families, "family").select(F.col("leader").alias("id"), "group")
    compared = inside.unionByName(leaders).distinct()
    near = with_tokens(compared).groupBy("group").applyInPandas(within, edge).checkpoint()
    label = F.coalesce("component", "id")
    joined = component_labels(near).withColumnRenamed("node", "id")
    placed = members.withColumnRenamed("group", "old").join(joined, "id", "left")
    placed = placed.withColumn("alone", F.col("component").isNull()).withColumn("component", label).checkpoint()

    # Only tokens that more than one component has can lead to further links.
    reach = (F.min("component").alias("lo"), F.max("component").alias("hi"))
    opened = signed.select("id", "sign", "first").join(_sent(placed.select("id", "sign", "component")), ["id", "sign"])
    tokens = opened.select("id", F.explode("first").alias("token"), "component")
    shared = tokens.groupBy("token").agg(*reach, F.count(F.lit(1)).alias("docs")).filter("lo < hi").select("token", "docs")
    met = tokens.drop("component").join(shared, "token").checkpoint()

    # Linked sets share groups by component, which none of their own need to open, the others by their most common
    # token, so that a common token stands in few groups.
    commonest = met.groupBy("id").agg(F.max(F.struct("docs", "token"))["token"].alias("commonest"))
    kin = F.when(F.col("alone"), F.xxhash64(F.lit("alone"), "commonest")).otherwise(F.xxhash64(F.lit("linked"), "component"))
    placed = _parts(placed.select("id", "n", "old", "component", "alone").join(commonest, "id").withColumn("kin", kin), "kin", GROUP_ROWS, "part")
    placed = placed.select("id", "n", "old", "component", F.xxhash64("kin", "part").alias("group")).checkpoint()

    # The token-group matrix.
    met = met.select("id", "token").join(placed.select("id", "n", "group", "component"), "id").checkpoint()
    matrix = met.groupBy("token", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.count(F.lit(1)).alias("held"))
    mixed = (F.min("old") < F.max("old")).alias("mixed")
    matrix = matrix.join(placed.groupBy("group").agg(*reach, mixed), "group")
    queries = met.withColumnRenamed("group", "own")
    new = (F.col("lo") != F.col("component")) | (F.col("hi") != F.col("component"))
    within_own = (F.col("own") == F.col("group")) & F.col("mixed") & (F.col("held") > 1)
    apart = (F.col("own") > F.col("group")) | within_own
    fits = (F.col("n") * 100 >= F.col("least") * percent) & (F.col("most") * 100 >= F.col("n") * percent)
    qualified = (
        queries.join(matrix, "token").filter(apart & fits & new)
        .groupBy("id", "group", "n").agg(F.count(F.lit(1)).alias("met"))
        .filter(F.col("met") >= F.least(_must_share(F.col("n"), percent), F.lit(LEAST_SHARED)))
        .select("id", "group", "n")
    )
    asked = _parts(qualified.checkpoint(), "group", QUERY_ROWS, "turn").checkpoint()

    def across(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if found.empty or queries.empty:
            return pd.DataFrame({"src": [], "dst": []}, dtype="int64")
        ids = np.concatenate([found["id"].to_numpy(), queries["id"].to_numpy()])
        return _edges(ids, _similar([*found["tokens"], *queries["tokens"]], len(found), percent))

    found = placed.select("id", "group").join(_sent(asked.select("group", "turn").distinct()), "group")
    far = with_tokens(found).groupBy("group", "turn").cogroup(with_tokens(asked).groupBy("group", "turn")).applyInPandas(across, edge)

    labels = component_labels(near.unionByName(far))
    classes = distinct.select(*same, "id").join(labels.withColumnRenamed("node", "id"), "id", "left").select(*same, label.alias("component_id"))
    return signed.join(classes, same, "left").select(
        F.col("id").alias(key), F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
