"""Connected components by alternating stars.

Each round rewires the graph twice without changing what is connected.  The
large star links every greater neighbour of a node to the least node around it,
the small star does the same for its lesser neighbours.  Paths shrink to less
than half at each turn, so even a long chain takes few rounds, and the rounds
go on until nothing changes.  A hub (a merchant with a tenth of all payments)
is combined map side, since only the least neighbour of a node is needed.

Each round's edges are written with ``checkpoint()``, so lineage stays one
round long and a lost executor costs one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, both: bool) -> DataFrame:
    """One star step over ``src > dst`` edges; ``both`` looks at all neighbours, else at lesser ones."""
    around = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    if both:
        around = around.unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("_least")).select("u", F.least("u", "_least").alias("m"))
    joined = around.join(least, "u")
    moved = joined.filter(F.col("v") > F.col("u")).select("v", "m") if both else joined.select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
    return moved.filter(F.col("v") != F.col("m")).select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of an undirected ``src, dst`` edge list.

    ``component`` is the least node connected with it.  Edges with a null end
    are left out; an edge from a node to itself names a component of one.
    """
    given = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    given = given.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    stars, before = given.filter(F.col("src") != F.col("dst")), None
    while True:
        stars = _star(_star(stars, both=True), both=False).checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = given.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return nodes.join(stars.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``component_labels`` with each component's number of nodes as ``component_size``."""
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
