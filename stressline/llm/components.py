"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressline.llm.common import kept


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours on the least of them.

    With ``larger`` every neighbour above the node moves there, else those
    below it and the node itself.  Only sums over an edge's end are grouped, so
    a node with very many neighbours is pre-reduced before its shuffle.
    """
    if larger:
        edges = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("m"))
    moved = edges.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(least.select("u", F.col("m").alias("v")))
    return moved.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node on an edge; root is the least node it can reach.

    ``edges`` has two columns of one orderable type.  NULL ends, loops and
    repeated edges change nothing.  Large and small star steps alternate until
    no edge moves; the rounds grow with the logarithm of the graph's size.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"`{a}` IS NOT NULL AND `{b}` IS NOT NULL")
    pairs = kept(pairs.where("u > v").distinct())
    before = None
    while True:
        pairs = kept(_stars(_stars(pairs, larger=True), larger=False))
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
