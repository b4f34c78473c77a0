"""Connected components of a graph held in a DataFrame.

Alternates two star contractions until the edges stop changing: every node
links its larger neighbours to its least neighbour, then its smaller ones.
Each step is an aggregation with map-side partial minima and an equi-join, so
a node with very many neighbours is neither gathered nor expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonfold.llm.text import saved


def _link_to_least(pairs: DataFrame) -> DataFrame:
    """For neighbour pairs (u, v), link each v to the least of u and u's neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = both.filter("v > u").join(least, "u")
    return larger.select(F.col("v").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    own = down.select("u", F.col("u").alias("v")).distinct()
    return _link_to_least(down.unionByName(own)).filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the least node reachable.

    Loops, repeated edges and edges with a NULL end add nothing. Nodes without
    an edge to another node are not returned.
    """
    now = saved(edges.select("a", "b").filter("a <> b").distinct())

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()

    before, after = None, state(now)
    while before != after:
        now = saved(_small_star(_large_star(now)))
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
