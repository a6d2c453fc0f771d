"""Connected components of a large graph: distributed union-find by star contraction.

Each round links every node straight to the smallest node it can see, first
among its larger neighbours and then among its smaller ones.  Paths shrink
to stars in a few rounds.  A hub costs one aggregated row per round, never a
collected list of its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node but the smallest of each component.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, and links with a null are ignored.  The
    component is its smallest node.  Nodes that appear in no result row are
    their own component, so callers left-join and fall back to the node.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = staged(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = staged(_small_star(_large_star(edges)), "stars")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
