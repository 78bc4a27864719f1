"""Connected components of a graph given as a distributed table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, written first so that a node with very many links can be split in the join."""
    return stored(edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low")), "lowest_neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of ids); the component is its smallest node.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node it knows.  Links turn into stars around the smallest
    nodes and never grow in number; rounds grow with the logarithm of a
    component's length.  Each round is checkpointed.  Links to NULL and from a
    node to itself are left out.
    """
    one, other = links.columns[:2]
    edges = (
        links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"), F.col(one).isNotNull() & F.col(other).isNotNull())
        .toDF("a", "b", "known")
        .where("known AND a <> b")
        .select("a", "b")
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_lowest(both), F.col("a") == F.col("of"))
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
            .checkpoint()
        )
        low = _lowest(large)
        tied = large.join(low, F.col("a") == F.col("of")).where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = tied.union(low.select(F.col("of").alias("a"), F.col("low").alias("b"))).distinct().checkpoint()


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to ``n - 1`` linked by ``a[i] - b[i]``: the smallest node each is connected to."""
    roots = np.arange(n)
    while True:
        low = np.minimum(roots[a], roots[b])
        now = roots.copy()
        np.minimum.at(now, a, low)
        np.minimum.at(now, b, low)
        now = now[now]
        if (now == roots).all():
            return roots
        roots = now
