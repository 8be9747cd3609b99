"""Connected components of links between ids, as Spark joins and aggregations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.tasks import settled


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each id's neighbours to the smallest id around it: the larger
    neighbours (large star), or the id itself and the smaller ones."""
    around = edges.union(edges.select("b", "a")) if large else edges
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    near = around.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))
    moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if large else \
        near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id; the component is its smallest id.

    `links` has two columns of ids; order, repeats and self-links do not
    matter.  The number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    edges = settled(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    state = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state or not mark[0]:
            break
        state = mark
        edges = settled(_star(_star(edges, large=True), large=False))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index connected to each of n indices by the pairs (a, b)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            return root
