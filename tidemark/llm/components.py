"""Connected components of a link table, and the splitting of hot groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; rows with a null or with
    ``a = b`` say nothing and are ignored.  Returns ``node``, ``component``
    for the nodes of the other rows; nodes without links are not returned.

    Alternates two steps until the links no longer change: every node hands
    its larger neighbours to its smallest one, then every node and its
    smaller neighbours point at the smallest.  Both are a partial aggregate and an
    equi-join, so a node with very many links is split like any skewed join
    key, and the number of rounds grows with the logarithm of the nodes.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.filter("a <> b").select(*ordered).distinct(), "links")
    state = _signature(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.filter("a <> b").distinct(), "links")
        before, state = state, _signature(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free hash of distinct rows: equal for equal tables."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def split_hot_groups(rows: DataFrame, keys: list[str], item: str, limit: int) -> DataFrame:
    """Deal groups of more than ``limit`` rows out to several tasks without losing a pair.

    Adds ``part``, ``lo`` and ``hi``.  A larger group is hashed by ``item``
    into parts of about ``limit`` rows, and each row goes to the groups
    ``(keys, lo, hi)`` of its part with every part: any two rows of one part
    meet where ``lo = hi``, two of different parts where ``lo < hi``.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / limit).cast("int").alias("parts")).filter("parts > 1")
    dealt = (rows.join(stored(sizes, "hot-groups"), keys, "left")
                 .withColumn("parts", F.coalesce("parts", F.lit(1)))
                 .withColumn("part", F.pmod(F.xxhash64(item), "parts").cast("int")))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other"))
                 .drop("parts", "other"))


class Forest:
    """Union-find over ``n`` items, by whole arrays of links."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up

    def branches(self) -> tuple[np.ndarray, np.ndarray]:
        """Each item that isn't a root, and its root: the fewest links that connect as much."""
        items = np.flatnonzero(self.root != np.arange(len(self.root)))
        return items, self.root[items]
