"""Near-duplicate embeddings by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import group_starts, whole_groups
from tidemark.llm.components import Forest, connected_components, split_hot_groups
from tidemark.llm.vectors import matrix, usable_vectors
from tidemark.session import stored

#: Single precision decides cosines farther than this from the limit; double precision decides the rest.
ROUGH = 2e-5


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 6
    #: Vectors aimed at in a leaf, without the overlap.
    leaf_rows: int = 512
    #: Half width of the overlap at a split, in standard deviations of the gap that the split sees
    #: between two vectors at the least similarity.
    spill: float = 0.8
    #: Splits are fitted on so many vectors at most, those whose ids hash lowest; all vectors are then dealt to leaves.
    sample: int = 8192
    seed: int = 11


@dataclass(frozen=True)
class Trees:
    """Directions by tree and level, and a threshold for every inner node (root first, then level by level)."""
    directions: np.ndarray
    thresholds: np.ndarray
    margin: float

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and leaf codes: a vector within the margin of a split goes down both sides."""
        rows, codes = [], []
        for tree, directions in enumerate(self.directions):
            at, node = np.arange(len(unit)), np.zeros(len(unit), dtype=np.int64)
            for direction in directions:
                gap = (unit @ direction)[at] - self.thresholds[tree][node]
                left, right = gap < self.margin, gap >= -self.margin
                at, node = np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
            rows.append(at)
            codes.append(node + (tree << 40))
        return np.concatenate(rows), np.concatenate(codes)


def fit_trees(sample: np.ndarray, depth: int, least: float, s: ForestSettings) -> Trees:
    """Split the sample at medians along random directions; nodes it doesn't reach take their parent's threshold."""
    rng = np.random.default_rng(s.seed)
    size = sample.shape[1]
    directions = rng.standard_normal((s.trees, depth, size))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds = np.zeros((s.trees, 2**depth))
    for tree in range(s.trees):
        members = {0: np.arange(len(sample))}
        for level in range(depth):
            along = sample @ directions[tree, level]
            for node in range(2**level - 1, 2**(level + 1) - 1):
                own = members.pop(node)
                middle = np.median(along[own if len(own) else slice(None)])
                thresholds[tree, node] = middle
                members[2 * node + 1], members[2 * node + 2] = own[along[own] < middle], own[along[own] >= middle]
    return Trees(directions, thresholds, s.spill * np.sqrt((2 - 2 * least) / size))


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95,
                 settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more and group what links connect.

    Returns for every row ``id``, ``n_links`` (other rows linked to it directly) and
    ``component_id`` (the smallest id it reaches, its own included).  Rows
    that can't be compared (see ``usable_vectors``) link with nothing.

    Equal vectors are compared once and counted as often as they stand, whatever their
    ids; ids may repeat, as each row has its own result.  Leaves are
    searched whole, crowded ones in several tasks; a pair that shares several
    leaves counts in the first of them.  Only counts and the links that connect something
    new leave a task.
    """
    usable = stored(usable_vectors(table, id_col, vector_col), "vectors")
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
                            .withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    everything = table.select(F.col(id_col).cast("long").alias("id"), F.when(F.col(id_col).isNotNull(), F.col(vector_col)).alias("vector"))
    count = distinct.count()
    if not count:
        return everything.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    sample = np.array([r.vector for r in distinct.orderBy(F.xxhash64("vector"), "id").limit(settings.sample).select("vector").collect()], dtype=np.float64)
    depth = max(0, int(np.ceil(np.log2(count / settings.leaf_rows))))
    trees = fit_trees(sample / np.linalg.norm(sample, axis=1, keepdims=True), depth, least, settings)
    found = stored(_search(_to_leaves(distinct, trees), least, 4 * settings.leaf_rows), "vector-links")
    nodes = connected_components(found.filter("b is not null").select("a", "b"))
    links = found.filter("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("others"))
    groups = (distinct.join(links, "id", "left").join(nodes.withColumnRenamed("node", "id"), "id", "left")
                      .select("vector", "first_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                              F.coalesce("component", "id").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(smallest, "component").select("vector", "n_links", "component_id")
    return everything.join(linked, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _to_leaves(distinct: DataFrame, trees: Trees) -> DataFrame:
    """One row per vector and leaf; each also lists all leaves of its vector."""
    kind = dict(distinct.dtypes)["vector"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                unit = matrix(part["vector"])
                at, code = trees.leaves(unit / np.linalg.norm(unit, axis=1, keepdims=True))
                order = np.lexsort((code, at))
                at, code = at[order], code[order]
                own = pa.array(np.split(code, group_starts([at])[1:]), pa.list_(pa.int64()))
                rows = part.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(code), own.take(pa.array(at)), rows["id"], rows["copies"], rows["vector"]],
                                                 ["leaf", "leaves", "id", "copies", "vector"])
    return distinct.select("id", "copies", "vector").mapInArrow(run, f"leaf long, leaves array<long>, id long, copies long, vector {kind}")


def _search(leaves: DataFrame, least: float, limit: int) -> DataFrame:
    """Per vector and leaf the copies it links with (``a``, ``links``), and the links that connect (``a``, ``b``)."""
    groups = ["leaf", "lo", "hi"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, groups, 4096):
            starts = group_starts([table[k].to_numpy() for k in groups])
            for start, end in zip(starts, [*starts[1:], table.num_rows]):
                if end - start > 1:
                    yield _compare(table.slice(start, end - start), least)

    dealt = split_hot_groups(leaves, ["leaf"], "id", limit)
    return dealt.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(run, "a long, b long, links long")


def _compare(table: pa.Table, least: float) -> pa.RecordBatch:
    ids, copies, part = (table[k].to_numpy() for k in ("id", "copies", "part"))
    unit = matrix(table["vector"])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rough = unit.astype(np.float32)
    before = _earlier_leaves(table)
    across = table["lo"][0].as_py() != table["hi"][0].as_py()
    links, forest = np.zeros(len(ids), dtype=np.int64), Forest(len(ids))
    for i in range(0, len(ids), 512):
        cosines = rough[i:i + 512] @ rough.T
        all_a, all_b = np.nonzero(cosines >= least - ROUGH)
        sure = cosines[all_a, all_b] >= least + ROUGH
        for j in range(0, len(all_a), 1 << 16):
            a, b, known = all_a[j:j + (1 << 16)] + i, all_b[j:j + (1 << 16)], sure[j:j + (1 << 16)].copy()
            close = np.flatnonzero(~known)
            known[close] = np.einsum("ij,ij->i", unit[a[close]], unit[b[close]]) >= least
            known &= (part[a] != part[b]) if across else (a != b)
            a, b = a[known], b[known]
            forest.join(a, b)
            new = ~(before[a] & before[b]).any(axis=1)
            np.add.at(links, a[new], copies[b[new]])
    item, root = forest.branches()
    some = np.flatnonzero(links)
    none = pa.nulls(len(some), pa.int64())
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([ids[item], ids[some]])), pa.concat_arrays([pa.array(ids[root]), none]),
        pa.concat_arrays([pa.nulls(len(item), pa.int64()), pa.array(links[some])])], ["a", "b", "links"])


def _earlier_leaves(table: pa.Table) -> np.ndarray:
    """One bit per vector and leaf for the leaves that come before this one, packed: two vectors that share a bit have met before."""
    leaves = table["leaves"].combine_chunks()
    codes, rows = leaves.flatten().to_numpy(), np.repeat(np.arange(len(leaves)), leaves.value_lengths().to_numpy())
    earlier = codes < table["leaf"][0].as_py()
    names, column = np.unique(codes[earlier], return_inverse=True)
    bits = np.zeros((len(leaves), 64 * (len(names) // 64 + 1)), dtype=bool)
    bits[rows[earlier], column] = True
    return np.packbits(bits, axis=1).view(np.uint64)
