"""Nearest vectors by inner product, from randomly rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import group_starts, whole_groups
from tidemark.llm.vectors import matrix, usable_vectors
from tidemark.session import stored

#: Vectors of a block: every query block meets every block of candidates in one task.
BLOCK = 8192


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One bit per rotated component, packed; each vector's norm; and its code's cosine with the vector itself."""
    norms = np.linalg.norm(vectors, axis=1)
    turned = vectors @ turn / norms[:, None]
    return np.packbits(turned > 0, axis=1), norms, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(codes: np.ndarray, norms: np.ndarray, cosines: np.ndarray, queries: np.ndarray, turn: np.ndarray,
             errors: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries x vectors) and how far the true ones may lie from them.

    Dividing the code's inner product by its cosine makes the estimate unbiased; the
    error falls with the root of the dimension, and ``errors`` is the number of its standard deviations allowed for.
    """
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    products = (queries @ turn).astype(np.float32) @ signs.T / np.float32(np.sqrt(size)) * (norms / cosines).astype(np.float32)
    spread = norms * np.sqrt(np.maximum(0, 1 - cosines**2)) / cosines * errors / np.sqrt(max(1, size - 1))
    return products, np.linalg.norm(queries, axis=1)[:, None].astype(np.float32) * spread.astype(np.float32)


def inner(left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of ``left[a]`` with ``right[b]``, summed component by component, so equal vectors score equally."""
    total = np.zeros(len(a))
    for x, y in zip(left.T, right.T):
        total += x[a] * y[b]
    return total


def rough_inner(left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray, rows: int = 1 << 14) -> np.ndarray:
    """The same up to rounding, a bounded number of pairs at a time."""
    return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", left[a[i:i + rows]], right[b[i:i + rows]]) for i in range(0, len(a), rows))])


def nearest(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            errors: float = 2.5, seed: int = 7) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` (of column ``id``) holds.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score`` (the inner product of the original
    vectors), equal scores by id.  A row isn't its own neighbour.  Rows that can't be compared (see
    ``usable_vectors``) take no part.  Rows that repeat both id and vector count once.

    Every row is in the index.  Codes give each inner product with an error bound; the vectors whose bound
    reaches the k-th best already known are ranked by their original values.
    """
    rows = stored(usable_vectors(table, id_col, vector_col).distinct(), "vectors").withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    sizes = rows.agg(F.count("*").alias("n"), F.sum(F.col("is_query").cast("int")).alias("queries"), F.max(F.size("vector")).alias("size")).first()
    if not sizes.queries:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    turn = rotation(sizes.size, seed)
    deal = lambda of: F.pmod(F.xxhash64("id"), F.lit(ceil(of / BLOCK))).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.lit(ceil(of / BLOCK) - 1)))
    # Each pair of a query block and a candidate block gets its own copy of both.
    asked = rows.filter("is_query").select(deal(sizes.queries).alias("asked"), every(sizes.n).alias("block"), F.lit(True).alias("is_query"), "id", "vector")
    known = rows.select(every(sizes.queries).alias("asked"), deal(sizes.n).alias("block"), F.lit(False).alias("is_query"), "id", "vector")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, ["asked", "block"], BLOCK):
            starts = group_starts([part["asked"].to_numpy(), part["block"].to_numpy()])
            for start, end in zip(starts, [*starts[1:], part.num_rows]):
                yield from _search(part.slice(start, end - start), k, turn, errors)

    found = (asked.unionByName(known).repartition("asked", "block").sortWithinPartitions("asked", "block")
                  .mapInArrow(run, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _search(block: pa.Table, k: int, turn: np.ndarray, errors: float) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of the block's candidates for each of its queries."""
    asks = block["is_query"].to_numpy()
    ids, vectors = block["id"].to_numpy(), matrix(block["vector"])
    q_ids, queries, ids, vectors = ids[asks], vectors[asks], ids[~asks], vectors[~asks]
    if not len(q_ids) or not len(ids):
        return
    index = encode(vectors, turn)
    norms = np.linalg.norm(queries, axis=1) * index[1].max()  # the scale of rounding errors
    for i in range(0, len(q_ids), 256):
        own, own_ids = queries[i:i + 256], q_ids[i:i + 256]
        guess, bound = estimate(*index, own, turn, errors)
        itself = own_ids[:, None] == ids[None, :]
        guess[itself] = -np.inf
        few = min(10 * k, len(ids))
        first = np.argpartition(-guess, few - 1, axis=1)[:, :few]
        scores = rough_inner(own, np.repeat(np.arange(len(own)), few), vectors, first.ravel()).reshape(first.shape)
        scores[np.take_along_axis(itself, first, axis=1)] = -np.inf
        # The k-th best of those that look best is a score that every other one has to reach.
        reached = -np.partition(-scores, k - 1, axis=1)[:, k - 1] if few >= k else np.full(len(own), -np.inf)
        reached -= 1e-9 * norms[i:i + 256]
        open_ = guess + bound >= reached[:, None].astype(np.float32) - np.float32(1e-5) * norms[i:i + 256, None].astype(np.float32)
        np.put_along_axis(open_, first, True, axis=1)
        q, v = np.nonzero(open_ & ~itself)
        kept = rough_inner(own, q, vectors, v) >= reached[q]
        q, v = q[kept], v[kept]
        score = inner(own, q, vectors, v)
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        best = place < k
        yield pa.RecordBatch.from_arrays([pa.array(own_ids[q[best]]), pa.array(ids[v[best]]), pa.array(score[best])], ["query_id", "id", "score"])
