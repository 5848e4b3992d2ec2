"""Near duplicates by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import group_starts, map_slices, whole_groups
from tidemark.llm.components import Forest, connected_components, split_hot_groups
from tidemark.session import stored

SEED = 42
#: Bits by which each level of the index lengthens the pattern that a node's fingerprints share.
LEVEL_BITS = 8
#: Fingerprints of one group in one task; larger groups are dealt out.
GROUP_ROWS = 4096
#: Pairs of index nodes that are compared at a time.
PAIRS = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text of fewer words than ``shingle`` is one shingle; one without words,
    or null, has fingerprint 0.  A bit is set if over half of the
    shingles' XXH64 values have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = list(zip(starts, ends[shingle - 1:])) or [(0, len(joined))]
    digest = xxhash.xxh64_digest
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), 1 << 14):
        values = b"".join([digest(joined[s:e], SEED) for s, e in spans[at:at + (1 << 14)]])
        counts += np.unpackbits(np.frombuffer(values, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(spans)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (long) of every row."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])
    ids = F.col(id_col).cast("long").alias("id")
    return map_slices(docs.select(ids, F.col(text_col).cast("string")), work, "id long, fingerprint long")


def near_links(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints (column ``fingerprint``) at ``max_bits`` or fewer apart.

    The 64 bits are cut into ``max_bits + 2`` blocks.  Two fingerprints
    within the distance agree in two whole blocks at least, so they meet in
    a group of one of the block pairs.  Each group is searched by its Gray-order index; only links that
    connect something new are returned, never all pairs of a group.
    """
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in pair) for pair in combinations(range(n), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = values.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("blocks", "shared"))
    groups = ["blocks", "shared", "lo", "hi"]
    dealt = split_hot_groups(keyed, ["blocks", "shared"], "fingerprint", GROUP_ROWS).drop("part")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, groups, 1 << 17):
            group = np.zeros(table.num_rows, dtype=np.int64)
            group[group_starts([table[k].to_numpy() for k in groups])[1:]] = 1
            a, b = index_links(np.cumsum(group), table["fingerprint"].to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
    return dealt.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(search, "a long, b long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_links(group: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect the values of each group that are at most ``max_bits`` apart; returns the fewest such links.

    In Gray order, values that share their leading bits stand together.  A
    node of the index is such a run and stands for the bits it shares.  The search goes
    down pairs of nodes from (group, group): each level adds the differences in the bits it
    reveals, and a pair of nodes over ``max_bits`` falls with all below it.
    So does one whose members are all connected already.
    """
    order = np.lexsort((gray_rank(values), group))
    group, values = group[order], values[order]
    n = len(values)
    levels, masks = [group_starts([group])], [np.uint64(0)]
    for bits in range(LEVEL_BITS, 65, LEVEL_BITS):
        masks.append(np.uint64(((1 << bits) - 1) << (64 - bits)))
        levels.append(group_starts([group, values & masks[-1]]))
    levels.append(np.arange(n))  # equal values, if any, are leaves of their own
    masks.append(masks[-1])
    sizes = [np.diff(np.append(level, n)) for level in levels]
    below = [np.searchsorted(levels[i + 1], np.append(levels[i], n)) for i in range(len(levels) - 1)]
    forest = Forest(n)
    nodes = np.flatnonzero(sizes[0] > 1)
    stack = [(0, nodes[i:i + 4096], nodes[i:i + 4096]) for i in range(0, len(nodes), 4096)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > 4096 or level > 3:
            low = np.minimum.reduceat(forest.root, levels[level])
            high = np.maximum.reduceat(forest.root, levels[level])
            new = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
            a, b = a[new], b[new]
        if level == len(levels) - 1:
            forest.join(a, b)
            continue
        children = np.diff(below[level])
        width = children[a] * children[b]
        if len(a) > 1 and width.sum() > PAIRS:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), width)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(width) - width, width)
        wide = children[b][pair]
        x, y = below[level][a][pair] + at // wide, below[level][b][pair] + at % wide
        first, second = levels[level + 1][x], levels[level + 1][y]
        apart = np.bitwise_count((values[first] ^ values[second]) & masks[level + 1])
        single = (x == y) & (sizes[level + 1][x] == 1)
        keep = (x <= y) & (apart <= max_bits) & ~single
        if keep.any():
            stack.append((level + 1, x[keep], y[keep]))
    item, root = forest.branches()
    return values[item], values[root]


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       max_bits: int = 3) -> DataFrame:
    """Fingerprint every document and group those linked by near-equal fingerprints.

    Returns ``id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that links
    reach, for every input row.  Null and empty texts have fingerprint 0 and
    are linked like any other.  Repeated ids stay repeated rows; an empty table gives none.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    nodes = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(nodes, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
