"""Ordered per-key scans for recurrences and path-dependent ledgers.

A window cannot read its own output, so recurrences (Wilder smoothing, EMA,
ledgers that carry cash and shares) run as one ordered pass per key.  The
rows are hash-partitioned on the key and sorted within each partition; a
``mapInPandas`` function then walks the Arrow batches in order and carries
the state of the current key from batch to batch.  Memory stays bounded by
the batch size, so a key holding a large share of all rows streams through
one task instead of being materialised as one pandas group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# fn(segment, state) -> (output rows, new state); state is None at a key's first row.
SegmentFn = Callable[[pd.DataFrame, object], tuple[pd.DataFrame, object]]
# finish(key, state) -> output rows emitted once after a key's last row.
FinishFn = Callable[[tuple, object], pd.DataFrame | None]


def _segments(pdf: pd.DataFrame, keys: list[str]) -> Iterator[pd.DataFrame]:
    if len(keys) == 0:
        yield pdf
        return
    key_frame = pdf[keys]
    changed = (key_frame != key_frame.shift()).any(axis=1)
    starts = list(changed.to_numpy().nonzero()[0]) + [len(pdf)]
    for lo, hi in zip(starts[:-1], starts[1:]):
        yield pdf.iloc[lo:hi]


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], fn: SegmentFn, schema,
                 partitions: int | None = None, finish: FinishFn | None = None, arranged: bool = False) -> DataFrame:
    """Apply ``fn`` to each key's rows in ``order``, carrying state across batches.

    ``finish``, when given, is called once per key after its last row, for
    outputs that close a group (for example the last date of a ledger).
    With no keys the whole input is one ordered series in one task.
    ``arranged`` says that each key's rows already lie in one task, in order.
    """
    if arranged:
        return _run_ordered(df, keys, fn, schema, finish)
    if not keys:
        parts = df.repartition(1)
        ordered = parts.sortWithinPartitions(*order)
        return _run_ordered(ordered, keys, fn, schema, finish)
    parts = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    ordered = parts.sortWithinPartitions(*keys, *order)
    return _run_ordered(ordered, keys, fn, schema, finish)


def _run_ordered(ordered: DataFrame, keys: list[str], fn: SegmentFn, schema, finish) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            for seg in _segments(pdf.reset_index(drop=True), keys):
                key = tuple(seg.iloc[0][k] for k in keys)
                if key != current:
                    if finish is not None and current is not None:
                        tail = finish(current, state)
                        if tail is not None and len(tail):
                            yield tail
                    current, state = key, None
                out, state = fn(seg, state)
                if out is not None and len(out):
                    yield out
        if finish is not None and current is not None:
            tail = finish(current, state)
            if tail is not None and len(tail):
                yield tail

    return ordered.mapInPandas(run, schema)
