"""Small helpers for Arrow batches inside tasks: bounded slices and runs of equal keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
               rows: int = 256) -> DataFrame:
    """Apply ``work`` to slices of at most ``rows`` rows, so few texts are Python objects at a time."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield work(batch.slice(start, rows))
    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``keys`` (integers, never null) into tables of whole groups, about ``rows`` rows each."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        starts = group_starts([table[k].to_numpy() for k in keys])
        if starts[-1]:  # the last group may go on in the next batch
            yield table.slice(0, starts[-1])
            held = table.slice(starts[-1]).to_batches()
            count = table.num_rows - int(starts[-1])
    if held:
        yield pa.Table.from_batches(held)


def group_starts(keys: list[np.ndarray]) -> np.ndarray:
    """Positions at which a run of equal keys begins."""
    change = np.zeros(len(keys[0]), dtype=bool)
    change[:1] = True
    for k in keys:
        change[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(change)
