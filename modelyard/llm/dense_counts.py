"""Sums of dense count vectors over all tasks of a job, as a tree.

Each task adds up one vector for its own rows. The vectors travel in blocks, so
that many tasks share the adding, and in two steps, so that no task reads a
block of every other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK = 1 << 16
BRANCHES = 32
FIELDS = ["branch", "block", "counts"]


def summed_counts(df: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """The sum of the vectors of ``size`` numbers that ``add`` fills from each task's batches.

    ``size`` bounds what a task and the driver hold. An empty table gives zeros.
    """
    def count(batches):
        counts = np.zeros(-(-size // BLOCK) * BLOCK, np.int64)
        for batch in batches:
            add(counts, batch)
        blocks = {i: part for i, part in enumerate(counts.reshape(-1, BLOCK)) if part.any()}
        yield from _rows(blocks, TaskContext.get().partitionId() % BRANCHES)

    def join(batches):
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column("block").to_pylist(), batch.column("counts")):
                part = np.frombuffer(values.as_buffer(), np.int64)
                blocks[block] = blocks[block] + part if block in blocks else part
        yield from _rows(blocks, 0)

    schema = "branch int, block int, counts binary"
    branches = df.mapInArrow(count, schema).repartition("block", "branch").mapInArrow(join, schema)
    total = np.zeros(-(-size // BLOCK) * BLOCK, np.int64)
    for row in branches.repartition("block").mapInArrow(join, schema).select("block", "counts").toLocalIterator():
        total[row.block * BLOCK:(row.block + 1) * BLOCK] += np.frombuffer(row.counts, np.int64)
    return total[:size]


def _rows(blocks: dict[int, np.ndarray], branch: int) -> Iterator[pa.RecordBatch]:
    for block, values in blocks.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([branch], pa.int32()), pa.array([block], pa.int32()), pa.array([values.tobytes()], pa.binary())], FIELDS)
