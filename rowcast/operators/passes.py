"""Repeated aggregation passes over cached data, each summing to one model-sized array.

Iterative algorithms use this to update all hyperparameter candidates (penalties, cluster counts,
ranks) in the same pass, so a search needs no more scans than its slowest candidate would alone.

Converting rows for Python costs more than most passes do, so each Arrow batch is converted once to
a *block* of NumPy arrays in plain tuples, lists or dicts, and Spark caches those blocks.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowcast.frames import cached

MIN_ROWS_PER_TASK = 20_000
MAX_FAN_IN = 128
MAX_FAN_IN_BYTES = 256 * 2**20

Block = Any
BlockAggregator = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class CachedBlocks:
    """``n_rows`` rows cached as blocks in ``n_tasks`` partitions. Created by ``passes_over``."""

    blocks: DataFrame
    n_rows: int
    n_tasks: int

    def total(self, aggregator: BlockAggregator, shape: tuple[int, ...]) -> np.ndarray:
        """Apply ``aggregator`` to every block and sum the resulting arrays of ``shape``.

        Each task emits one partial sum. Executors merge these by tree aggregation, which bounds the
        fan-in of every step, including the final collect.
        """
        fan_in = min(
            MAX_FAN_IN, max(2, MAX_FAN_IN_BYTES // max(8 * math.prod(shape), 1))
        )
        partials, n_partials = (
            _sum_per_task(self.blocks, aggregator, shape),
            self.n_tasks,
        )
        while n_partials > fan_in:
            n_partials = math.ceil(n_partials / fan_in)
            partials = _sum_per_task(
                partials.repartition(n_partials), np.asarray, shape
            )
        return sum(
            (pickle.loads(row.block) for row in partials.collect()), np.zeros(shape)
        )

    def map(
        self, to_batch: Callable[[Block], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Map each block to a batch of rows. Consume the result before the cache is released."""
        return self.blocks.mapInArrow(
            lambda batches: map(to_batch, _deserialize_blocks(batches)), schema
        )


@contextmanager
def passes_over(
    rows: DataFrame,
    prepare: Callable[[pa.RecordBatch], Block],
    min_rows_per_task: int = MIN_ROWS_PER_TASK,
) -> Iterator[CachedBlocks]:
    """Cache ``rows`` as blocks, coalescing small partitions to reduce task overhead."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _serialize_block(prepare(batch)).append_column(
                "n_rows", pa.array([batch.num_rows])
            )

    with cached(rows.mapInArrow(build_blocks, "block binary, n_rows bigint")) as blocks:
        n_rows, n_partitions = (
            blocks.selectExpr("n_rows", "spark_partition_id() AS partition")
            .selectExpr("nvl(sum(n_rows), 0)", "nvl(max(partition), 0) + 1")
            .collect()[0]
        )
        n_tasks = max(1, min(n_partitions, n_rows // min_rows_per_task))
        yield CachedBlocks(blocks.coalesce(n_tasks), n_rows, n_tasks)


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch({"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]})


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["block"]
    )


def _sum_per_task(
    blocks: DataFrame, aggregator: BlockAggregator, shape: tuple[int, ...]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_block(
            sum(map(aggregator, _deserialize_blocks(batches)), np.zeros(shape))
        )

    return blocks.mapInArrow(sum_partition, "block binary")
