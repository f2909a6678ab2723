"""Distributed array sums over a DataFrame, without collecting its rows to the driver."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.functions.arrays import ArrowColumn, Batches
from tillwise.settings import BLOCK_BYTES

# Adds a record batch's contribution to a running total, in place.
AccumulateFn = Callable[[pa.RecordBatch, np.ndarray], None]


class ArraySum:
    """Reusable aggregator that sums fixed-shape arrays over a materialized DataFrame.

    Each partition produces one partial sum. The partial sums are merged by tree aggregation until
    they are few enough to collect in one block.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._tasks = rows.rdd.getNumPartitions()

    def of(self, contribution: AccumulateFn, shape: tuple[int, ...]) -> np.ndarray:
        fan_in = max(
            2, BLOCK_BYTES.of(self._rows.sparkSession) // (8 * math.prod(shape))
        )
        partial_sums_df = self._rows.mapInArrow(
            partial(_sum_partition, contribution, shape), "total binary"
        )
        num_partitions = self._tasks
        while num_partitions > fan_in:
            num_partitions = math.ceil(num_partitions / fan_in)
            merge_fn = partial(_sum_partition, _accumulate_partial_sums, shape)
            partial_sums_df = partial_sums_df.repartition(num_partitions).mapInArrow(
                merge_fn, "total binary"
            )
        # Collect via Arrow: Rows are pickled, which for large arrays is slower than computing them.
        return _sum_packed_arrays(partial_sums_df.toArrow()["total"], shape)


def _sum_packed_arrays(
    packed_arrays: ArrowColumn, shape: tuple[int, ...]
) -> np.ndarray:
    arrays = (
        np.frombuffer(packed.as_buffer()).reshape(shape) for packed in packed_arrays
    )
    return sum(arrays, np.zeros(shape))


def _accumulate_partial_sums(batch: pa.RecordBatch, total: np.ndarray) -> None:
    total += _sum_packed_arrays(batch["total"], total.shape)


def _sum_partition(
    contribution: AccumulateFn, shape: tuple[int, ...], batches: Batches
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(shape)
    for batch in batches:
        contribution(batch, total)
    yield pa.record_batch({"total": [total.tobytes()]})
