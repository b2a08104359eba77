"""Distributed computation of the training loss and its gradient on sparse rows.

Spark ML caches 8 bytes for every bucket of every row. Here a row takes about 5 bytes per nonzero
bucket, and a task deserialises one block of rows at a time.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from stargauge.operators.network import IndexedRows, Network, SparseRows

_BLOCK_ROWS = 10_000

# Use large tasks to amortise the fixed overhead of a Python task in every pass.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 60_000, 1_000_000
# Multiples of 12 tasks divide evenly across most core counts.
_TASK_MULTIPLE = 12

# Above this many values, the tasks' partial sums are tree-aggregated before they are collected.
_MAX_COLLECTED_NUMBERS = 1 << 21
_SUMS_PER_GROUP = 8

# After freeing one array this large, glibc reuses freed memory for the next block instead of calling mmap.
_RETAINED_BYTES = 24 << 20


def pack_examples(features: DataFrame, n_examples: int, n_partitions: int) -> RDD:
    """Serialise labelled vectors into indexed blocks, each with its source partition and row offset.

    The result is an RDD, so that each pass reads the cached bytes without query planning or conversion.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        chunks = (
            batch.slice(i, _BLOCK_ROWS)
            for batch in batches
            for i in range(0, len(batch), _BLOCK_ROWS)
        )
        for chunk in chunks:
            block = {
                "share": chunk["share"][0].as_py(),
                "first_row": row_offset,
                "n_rows": len(chunk),
                "packed": SparseRows.pack(
                    chunk["indices"], chunk["values"], chunk["label"]
                ),
            }
            yield pa.RecordBatch.from_pylist([block])
            row_offset += len(chunk)

    def index_block(block: Row) -> Row:
        rows, labels = SparseRows.unpack(block.packed)
        return Row(**{**block.asDict(), "packed": IndexedRows.of(rows).pack(labels)})

    n_tasks = min(n_partitions, _task_count(n_examples))
    vector_struct = F.unwrap_udt("features")
    window = Window.partitionBy("share")
    slot = F.col("share") + F.row_number().over(window.orderBy("first_row"))
    return (
        features.select(
            F.spark_partition_id().alias("share"),
            F.col("label").cast("int"),
            *(vector_struct[name].alias(name) for name in ("indices", "values")),
        )
        .mapInArrow(
            pack_batches, "share bigint, first_row bigint, n_rows bigint, packed binary"
        )
        .withColumns(
            {
                "share_rows": F.sum("n_rows").over(window),
                "task": (slot % n_tasks).cast("int"),
            }
        )
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("share", "first_row")
        .rdd.map(index_block)
    )


def mean_loss_and_gradient(
    blocks: RDD, network: Network, block_size: int
) -> tuple[float, np.ndarray]:
    """Compute the mean loss and gradient in one pass over the output of :func:`pack_examples`.

    As in Spark ML, this averages the means of batches of ``block_size`` rows. The last batch of a
    partition may be smaller.
    """

    def sum_partition(
        partition_id: int, partition: Iterable[Row]
    ) -> Iterator[tuple[int, np.ndarray]]:
        np.empty(_RETAINED_BYTES, np.uint8)
        totals = np.zeros(2 + len(network.weights))
        for block in partition:
            remainder = block.share_rows % block_size
            in_full_batch = (
                block.first_row + np.arange(block.n_rows) < block.share_rows - remainder
            )
            sample_weights = 1 / np.where(in_full_batch, block_size, remainder)
            loss, grad = network.indexed_loss_and_gradient(
                *IndexedRows.unpack(block.packed), sample_weights
            )
            totals += np.concatenate([[sample_weights.sum(), loss], grad])
        yield partition_id, totals

    totals = _sum_in_order(
        blocks.mapPartitionsWithIndex(sum_partition), len(network.weights)
    )
    return totals[1] / totals[0], totals[2:] / totals[0]


def _task_count(n_examples: int) -> int:
    """Return the number of tasks per pass.

    This must not depend on the core count, because summation order affects floating-point rounding.
    """
    n_waves = math.ceil(n_examples / (_MAX_TASK_ROWS * _TASK_MULTIPLE))
    return max(1, min(n_examples // _MIN_TASK_ROWS, n_waves * _TASK_MULTIPLE))


def _sum_in_order(partial_sums: RDD, vector_size: int) -> np.ndarray:
    """Sum one index-keyed vector per partition in a deterministic order, independent of task timing."""
    while partial_sums.getNumPartitions() > max(
        1, _MAX_COLLECTED_NUMBERS // vector_size
    ):
        n_groups = math.ceil(partial_sums.getNumPartitions() / _SUMS_PER_GROUP)
        grouped = partial_sums.repartitionAndSortWithinPartitions(
            n_groups, int
        ).values()
        partial_sums = grouped.mapPartitionsWithIndex(
            lambda group_id, vectors: [(group_id, sum(vectors))]
        )
    return sum(vector for _, vector in partial_sums.collect())
