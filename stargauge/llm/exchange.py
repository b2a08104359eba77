"""The exchange algorithm for word clustering (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998).

It maximises the likelihood of a class bigram model by reassigning one word at a time to the class with
the largest likelihood gain.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stargauge.execution import get_shuffle_partitions
from stargauge.llm.arrays import flatten_list_array, to_list_array, iter_text_slices

# Class reserved for the end-of-text marker that separates texts. Words are never assigned to it.
BOUNDARY = 0

_CELLS_PER_FLUSH = 4 << 20
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCK_CELLS = 1 << 20
_WORDS_PER_STEP = 64


def find_best_classes(
    bigrams: np.ndarray, contexts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood class for each word, holding all other assignments fixed.

    ``bigrams`` holds class bigram counts. Each row of ``contexts`` holds a word's left-neighbour counts by
    class, its right-neighbour counts by class (both excluding the word itself), and its self-loop count.
    """
    starts = range(0, len(classes), _WORDS_PER_STEP)
    slices = (slice(start, start + _WORDS_PER_STEP) for start in starts)
    return np.concatenate(
        [
            _compute_likelihood_gains(bigrams, contexts[s], classes[s]).argmax(axis=1)
            for s in slices
        ]
    )


def cluster(
    unit_bigrams: np.ndarray, n_classes: int, max_sweeps: int = 8
) -> np.ndarray:
    """Cluster the units of a square matrix of bigram counts. Unit 0 is the text boundary."""
    frequencies = unit_bigrams.sum(axis=1)
    sorted_units = 1 + np.argsort(-frequencies[1:], kind="stable")
    classes = np.full(len(unit_bigrams), BOUNDARY)
    classes[sorted_units] = 1 + np.arange(len(sorted_units)) % (n_classes - 1)
    bigrams = aggregate_class_bigrams(unit_bigrams, classes, n_classes)
    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for unit in sorted_units[frequencies[sorted_units] > 0]:
            old_class = classes[unit]
            self_loops = unit_bigrams[unit, unit]
            left_counts, right_counts = (
                np.bincount(classes, counts, n_classes)
                for counts in (unit_bigrams[:, unit], unit_bigrams[unit])
            )
            left_counts[old_class] -= self_loops
            right_counts[old_class] -= self_loops
            [new_class] = find_best_classes(
                bigrams,
                np.concatenate([left_counts, right_counts, [self_loops]])[None],
                classes[[unit]],
            )
            for class_id, sign in ((old_class, -1), (new_class, 1)):
                bigrams[:, class_id] += sign * left_counts
                bigrams[class_id] += sign * right_counts
                bigrams[class_id, class_id] += sign * self_loops
            classes[unit] = new_class
        if (classes == previous_classes).all():
            break
    return classes


def aggregate_class_bigrams(
    unit_bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Sum unit bigram counts by class."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ unit_bigrams @ membership


def count_matrix(
    texts_df: DataFrame,
    get_cell_indices: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, int],
    finalize_block: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Build a distributed count matrix from the flat indices that ``get_cell_indices`` returns for the texts.

    Counts are pre-aggregated map-side and packed into blocks of matrix rows for the shuffle.
    ``finalize_block`` receives the row indices and total counts of each block.
    """
    n_rows, n_cols = shape
    target_block_rows = -(
        -n_rows // (_BLOCKS_PER_PARTITION * get_shuffle_partitions(texts_df))
    )
    block_rows = max(1, min(target_block_rows, _MAX_BLOCK_CELLS // n_cols))
    index_dtype = np.int32 if n_rows * n_cols < 2**31 else np.int64

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_arrays = (
            get_cell_indices(batch["text"]).astype(index_dtype)
            for batch in iter_text_slices(batches)
        )
        for indices in _batch_arrays(index_arrays):
            cells, counts = np.unique(indices, return_counts=True)
            blocks, cells = np.divmod(cells, block_rows * n_cols)
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            packed = (
                to_list_array(np.append(starts, len(cells)), x.astype(np.int32))
                for x in (cells, counts)
            )
            yield pa.record_batch(
                [blocks[starts].astype(np.int32), *packed], ["block", "cells", "counts"]
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_row = key[0].as_py() * block_rows
        row_indices = np.arange(first_row, min(first_row + block_rows, n_rows))
        totals = np.zeros(len(row_indices) * n_cols)
        for batch in batches:
            totals += np.bincount(
                flatten_list_array(batch["cells"])[1],
                flatten_list_array(batch["counts"])[1],
                len(totals),
            )
        yield finalize_block(row_indices, totals.reshape(len(row_indices), n_cols))

    partial_counts_df = texts_df.mapInArrow(
        count_partition, "block int, cells array<int>, counts array<int>"
    )
    return partial_counts_df.groupBy("block").applyInArrow(merge_counts, schema)


def _batch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= _CELLS_PER_FLUSH:
            batch, buffer = np.concatenate(buffer), []
            yield batch
    if buffer:
        yield np.concatenate(buffer)


def _compute_likelihood_gains(
    bigrams: np.ndarray, contexts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gain of adding each word to each class after removing it from its own.

    Ties favour the current class.
    """
    n_classes = len(bigrams)
    word_indices = np.arange(len(classes))
    left_counts, right_counts, self_loops = np.split(
        contexts, [n_classes, 2 * n_classes], axis=1
    )
    remaining_bigrams = np.repeat(bigrams[None], len(word_indices), axis=0)
    remaining_bigrams[word_indices, :, classes] -= left_counts
    remaining_bigrams[word_indices, classes, :] -= right_counts
    remaining_bigrams[word_indices, classes, classes] -= self_loops[:, 0]
    word_counts = right_counts.sum(axis=1, keepdims=True) + self_loops
    class_counts = bigrams.sum(axis=1) - word_counts * np.eye(n_classes)[classes]

    baseline = _x_log_x(remaining_bigrams)
    diagonal = remaining_bigrams.diagonal(axis1=1, axis2=2)
    gains = (_x_log_x(remaining_bigrams + right_counts[:, None, :]) - baseline).sum(
        axis=2
    )
    gains += (_x_log_x(remaining_bigrams + left_counts[:, :, None]) - baseline).sum(
        axis=1
    )
    # Correct the diagonal cells, which receive the left, right and self-loop counts together.
    gains += _x_log_x(diagonal + left_counts + right_counts + self_loops) + _x_log_x(
        diagonal
    )
    gains -= _x_log_x(diagonal + left_counts) + _x_log_x(diagonal + right_counts)
    gains -= 2 * (_x_log_x(class_counts + word_counts) - _x_log_x(class_counts))
    gains[word_indices, classes] += 1e-6
    gains[:, BOUNDARY] = -np.inf
    return gains


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
