"""NumPy forward and backward passes that a task runs on one Arrow batch of sparse rows.

Spark ML works only on dense rows, so its cost grows with the feature width, and it exposes neither
hidden pre-activations nor gradients. Here the cost scales with the number of tokens.
"""

import pickle
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Maximum elements per scratch array. Batches, and single rows with very many nonzeros, are split to fit.
_WORKING_NUMBERS = 1 << 20
# Processing a chunk uses several scratch arrays at once, and is fastest if they stay in the CPU cache.
_LIVE_ARRAYS = 8
# A dense matmul beats a sparse gather only when there are enough units and the rows are dense enough.
_DENSE_MIN_UNITS, _DENSE_BUCKETS_PER_CELL = 16, 32
# The inverted index stores row indices in fixed-size chunks, so that summing them can be vectorised.
_ROWS_PER_CHUNK = 16
# Maximum number of values gathered from a lookup table before they are summed.
_MAX_GATHERED_VALUES = 1 << 15


@dataclass(frozen=True, eq=False)
class SparseRows:
    """A batch of TF-IDF rows, stored as nonzero entries in row-major order."""

    lengths: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def weigh(
        cls, buckets: pa.Array, counts: pa.Array, idf: np.ndarray
    ) -> "SparseRows":
        """Build a TF-IDF batch from per-row lists of buckets and term counts."""
        indices = buckets.flatten().to_numpy()
        return cls(
            buckets.value_lengths().to_numpy(),
            indices,
            counts.flatten().to_numpy() * idf[indices],
        )

    @staticmethod
    def pack(buckets: pa.Array, values: pa.Array, labels: pa.Array) -> bytes:
        """Serialise each row's buckets, values and label in a compact, lossless format."""
        encoded = values.flatten().dictionary_encode()
        int_arrays = (
            buckets.value_lengths(),
            buckets.flatten(),
            encoded.indices,
            labels,
        )
        return pickle.dumps(
            (
                encoded.dictionary.to_numpy(),
                [_downcast(x.to_numpy()) for x in int_arrays],
            )
        )

    @classmethod
    def unpack(cls, packed: bytes) -> tuple["SparseRows", np.ndarray]:
        """Deserialise the rows and labels written by :meth:`pack`."""
        values, int_arrays = pickle.loads(packed)
        lengths, buckets, codes, labels = (x.astype(np.intp) for x in int_arrays)
        return cls(lengths, buckets, values[codes]), labels

    def cells(self, start: int, end: int) -> "SparseRows":
        """Return all rows, keeping only the entries at flat positions ``[start, end)``."""
        ends = np.clip(np.cumsum(self.lengths), start, end)
        return SparseRows(
            np.diff(ends, prepend=start),
            self.buckets[start:end],
            self.values[start:end],
        )

    def slices(self, max_size: int) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield chunks of at most ``max_size`` rows plus entries. An oversized row gets its own chunk."""
        offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        costs = offsets + np.arange(len(offsets))
        start = 0
        while start < len(self.lengths):
            end = max(
                start + 1,
                np.searchsorted(costs, costs[start] + max_size, side="right") - 1,
            )
            rows = slice(start, end)
            entries = slice(offsets[start], offsets[end])
            yield rows, SparseRows(
                self.lengths[rows], self.buckets[entries], self.values[entries]
            )
            start = end

    def runs(self, n_rows: int) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield chunks of at most ``n_rows`` rows, regardless of their number of entries."""
        offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        for start, end in pairwise(
            [*range(0, len(self.lengths), n_rows), len(self.lengths)]
        ):
            rows = slice(start, end)
            entries = slice(offsets[start], offsets[end])
            yield rows, SparseRows(
                self.lengths[rows], self.buckets[entries], self.values[entries]
            )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.lengths[row_indices]
        shifts = np.cumsum(self.lengths)[row_indices] - np.cumsum(lengths)
        entry_indices = np.repeat(shifts, lengths) + np.arange(lengths.sum())
        return SparseRows(
            lengths, self.buckets[entry_indices], self.values[entry_indices]
        )

    def order_by_rarest_bucket(self) -> np.ndarray:
        """Return a sort order that groups rows with rare buckets, so most chunks can skip those buckets."""
        nonempty = np.flatnonzero(self.lengths)
        starts = np.cumsum(self.lengths) - self.lengths
        min_frequency = np.zeros(len(self.lengths), np.intp)
        min_frequency[nonempty] = np.minimum.reduceat(
            np.bincount(self.buckets)[self.buckets], starts[nonempty]
        )
        return np.argsort(_downcast(min_frequency), kind="stable")

    def without_empty_buckets(self) -> tuple["SparseRows", np.ndarray]:
        """Reindex the used buckets from 0, and return the rows with the original bucket indices."""
        used = np.bincount(self.buckets) > 0
        return SparseRows(
            self.lengths, (np.cumsum(used) - 1)[self.buckets], self.values
        ), np.flatnonzero(used)

    def dense(self, out: np.ndarray) -> np.ndarray:
        """Convert to a dense matrix, overwriting the leading rows of ``out``."""
        matrix = out[: len(self.lengths)]
        matrix.fill(0)
        flat_indices = (
            self.per_cell(np.arange(len(matrix)) * matrix.shape[1]) + self.buckets
        )
        np.add.at(matrix.reshape(-1), flat_indices, self.values)
        return matrix

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per nonzero entry in that row."""
        return np.repeat(row_values, self.lengths, axis=0)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the rows by a matrix of shape ``(buckets, units)``.

        Rows of equal length are processed together, each summed in the order of its own entries.
        """
        order = np.argsort(self.lengths)
        starts = np.cumsum(self.lengths) - self.lengths
        sums = np.zeros((len(order), matrix.shape[1]))
        max_nnz = max(1, _MAX_GATHERED_VALUES // matrix.shape[1])
        for row_slice, length in _equal_length_runs(self.lengths[order], max_nnz):
            rows = order[row_slice]
            for offset in range(0, length, max_nnz):
                entry_indices = starts[rows, None] + np.arange(
                    offset, min(offset + max_nnz, length)
                )
                gathered = matrix.take(self.buckets.take(entry_indices), axis=0)
                sums[rows] += np.einsum(
                    "rc,rcu->ru", self.values.take(entry_indices), gathered
                )
        return sums


@dataclass(frozen=True, eq=False)
class IndexedRows:
    """Sparse rows with an inverted index from each distinct entry to its rows, for repeated passes.

    The first layer's forward and backward products then both gather and sum whole vectors of units.
    Rows are sorted by ascending length; ``order`` holds their original indices. ``codes`` and
    ``bundle_codes`` index into ``buckets`` and ``values``. Each column of ``bundles`` lists rows that
    share one (bucket, value) entry, padded with the index one past the last row.
    """

    order: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    buckets: np.ndarray
    bundles: np.ndarray
    bundle_codes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows) -> "IndexedRows":
        """Build the index for a batch without loss of precision."""
        order = np.argsort(rows.lengths, kind="stable")
        rows, lengths = rows.take(order), rows.lengths[order]
        values, value_codes = _unique_with_inverse(rows.values)
        pairs, codes = _unique_with_inverse(
            rows.buckets.astype(np.int64) * len(values) + value_codes
        )
        buckets, value_codes = np.divmod(pairs, len(values))

        codes, counts = _downcast(codes), np.bincount(codes)
        padding = -counts % _ROWS_PER_CHUNK
        bundle_codes = np.repeat(
            np.arange(len(pairs)), (counts + padding) // _ROWS_PER_CHUNK
        )
        bundles = np.full((len(bundle_codes), _ROWS_PER_CHUNK), len(order))
        flat_indices = np.repeat(np.cumsum(padding) - padding, counts) + np.arange(
            len(codes)
        )
        bundles.put(
            flat_indices,
            np.repeat(np.arange(len(order)), lengths)[np.argsort(codes, kind="stable")],
        )
        int_arrays = (order, lengths, codes, buckets, bundles.T, bundle_codes)
        return cls(*map(_downcast, int_arrays), values[value_codes])

    def pack(self, labels: np.ndarray) -> bytes:
        """Serialise the rows and their labels."""
        return pickle.dumps((vars(self), _downcast(labels)))

    @classmethod
    def unpack(cls, packed: bytes) -> tuple["IndexedRows", np.ndarray]:
        """Deserialise the rows and labels written by :meth:`pack`."""
        arrays, labels = pickle.loads(packed)
        return cls(**arrays), labels

    def sparse(self) -> SparseRows:
        """Convert to :class:`SparseRows`, sorted by ascending row length."""
        lengths, buckets, codes = (
            x.astype(np.intp) for x in (self.lengths, self.buckets, self.codes)
        )
        # An unpickled array has its own copy of its dtype, which makes ``np.add.at`` many times slower.
        return SparseRows(lengths, buckets[codes], self.values.astype(float)[codes])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the rows by a matrix of shape ``(buckets, units)``."""
        lookup = matrix.take(self.buckets, axis=0) * self.values[:, None]
        sums = np.empty((len(self.lengths), matrix.shape[1]))
        start = 0
        for rows, length in _equal_length_runs(
            self.lengths, _MAX_GATHERED_VALUES // matrix.shape[1]
        ):
            n_rows = rows.stop - rows.start
            codes = self.codes[start : start + n_rows * length].reshape(n_rows, length)
            np.add.reduce(lookup.take(codes.T, axis=0), out=sums[rows])
            start += codes.size
        return sums

    def add_per_bucket(self, row_values: np.ndarray, out: np.ndarray) -> None:
        """Add ``X.T @ row_values`` to ``out`` in place, where ``X`` is the matrix of these rows."""
        width, units = out.shape
        lookup = np.zeros((len(row_values) + 1, units))
        lookup[:-1] = row_values
        sums = np.empty((len(self.bundle_codes), units))
        step = max(1, _MAX_GATHERED_VALUES // _ROWS_PER_CHUNK // units)
        for i in range(0, len(sums), step):
            np.add.reduce(
                lookup.take(self.bundles[:, i : i + step], axis=0),
                out=sums[i : i + step],
            )
        codes = self.bundle_codes.astype(np.intp)
        buckets = self.buckets.astype(np.intp)[codes]
        values = self.values[codes]
        for unit_total, unit_sums in zip(out.T, sums.T):
            unit_total += np.bincount(buckets, unit_sums * values, width)


@dataclass(frozen=True, eq=False)
class Network:
    """A multilayer perceptron in Spark ML's layout: per layer, ``(inputs, outputs)`` weights, then biases."""

    layers: tuple[int, ...]
    weights: np.ndarray

    def raw_scores(self, rows: SparseRows) -> np.ndarray:
        """Compute the output logits for each row."""
        logits = np.empty((len(rows.lengths), self.layers[-1]))
        for row_slice, chunk in rows.runs(max(1, self._step // _LIVE_ARRAYS)):
            logits[row_slice] = self._propagate(self._first_sums(chunk))[-1]
        return logits

    def raw_scores_without_each_cell(self, rows: SparseRows) -> np.ndarray:
        """Compute leave-one-out logits: for each entry, the logits of its row with that entry removed.

        The first layer is linear, so an entry's contribution is subtracted instead of recomputing the layer.
        """
        logits = [np.empty((0, self.layers[-1]))]
        for _, chunk in rows.slices(self._step):
            preacts = self._first_sums(chunk)
            for entries in self._cell_steps(chunk):
                logits.append(
                    self._propagate(
                        entries.per_cell(preacts) - self._contributions(entries)
                    )[-1]
                )
        return np.concatenate(logits)

    def loss_and_gradient(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        sample_weights: np.ndarray | None = None,
    ) -> tuple[float, np.ndarray]:
        """Compute the cross-entropy loss and its gradient as sums over the rows, optionally weighted."""
        sample_weights = (
            np.ones(len(labels)) if sample_weights is None else sample_weights
        )
        (width, units, *_), mean_nnz = self.layers, len(rows.buckets) // max(
            1, len(labels)
        )
        use_dense = (
            units >= _DENSE_MIN_UNITS and width <= _DENSE_BUCKETS_PER_CELL * mean_nnz
        )
        values_per_row = max(width if use_dense else mean_nnz, *self.layers[1:])
        n_rows = max(
            1, min(len(labels), _WORKING_NUMBERS // _LIVE_ARRAYS // values_per_row)
        )
        accumulator = _GradientAccumulator(self, n_rows)
        add_chunk = accumulator.add_dense if use_dense else accumulator.add_sparse
        if use_dense:
            order = rows.order_by_rarest_bucket()
            rows = rows.take(order)
            labels = labels[order]
            sample_weights = sample_weights[order]
        for row_slice, chunk in rows.runs(n_rows):
            add_chunk(chunk, labels[row_slice], sample_weights[row_slice])
        return accumulator.loss, accumulator.gradient

    def indexed_loss_and_gradient(
        self, rows: IndexedRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute :meth:`loss_and_gradient` on indexed rows, which is faster for a small first layer."""
        labels = labels.take(rows.order).astype(np.intp)
        sample_weights = sample_weights.take(rows.order)
        if self.layers[1] >= _DENSE_MIN_UNITS or len(labels) > self._step:
            return self.loss_and_gradient(rows.sparse(), labels, sample_weights)
        accumulator = _GradientAccumulator(self, len(labels))
        accumulator.add_indexed(rows, labels, sample_weights)
        return accumulator.loss, accumulator.gradient

    @property
    def _step(self) -> int:
        """Number of rows or entries that fit in a scratch array."""
        return max(1, _WORKING_NUMBERS // max(self.layers[1:]))

    def _cell_steps(self, rows: SparseRows) -> Iterator[SparseRows]:
        starts = range(0, max(len(rows.buckets), 1), self._step)
        return (rows.cells(start, start + self._step) for start in starts)

    def _first_sums(self, rows: SparseRows) -> np.ndarray:
        matrix, _ = self._parameters()[0]
        return rows.times(matrix)

    def _parameters(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (block[:-1], block[-1])
            for block in _layer_blocks(self.layers, self.weights)
        ]

    def _contributions(self, rows: SparseRows) -> np.ndarray:
        """Return each entry's contribution to the first layer's pre-activations."""
        matrix, _ = self._parameters()[0]
        return matrix[rows.buckets] * rows.values[:, None]

    def _propagate(self, first_preacts: np.ndarray) -> list[np.ndarray]:
        """Complete the forward pass and return each hidden layer's activations, followed by the logits."""
        (_, first_bias), *later_layers = self._parameters()
        activations = []
        preacts = first_preacts + first_bias
        for matrix, bias in later_layers:
            with np.errstate(over="ignore"):
                activations.append(1 / (1 + np.exp(-preacts)))
            # Unlike a BLAS matmul, einsum rounds a row the same way regardless of its position in the batch.
            preacts = np.einsum("ri,io->ro", activations[-1], matrix) + bias
        return [*activations, preacts]


class _GradientAccumulator:
    """Accumulates a network's loss and gradient over chunks of at most ``n_rows`` rows.

    Scratch arrays are reused across chunks, because touching fresh memory can cost as much as the arithmetic.
    Arrays have shape ``(units, rows)``, so that each operation runs along the longer axis.
    """

    def __init__(self, network: Network, n_rows: int) -> None:
        self.loss = 0.0
        self.gradient = np.zeros(len(network.weights))
        self._layers = network.layers
        self._n_rows = n_rows
        self._first, *self._later = _layer_blocks(network.layers, network.weights)
        self._first_total, *self._later_totals = _layer_blocks(
            network.layers, self.gradient
        )
        self._outputs = [np.empty((units + 1) * n_rows) for units in network.layers[1:]]
        self._errors = [np.empty(max(network.layers[1:]) * n_rows) for _ in range(2)]

    def add_dense(
        self, rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Accumulate a chunk with dense matrix products over the buckets it uses."""
        rows, used_buckets = rows.without_empty_buckets()
        inputs = rows.dense(_matrix_view(self._inputs, len(labels), len(used_buckets)))
        np.matmul(
            self._first[used_buckets].T, inputs.T, out=self._first_sums(len(labels))
        )
        delta = self._add_later_layers(labels, sample_weights)
        self._first_total[used_buckets] += self._multiply(inputs.T, delta.T)

    def add_sparse(
        self, rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Accumulate a chunk using only its nonzero entries, one unit at a time."""
        nonempty = np.flatnonzero(rows.lengths)
        starts = (np.cumsum(rows.lengths) - rows.lengths)[nonempty]
        preacts = self._first_sums(len(labels))
        preacts.fill(0)
        for unit_preacts, weights in zip(preacts, self._first.T):
            unit_preacts[nonempty] = np.add.reduceat(
                weights[rows.buckets] * rows.values, starts
            )
        delta = self._add_later_layers(labels, sample_weights)
        row_indices = rows.per_cell(np.arange(len(labels)))
        for unit_grad, unit_delta in zip(self._first_total[:-1].T, delta):
            unit_grad += np.bincount(
                rows.buckets, unit_delta[row_indices] * rows.values, len(unit_grad)
            )

    def add_indexed(
        self, rows: IndexedRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Accumulate a chunk using its inverted index, for all units at once."""
        self._first_sums(len(labels))[:] = rows.times(self._first[:-1]).T
        rows.add_per_bucket(
            self._add_later_layers(labels, sample_weights).T, self._first_total[:-1]
        )

    @cached_property
    def _inputs(self) -> np.ndarray:
        return np.empty(self._n_rows * self._layers[0])

    @cached_property
    def _product(self) -> np.ndarray:
        return np.empty(max(block.size for block in (self._first, *self._later)))

    def _first_sums(self, n_rows: int) -> np.ndarray:
        return _matrix_view(self._outputs[0], self._layers[1], n_rows)

    def _multiply(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Multiply two matrices into a shared buffer. The next call overwrites the result."""
        return np.matmul(
            left, right, out=_matrix_view(self._product, len(left), right.shape[1])
        )

    def _add_later_layers(
        self, labels: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Accumulate the loss and all gradients except that of the first weight matrix.

        Return the gradient of the loss with respect to :meth:`_first_sums`.
        """
        n_rows = len(labels)
        # A trailing row of ones includes the bias in each matrix product.
        outputs = [
            _matrix_view(buf, units + 1, n_rows)
            for buf, units in zip(self._outputs, self._layers[1:])
        ]
        preacts = self._first_sums(n_rows)
        preacts += self._first[-1][:, None]
        for block, (inputs, layer_outputs) in zip(self._later, pairwise(outputs)):
            with np.errstate(over="ignore"):
                np.exp(np.negative(preacts, out=preacts), out=preacts)
            preacts += 1
            np.reciprocal(preacts, out=preacts)
            inputs[-1] = 1
            preacts = np.matmul(block.T, inputs, out=layer_outputs[:-1])
        buffers = cycle(self._errors)
        label_indices = labels.astype(np.intp) * n_rows + np.arange(n_rows)
        preacts -= preacts.max(axis=0)
        delta = np.exp(preacts, out=_matrix_view(next(buffers), *preacts.shape))
        sum_exp = delta.sum(axis=0)
        self.loss += (
            (np.log(sum_exp) - preacts.take(label_indices)) * sample_weights
        ).sum()
        delta *= sample_weights / sum_exp
        delta.reshape(-1)[label_indices] -= sample_weights
        for block, layer_grad, inputs in reversed(
            [*zip(self._later, self._later_totals, outputs)]
        ):
            layer_grad += self._multiply(inputs, delta.T)
            activations = inputs[:-1]
            delta = np.matmul(
                block[:-1], delta, out=_matrix_view(next(buffers), *activations.shape)
            )
            delta *= activations
            delta *= np.subtract(1, activations, out=activations)
        self._first_total[-1] += delta.sum(axis=1)
        return delta


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive Arrow lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _layer_blocks(layers: tuple[int, ...], weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a view of ``weights`` for each layer: its weight matrix, with the biases as the last row."""
    start = 0
    for n_inputs, n_outputs in pairwise(layers):
        yield _matrix_view(weights[start:], n_inputs + 1, n_outputs)
        start += (n_inputs + 1) * n_outputs


def _matrix_view(numbers: np.ndarray, n_rows: int, n_columns: int) -> np.ndarray:
    """View the leading elements of a flat array as a matrix, without copying."""
    return numbers[: n_rows * n_columns].reshape(n_rows, n_columns)


def _downcast(numbers: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)), order="C")


def _unique_with_inverse(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each element's index into them."""
    encoded = pa.array(numbers).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _equal_length_runs(
    lengths: np.ndarray, max_nnz: int
) -> Iterator[tuple[slice, int]]:
    """Split length-sorted rows into slices of equal-length rows with at most ``max_nnz`` entries in total.

    An oversized row gets its own slice.
    """
    boundaries = (np.flatnonzero(np.diff(lengths)) + 1).tolist()
    for run_start, run_end in pairwise(
        [0, *boundaries, len(lengths)] if len(lengths) else []
    ):
        length = int(lengths[run_start])
        step = max(1, max_nnz // max(1, length))
        for start in range(run_start, run_end, step):
            yield slice(start, min(start + step, run_end)), length


# Pickle this module by value, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
