"""Vectorised work on the texts of one Arrow batch, inside a task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays are many times larger than their text, so a batch is handled in slices of this size.
SLICE_BYTES = 2 << 20


def sanitize_text(text: Column | str) -> Column:
    """A text as tasks receive it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_text_udf(
    compute: Callable[[pa.Array], np.ndarray], text: Column | str, returns: str
) -> Column:
    """The column of numbers that ``compute`` gives for arrays of whole texts."""

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            compute(texts[start:end])
            for start, end in compute_slice_bounds(pc.binary_length(texts))
        ]
        return pa.array(np.concatenate(parts))

    return F.arrow_udf(apply, returns)(sanitize_text(text))


def compute_slice_bounds(
    sizes: pa.Array | np.ndarray, budget: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Cut rows into runs that exceed ``budget`` by less than one row. No row is ever split."""
    shares = np.cumsum(np.asarray(sizes), dtype=np.int64) // budget
    return list(
        pairwise([0, *(np.flatnonzero(np.diff(shares)) + 1).tolist(), len(shares)])
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``text`` column holds about ``budget`` bytes."""
    for batch in filter(len, batches):
        for start, end in compute_slice_bounds(pc.binary_length(batch["text"]), budget):
            yield batch.slice(start, end - start)
        _release_memory()


def _release_memory() -> None:
    """Hand freed arrays back to the system. A worker outlives its task, and would hold them in later ones."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Runs of ``values`` as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow list column."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and values of an Arrow list column. A null list is empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return lengths_to_offsets(np.asarray(lengths)), np.asarray(pc.list_flatten(lists))


def flatten_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and bytes of an Arrow string or binary column."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_string_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Runs of UTF-8 bytes as an Arrow string column."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit integers: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class Words:
    """The words of some texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space and lower-case A to Z. Other characters stay as they are."""
        pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        flat = pieces.flatten()
        empty = np.asarray(pc.binary_length(flat)) == 0
        offsets = np.asarray(pieces.offsets).astype(np.int64)
        if empty.any():
            flat = flat.filter(~empty)
            offsets = offsets - np.searchsorted(np.flatnonzero(empty), offsets)
        encoded = flat.dictionary_encode()
        return cls(encoded.dictionary, np.asarray(encoded.indices), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)
