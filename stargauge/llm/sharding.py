"""Deterministic shuffling and sharding using a Feistel permutation of the row numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.errors import StargaugeError
from stargauge.functions.randomness import SEED
from stargauge.llm.arrays import mix64
from stargauge.llm.rows import with_row_numbers

_N_KEYS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded, invertible permutation of ``range(size)``, computed independently for each element.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are re-encrypted
    until in range (cycle walking; Black and Rogaway, 2002), which takes under four steps on average.
    """

    size: int
    seed: int = SEED

    def forward(self, row_numbers: ArrayLike) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._encrypt)

    def backward(self, positions: ArrayLike) -> np.ndarray:
        """Map shuffled positions back to row numbers. A row's position is ``slot * n_shards + shard``."""
        return self._walk(positions, self._decrypt)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _walk(
        self, values: ArrayLike, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise StargaugeError(f"a number is outside 0 to {self.size - 1}")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = permute(values[pending_indices])
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.view(np.int64)

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(_N_KEYS, dtype=np.uint64))

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        high, low = np.divmod(values, 1 << self._half_bits)
        for key in self._keys():
            high, low = low, high ^ (mix64(low + key) >> (64 - self._half_bits))
        return high << self._half_bits | low

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        high, low = np.divmod(values, 1 << self._half_bits)
        for key in self._keys()[::-1]:
            high, low = low ^ (mix64(high + key) >> (64 - self._half_bits)), high
        return high << self._half_bits | low


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order: Sequence[Column | str] = ("doc_id",),
    seed: int = SEED,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Rows are numbered in ``order``, permuted and assigned to shards round-robin, so row counts differ by at
    most one. The result depends only on the rows and the seed. Nulls sort first; duplicates and other ties
    in ``order`` get distinct slots in arbitrary order. Text is passed through unchanged, empty input gives
    empty output, and existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise StargaugeError("there must be at least one shard")
    numbered, n_rows = with_row_numbers(df.drop("shard"), order, "slot")
    permutation = FeistelPermutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers))

    shuffled = numbered.withColumn("slot", permute("slot"))
    return shuffled.withColumns(
        {
            "shard": (F.col("slot") % n_shards).cast("int"),
            "slot": F.expr(f"slot div {n_shards:d}"),
        }
    )


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write Parquet partitioned by shard to a new location.

    Reading a shard's files in name order gives ascending slots. Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)
