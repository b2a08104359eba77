"""Word shingles, their MinHash signatures, and the Bayesian test that compares signatures.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012): signatures are compared one batch of
hashes at a time, and a candidate pair is pruned once the posterior probability that it reaches the
similarity threshold is negligible.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from stargauge.errors import StargaugeError
from stargauge.llm.arrays import (
    Words,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    compute_slice_bounds,
)

# Shingles hashed per chunk, sized to stay in the CPU cache across all hash functions.
_SHINGLES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent / 100``.
    ``miss_probability`` sets both the number of bands, so that a pair at the threshold shares none with
    at most that probability, and the posterior probability below which a pair is pruned.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_hashes: int = 32
    min_batches: int = 12
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.percent < 100
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise StargaugeError(f"settings out of range: {self}")

    @property
    def n_bands(self) -> int:
        """The number of LSH bands needed to keep the false negative rate within ``miss_probability``."""
        log_mismatch_probability = math.log1p(-((self.percent / 100) ** self.band_rows))
        return math.ceil(math.log(self.miss_probability) / log_mismatch_probability)

    @property
    def n_batches(self) -> int:
        """The number of hash batches per signature, enough to cover all bands."""
        return max(
            self.min_batches,
            math.ceil(self.n_bands * self.band_rows / self.batch_hashes),
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        The miss probability is split evenly across batches, since each can cause a false negative.
        """
        hash_counts = (
            self.batch_hashes * (batch + 1) for batch in range(self.n_batches)
        )
        batch_miss_probability = self.miss_probability / self.n_batches
        return [
            int(
                np.searchsorted(
                    posterior_tail_probabilities(self.percent / 100, n),
                    batch_miss_probability,
                )
            )
            for n in hash_counts
        ]

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes that are stable across tasks."""
        words = Words.of(texts)
        hashes_by_position, offsets = self._shingle_places(
            words, hash_strings(words.distinct)[words.codes]
        )
        shingle_hashes = np.zeros(offsets[-1], np.uint64)
        for word_hashes in hashes_by_position:
            shingle_hashes = mix64(shingle_hashes + word_hashes)
        return _deduplicate_segments(shingle_hashes, offsets)

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as collision-free integer ids, comparable only within this call."""
        words = Words.of(texts)
        codes_by_position, offsets = self._shingle_places(words, words.codes + 1)
        shingle_ids = np.zeros(offsets[-1], np.int32)
        for word_codes in codes_by_position:
            shingle_ids = np.asarray(
                pa.array(shingle_ids.astype(np.int64) << 32 | word_codes)
                .dictionary_encode()
                .indices
            )
        return _deduplicate_segments(shingle_ids, offsets)

    def minima(self, shingle_sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
        """Return each hashed set's minimum under each hash function. Empty sets get zeros."""
        hash_seeds = np.arange(n_hashes, dtype=np.uint64) + np.uint64(self.seed << 32)
        multipliers = mix64(hash_seeds).astype(np.uint32) | 1
        min_hashes = np.zeros((n_hashes, len(shingle_sets)), np.uint64)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        for start, end in compute_slice_bounds(sizes, _SHINGLES_PER_STEP):
            nonempty_indices = start + np.flatnonzero(sizes[start:end])
            starts = lengths_to_offsets(sizes[nonempty_indices])[:-1]
            shingles = np.concatenate(shingle_sets[start:end]).astype(np.uint32) | 1
            min_hashes[:, nonempty_indices] = [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        return min_hashes.T

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each hashed set's signature, with one byte per MinHash value.

        Band ``i`` is the ``i``-th slice of ``band_rows`` bytes.
        """
        return mix64(
            self.minima(shingle_sets, self.n_batches * self.batch_hashes)
        ).astype(np.uint8, order="C")

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first matching band for each pair of signature rows."""
        bands = (
            signatures[:, : self.n_bands * self.band_rows]
            .copy()
            .view(f"V{self.band_rows}")
        )
        buckets = (
            np.unique(bands, return_inverse=True)[1]
            .reshape(bands.shape)
            .astype(np.int32)
        )
        return (buckets[left] == buckets[right]).argmax(axis=1)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of signature row pairs ``(left[i], right[i])`` that no batch prunes.

        Byte collisions only increase the match count, so they never cause false negatives.
        """
        batches = signatures.reshape(len(signatures), self.n_batches, self.batch_hashes)
        candidates = np.arange(len(left))
        n_matches = np.zeros(len(left), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            n_matches += (
                batches[left[candidates], batch] == batches[right[candidates], batch]
            ).sum(axis=1)
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return candidates

    def similar(
        self, intersection_size: np.ndarray | Column, union_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether the Jaccard similarity meets the threshold."""
        return 100 * intersection_size >= self.percent * union_size

    def _shingle_places(
        self, words: Words, values: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return an array of word values for each position in a shingle, and each text's shingle offsets.

        A non-empty text shorter than a shingle produces one zero-padded shingle.
        """
        lengths = words.lengths
        shingle_counts = np.where(
            lengths > 0, np.maximum(lengths - self.shingle_words + 1, 1), 0
        )
        padded_starts = lengths_to_offsets(np.maximum(lengths, self.shingle_words))
        padded = np.zeros(padded_starts[-1], values.dtype)
        padded[concat_ranges(padded_starts[:-1], lengths)] = values
        shingle_starts = concat_ranges(padded_starts[:-1], shingle_counts)
        return [
            padded[position:][shingle_starts] for position in range(self.shingle_words)
        ], lengths_to_offsets(shingle_counts)


def posterior_tail_probabilities(threshold: float, n_compared: int) -> np.ndarray:
    """Return the probability that similarity reaches ``threshold``, given 0 to ``n_compared`` matches.

    A uniform prior gives a beta posterior, whose upper tail is a sum of binomial terms.
    """
    n = n_compared + 1
    log_terms = [
        math.log(math.comb(n, k))
        + k * math.log(threshold)
        + (n - k) * math.log1p(-threshold)
        for k in range(n)
    ]
    return np.cumsum(np.exp(log_terms))


def _deduplicate_segments(keys: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    segments = map(np.sort, np.split(keys, offsets[1:-1]))
    return [
        np.concatenate([segment[:1], segment[1:][segment[1:] != segment[:-1]]])
        for segment in segments
    ]
