"""Approximate nearest neighbour search using a pivot permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots by distance in a similar order. Each vector is added to the posting
lists of its nearest pivots, along with each pivot's rank. A query reads only the posting lists of its own
nearest pivots, ranks vectors by Spearman's footrule and reranks the top candidates by exact distance.

Vectors are hash-partitioned into shards by id, and each shard has its own inverted index, so neither
popular pivots nor heavily duplicated vectors cause task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    flatten_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from stargauge.operators.grouping import top_per_group
from stargauge.operators.splits import draw_sample
from stargauge.sources.storage import materialize

_ROWS_PER_STEP = 1024
_N_PROBES = 256
_PROBED_NEIGHBOURS = 10
_MIN_CANDIDATES_PER_NEIGHBOUR = 10

_QUERY_SCHEMA = "id long, vector array<double>, prefix array<int>"
_SHARD_SCHEMA = """shard long, ids array<long>, components array<double>,
    starts array<long>, rows array<int>, positions array<short>"""


class InvertedFiles(NamedTuple):
    """Inverted index. Pivot ``p``'s posting list is ``starts[p]:starts[p + 1]`` of ``rows`` and ``positions``."""

    starts: np.ndarray
    rows: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, prefixes: np.ndarray, n_pivots: int) -> "InvertedFiles":
        """Build posting lists from each vector's ordered nearest pivots."""
        rows, positions = np.divmod(
            np.argsort(prefixes.ravel(), kind="stable"), prefixes.shape[1]
        )
        starts = lengths_to_offsets(np.bincount(prefixes.ravel(), minlength=n_pivots))
        return cls(starts, rows.astype(np.int32), positions.astype(np.int16))

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance from ``prefix``. Missing pivots rank just past a prefix's end.

        Disjoint prefixes have the maximum distance, and each shared pivot reduces it by an amount that
        depends on its two ranks, so only the posting lists of the pivots in ``prefix`` are read.
        """
        depth = len(prefix)
        lengths = self.starts[prefix + 1] - self.starts[prefix]
        postings = concat_ranges(self.starts[prefix], lengths)
        max_ranks = np.maximum(
            self.positions[postings], np.repeat(np.arange(depth), lengths)
        )
        overlap_scores = np.bincount(
            self.rows[postings], depth - max_ranks, len(self.rows) // depth
        )
        return depth * (depth + 1) - 2 * overlap_scores


@dataclass(frozen=True, eq=False)
class Pivots:
    """Fixed reference vectors, used to encode a vector as its ``depth`` nearest pivots."""

    vectors: np.ndarray
    depth: int

    def prefixes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, ordered by ascending distance."""
        half_sq_norms = (self.vectors**2).sum(axis=1) / 2
        batches = np.split(vectors, range(_ROWS_PER_STEP, len(vectors), _ROWS_PER_STEP))
        permutations = (
            np.argsort(half_sq_norms - batch @ self.vectors.T, axis=1)
            for batch in batches
        )
        return np.concatenate(
            [
                permutation[:, : self.depth].astype(np.int32)
                for permutation in permutations
            ]
        )


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """Index with ``shards`` on shared storage. ``rerank_share`` is the fraction of each that a query reranks."""

    pivots: Pivots
    shards: DataFrame
    n_shards: int
    rerank_share: float

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        n_pivots: int = 1024,
        depth: int = 64,
        target_recall: float = 0.99,
        sample_rows: int = 4096,
        shard_rows: int = 8192,
    ) -> "PermutationIndex":
        """Index every row that has an integer id and a valid vector.

        Vectors are skipped if they are null, are all zeros, contain a null or non-finite component, or do
        not have the most common dimension. Pivots come from a sample of at most ``sample_rows`` rows, and a
        brute-force search of that sample estimates the rerank fraction needed to reach ``target_recall``.
        """
        vectors = _filter_valid_vectors(df, id_col, vector_col)
        dim_counts = vectors.groupBy(F.size("vector").alias("length")).agg(
            F.count_distinct("id").alias("count")
        )
        dim, n_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
        vectors = vectors.filter(F.size("vector") == dim)
        keyed_vectors = vectors.withColumn("key", F.xxhash64("id", "vector"))
        sample = _to_matrix(
            draw_sample(keyed_vectors, "key", sample_rows, n_vectors).toArrow()[
                "vector"
            ],
            dim,
        )
        sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
        pivots = Pivots(sample[:n_pivots], min(depth, n_pivots, len(sample)))

        def index_shard(shard: pa.Table) -> pa.Table:
            matrix = _to_matrix(shard["vector"], dim)
            inverted_files = InvertedFiles.of(
                pivots.prefixes(matrix), len(pivots.vectors)
            )
            arrays = {
                "ids": np.asarray(shard["id"]),
                "components": matrix.ravel(),
                **inverted_files._asdict(),
            }
            columns = {
                name: matrix_to_list_array(values[None])
                for name, values in arrays.items()
            }
            return pa.table({"shard": shard["shard"][:1], **columns})

        n_shards = max(1, math.ceil(n_vectors / shard_rows))
        sharded_vectors = _deduplicate_by_id(vectors).withColumn(
            "shard", _assign_bucket(n_shards)
        )
        shards = materialize(
            sharded_vectors.groupBy("shard").applyInArrow(index_shard, _SHARD_SCHEMA)
        )
        return cls(
            pivots,
            shards,
            n_shards,
            _estimate_candidate_fraction(sample, pivots, target_recall),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        block_rows: int = 4096,
    ) -> DataFrame:
        """Find the ``k`` approximate nearest neighbours of each query.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance).

        The row with the query's own id is excluded, and ties are broken by ascending id. Duplicate ids keep
        the lexicographically smallest vector, as in the index. Invalid queries and empty inputs return no
        rows, and other columns are ignored. Each task searches one shard for one block of queries.
        """
        pivots = self.pivots
        rerank_share = self.rerank_share
        dim = pivots.vectors.shape[1]

        def add_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                prefixes = pivots.prefixes(_to_matrix(batch["vector"], dim))
                yield batch.append_column("prefix", matrix_to_list_array(prefixes))

        queries = _deduplicate_by_id(
            _filter_valid_vectors(queries, id_col, vector_col).filter(
                F.size("vector") == dim
            )
        )
        queries = materialize(queries.mapInArrow(add_prefixes, _QUERY_SCHEMA))
        n_blocks = max(1, math.ceil(queries.count() / block_rows))
        blocks = queries.withColumns(
            {
                "shard": _explode_buckets(self.n_shards),
                "block": _assign_bucket(n_blocks),
            }
        )
        shards = self.shards.withColumn("block", _explode_buckets(n_blocks))
        shard_results = (
            blocks.groupBy("shard", "block")
            .cogroup(shards.groupBy("shard", "block"))
            .applyInArrow(
                lambda block, shard: _search_shard(block, shard, k, rerank_share),
                "query_id long, vec_id long, score double",
            )
        )
        neighbours = top_per_group(
            shard_results, ["query_id"], ["score", "vec_id"], k, "rank"
        )
        return neighbours.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>"))
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return df.toDF("id", "vector").filter(F.isnotnull("id") & is_finite & is_nonzero)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_buckets - 1)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return flatten_list_array(vectors)[1].reshape(-1, dim)


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def _estimate_candidate_fraction(
    sample: np.ndarray, pivots: Pivots, target_recall: float
) -> float:
    """Estimate the fraction of the footrule ranking to rerank to reach ``target_recall`` on the sample.

    The estimate is conservative: neighbours in the full table are at least as close as those in a sample.
    """
    if len(sample) <= _PROBED_NEIGHBOURS:
        return 1.0
    prefixes = pivots.prefixes(sample)
    inverted_files = InvertedFiles.of(prefixes, len(pivots.vectors))
    fractions = []
    for query, prefix in zip(sample[-_N_PROBES:], prefixes[-_N_PROBES:]):
        footrule = inverted_files.footrule(prefix)
        neighbours = np.argsort(_euclidean_distances(sample, query))[
            1 : _PROBED_NEIGHBOURS + 1
        ]
        fractions.append((footrule <= footrule[neighbours, None]).mean(axis=1))
    return float(np.quantile(fractions, target_recall))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, rerank_share: float
) -> pa.Table:
    """Return one shard's top ``k`` for each query in a block. All footrule ties at the cutoff are reranked."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(shard):
        ids = flatten_list_array(shard["ids"])[1]
        vectors = flatten_list_array(shard["components"])[1].reshape(len(ids), -1)
        inverted_files = InvertedFiles(
            *(flatten_list_array(shard[name])[1] for name in InvertedFiles._fields)
        )
        cutoff = min(
            len(ids) - 1,
            max(_MIN_CANDIDATES_PER_NEIGHBOUR * k, math.ceil(rerank_share * len(ids))),
        )
        matrices = (
            flatten_list_array(block[name])[1].reshape(len(block), -1)
            for name in ("vector", "prefix")
        )
        for query_id, query, prefix in zip(np.asarray(block["id"]), *matrices):
            footrule = inverted_files.footrule(prefix)
            candidates = np.flatnonzero(
                (footrule <= np.partition(footrule, cutoff)[cutoff]) & (ids != query_id)
            )
            distances = _euclidean_distances(vectors[candidates], query)
            top_k = np.lexsort((ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
