import math

import numpy as np
import pytest

from stargauge.execution import create_local_df
from stargauge.llm import queries
from stargauge.llm.permutation_index import InvertedFiles, PermutationIndex
from tests.llm import made_up


def table(spark, vectors):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors]
    return create_local_df(
        spark,
        rows,
        "vec_id long, embedding array<double>, id int, vector int, shard int",
    )


def assert_recall(actual, vectors: dict, query_ids) -> None:
    expected = set()
    for query_id in query_ids:
        ranked_ids = sorted(
            vectors.keys() - {query_id},
            key=lambda n: (math.dist(vectors[query_id], vectors[n]), n),
        )
        expected.update((query_id, vec_id) for vec_id in ranked_ids[:10])
    assert sorted(row[:2] for row in actual) == [
        (query_id, n + 1) for query_id in query_ids for n in range(10)
    ]
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-14
        )
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.95 * len(
        expected
    )


def test_recall_on_sample_embeddings(spark, data_root):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in made_up.read_table_rows(data_root / "sf0.1", "embeddings")
    }
    actual = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert_recall(actual, vectors, sorted(n for n in vectors if n % 100 == 0))


def test_recall_across_shards_and_blocks_with_limited_reranking(spark):
    matrix = np.random.default_rng(0).normal(size=(3000, 6))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, vectors.items())
    index = PermutationIndex.build(
        vectors_df, n_pivots=200, depth=20, sample_rows=1000, shard_rows=700
    )
    assert index.n_shards == 5 and index.rerank_share < 0.25
    actual = index.search(vectors_df.filter("vec_id % 20 = 0"), block_rows=40).collect()
    assert_recall(actual, vectors, range(0, 3000, 20))
    assert [row.vec_id for row in sorted(actual) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (2, [9.0, 9.0]),
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = sorted(PermutationIndex.build(vectors_df).search(vectors_df).collect())
    assert actual[:2] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0)] and len(actual) == 6


def test_empty_index_returns_no_results(spark):
    assert (
        PermutationIndex.build(table(spark, []))
        .search(table(spark, [(1, [1.0])]))
        .collect()
        == []
    )


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(1)
    prefixes = np.array([rng.permutation(12)[:5] for _ in range(50)])
    ranks = np.full((50, 12), 5)
    np.put_along_axis(ranks, prefixes, np.arange(5), axis=1)
    actual = InvertedFiles.of(prefixes, 12).footrule(prefixes[0])
    assert actual.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()
