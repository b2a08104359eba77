import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from stargauge.errors import StargaugeError
from stargauge.llm import queries
from stargauge.llm.sharding import FeistelPermutation, assign_shards, write_shards
from stargauge.session import default_settings
from tests.llm import made_up

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(size))
    )


def test_permutation_is_uncorrelated_on_large_domain_and_checks_bounds():
    indices = np.arange(10_000)
    first, second = (
        FeistelPermutation(10**13, seed).forward(indices) for seed in (1, -1)
    )
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    with pytest.raises(StargaugeError, match="outside"):
        FeistelPermutation(5).forward([5])


def test_rows_get_unique_slots_in_balanced_shards(spark, corpus, corpus_dir):
    actual = queries.shard_assignment(spark, corpus_dir).collect()
    encoded = [(row["doc_id"], (row["text"] or "").encode()) for row in corpus]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in encoded
    )
    assert Counter(row[:4] for row in actual) == expected
    assert sorted((row.slot, row.shard) for row in actual) == [
        divmod(n, 24) for n in range(len(corpus))
    ]


def test_shards_are_written_in_slot_order_regardless_of_partitioning(spark, tmp_path):
    docs_df = made_up.make_documents_df(
        spark, made_up.make_rows(["same"] * 500)
    ).repartition(7)
    with default_settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(docs_df, 3, seed=5)
        write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert len(files) > 1
        assert (
            written_ids
            == FeistelPermutation(500, 5).backward(np.arange(shard, 500, 3)).tolist()
        )


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, 4).collect() == []
