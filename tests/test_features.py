import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stargauge.errors import LabelError, SizeLimitError, TrainingError
from stargauge.execution import create_local_df
from stargauge.operators import architectures
from stargauge.operators.features import (
    FeatureSpace,
    idf_table,
    explode_sparse_vectors,
    with_term_bucket,
)
from stargauge.operators.labels import encode_labels
from stargauge.plans import vocabulary
from tests import brute_force

TOKENIZED_SCHEMA = "stars string, words array<string>"


def test_terms_hash_to_standard_murmur_buckets(spark):
    terms = ["good", "bad", "great", "a", "ab", "abcdefgh", "extraordinarily"]
    df = create_local_df(spark, [{"term": term} for term in terms], "term string")
    buckets = [row.bucket for row in with_term_bucket(df, 100).collect()]
    assert buckets[:3] == [68, 56, 50]
    assert buckets == [brute_force.bucket(term, 100) for term in terms]


def test_labels_sort_by_frequency_then_value_and_width_is_max_token_count(spark):
    rows = [
        {"stars": stars, "words": ["a"] * k}
        for k, stars in enumerate(["2", "10", "5", "5", "1"], 1)
    ]
    space = FeatureSpace.fit(create_local_df(spark, rows, TOKENIZED_SCHEMA))
    assert (space.labels, space.width, space.n_examples) == (
        ("5", "1", "10", "2"),
        5,
        5,
    )


def test_idf_is_zero_for_rare_buckets_in_table_and_feature_space(spark):
    texts = ["good bad bad great"] * 4 + ["good bad"] + ["good"] * 5
    rows = [{"stars": "1", "words": text.split()} for text in texts]
    corpus_df = create_local_df(spark, rows, TOKENIZED_SCHEMA)
    space = FeatureSpace.fit(corpus_df, width=16)
    idf_rows = idf_table(corpus_df, 16, 10).orderBy("bucket").collect()
    assert {row.bucket: row.doc_freq for row in idf_rows if row.doc_freq} == {
        8: 10,
        4: 5,
        14: 4,
    }
    assert [row.idf for row in idf_rows] == pytest.approx(list(space.idf))
    tfidf_df = explode_sparse_vectors(
        space.vectorize(corpus_df.limit(1)), tfidf="features"
    )
    assert dict(tfidf_df.collect()) == pytest.approx(
        {8: 0, 4: 2 * math.log(11 / 6), 14: 0}
    )


def test_empty_corpus_has_no_features(spark):
    space = FeatureSpace.fit(create_local_df(spark, [], TOKENIZED_SCHEMA))
    assert (space.labels, space.width) == ((), 0)
    assert (
        space.encode(
            create_local_df(spark, [{"stars": "1", "words": ["a"]}], TOKENIZED_SCHEMA)
        ).count()
        == 0
    )


@pytest.mark.parametrize(("stars", "status"), [(None, "missing"), ("3", "unseen")])
def test_strict_encoding_rejects_missing_and_unseen_labels(spark, stars, status):
    df = create_local_df(spark, [{"stars": "1"}, {"stars": stars}], "stars string")
    assert encode_labels(df, ["5", "1"]).collect() == [
        ("1", 1.0, "ok"),
        (stars, None, status),
    ]
    with pytest.raises(LabelError, match=status):
        encode_labels(df, ["5", "1"], strict=True)


def test_architecture_presets(spark):
    assert architectures.deep(100).layers == (100, 50, 25, 10, 25, 50, 10, 5)
    assert architectures.compact(100).n_weights == 790
    assert architectures.two_hidden(100, 0, 40).layers == (100, 10, 10, 5)
    with pytest.raises(TrainingError):
        architectures.deep(9).check(spark)
    with pytest.raises(SizeLimitError):
        architectures.deep(100_000).check(spark)


def load_examples(data_dir, split):
    return brute_force.examples(
        pq.read_table(data_dir / f"reviews_{split}.parquet").to_pylist()
    )


def test_approx_vocabulary_size_is_within_tolerance(spark, data_root):
    groups = defaultdict(list)
    for row in load_examples(data_root / "sf0.01", "train"):
        groups["all", None].append(row["words"])
        groups["category", row["product_category"]].append(row["words"])
    actual = vocabulary.approx_vocabulary_size(
        spark, str(data_root / "sf0.01")
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        token_lists = groups[row.scope, row.product_category]
        assert (row.n_examples, row.n_tokens) == (
            len(token_lists),
            sum(map(len, token_lists)),
        )
        assert row.n_terms == pytest.approx(len(set().union(*token_lists)), rel=0.03)


def test_approx_length_quantiles_are_within_tolerance(spark, data_root):
    actual = vocabulary.approx_length_quantiles(
        spark, str(data_root / "sf0.01")
    ).collect()
    assert len(actual) == 10
    for split in ("train", "test"):
        lengths = sorted(
            len(row["words"]) for row in load_examples(data_root / "sf0.01", split)
        )
        for row in (row for row in actual if row.model_set == split):
            rank = len(lengths) * row.percentile // 100
            assert row.length_estimate in lengths[rank - 2 : rank + 2]
            assert (row.n_examples, row.max_length) == (len(lengths), lengths[-1])
