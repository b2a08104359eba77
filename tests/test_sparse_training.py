"""Training on sparse rows must take the steps that Spark ML takes on dense ones."""

import tracemalloc
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from stargauge.operators import architectures, features, lbfgs
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.network import IndexedRows, Network, SparseRows
from stargauge.operators.sparse_training import pack_examples
from stargauge.operators.splits import stage_term_counts
from stargauge.operators.training import TrainingSet
from stargauge.plans import training
from stargauge.plans.dataset import Dataset
from stargauge.session import default_settings
from stargauge.settings import DENSE_TRAINING_BYTES

pytestmark = pytest.mark.slow

FORCE_SPARSE_CONF = {DENSE_TRAINING_BYTES.key: "0"}

# The iteration limit of each fit that a query makes.
EXPECTED_FITS = {
    training.feature_width_sweep: [100] * 4,
    training.predict_product_category: [100],
    training.adaptive_search: [10] * 16 + [50],
    training.architecture_comparison: [2, 50, 100, 100],
    training.retrain_and_promote: [100],
    training.tune_validate_refit: [10] * 10 + [50],
    training.cross_validate: [100] * 5,
    training.learning_curve: [100] * 5,
    training.text_variant_ablation: [100] * 3,
    training.per_category_models: [100] * 2,
    training.train_evaluate_export: [50],
    training.tune_classifier: [2] * 10,
    training.train_early_stopping: [10] * 3,
}

# How often a query hashes tokens: once for the training split, and for each use of the test split.
EXPECTED_HASHING_PASSES = {
    training.predict_product_category: 2,
    training.retrain_and_promote: 2,
    training.learning_curve: 2,
    training.tune_validate_refit: 2,
    training.architecture_comparison: 2,
    training.per_category_models: 3,
    training.train_early_stopping: 1,
}


@pytest.fixture(scope="module")
def examples(spark, learnable_dir):
    return Dataset(spark, learnable_dir).staged_examples("train")


@pytest.fixture
def sparse_fits(spark, monkeypatch):
    """The iteration limits of all fits, none of which may be dense. Each is ended after its first pass."""
    limits = []

    def one_pass(objective, weights, max_iter):
        loss, gradient = objective(weights)
        assert loss > 0 and gradient.any()
        limits.append(max_iter)
        return weights

    monkeypatch.setattr(lbfgs, "minimize", one_pass)
    monkeypatch.delattr("stargauge.operators.training.MultilayerPerceptronClassifier")
    with default_settings(spark, FORCE_SPARSE_CONF):
        yield limits


def assert_fits_agree(spark, prepared, shape, **options):
    assert not prepared.stays_sparse
    dense = prepared.fit(shape, **options)
    with default_settings(spark, FORCE_SPARSE_CONF):
        sparse = prepared.fit(shape, **options)
    assert sparse.network.weights == pytest.approx(dense.network.weights, abs=1e-7)


def test_wide_rows_are_never_cached_densely(examples, monkeypatch):
    monkeypatch.delattr("stargauge.operators.training.MultilayerPerceptronClassifier")
    prepared = TrainingSet.prepare(examples, TextCleaner(), width=1 << 15)
    model = prepared.fit(replace(architectures.linear(prepared.width), max_iter=1))
    assert len(model.network.weights) == 5 * (prepared.width + 1)
    assert (
        sum(len(block.packed) for block in prepared._blocks.collect())
        < 100 * prepared.n_examples
    )


def test_a_wide_compact_fit_equals_that_of_spark_ml(spark, examples):
    prepared = TrainingSet.prepare(examples, TextCleaner(), width=1024)
    assert_fits_agree(
        spark,
        prepared,
        replace(architectures.compact(1024), max_iter=12),
        block_size=32,
    )


def test_packing_loses_nothing():
    buckets = [[3, 70_000], [], [3]]
    values = [[0.1, 1e300], [], [0.1]]
    classes = [0, 300, 2]
    rows, found = SparseRows.unpack(
        SparseRows.pack(*map(pa.array, (buckets, values, classes)))
    )
    assert (rows.lengths.tolist(), found.tolist()) == ([2, 0, 1], classes)
    assert (rows.buckets.tolist(), rows.values.tolist()) == (
        [3, 70_000, 3],
        [0.1, 1e300, 0.1],
    )


def test_the_steps_follow_a_curved_valley_to_its_lowest_point():
    def valley(point):
        x, y = point
        gap = y - x * x
        return (1 - x) ** 2 + 100 * gap**2, np.array(
            [2 * (x - 1) - 400 * x * gap, 200 * gap]
        )

    assert lbfgs.minimize(valley, np.array([-1.2, 1.0]), 1000) == pytest.approx(
        [1, 1], abs=1e-5
    )


@pytest.mark.parametrize("query", EXPECTED_FITS)
def test_every_fit_of_a_query_stays_sparse_beyond_the_dense_limit(
    spark, learnable_dir, sparse_fits, query
):
    assert query(spark, learnable_dir).collect()
    assert sorted(sparse_fits) == EXPECTED_FITS[query]


def test_a_linear_fit_equals_that_of_spark_ml(spark, examples):
    prepared = TrainingSet.prepare(examples, TextCleaner())
    assert_fits_agree(
        spark, prepared, replace(architectures.linear(prepared.width), max_iter=3)
    )


def test_many_blocks_and_tasks_summed_in_groups_give_the_same_fit(
    spark, examples, monkeypatch
):
    sizes = {
        "_BLOCK_ROWS": 20,
        "_MIN_TASK_ROWS": 1,
        "_MAX_COLLECTED_NUMBERS": 1,
        "_SUMS_PER_GROUP": 3,
    }
    for name, value in sizes.items():
        monkeypatch.setattr(f"stargauge.operators.sparse_training.{name}", value)
    prepared = TrainingSet.prepare(examples, TextCleaner())
    assert_fits_agree(
        spark, prepared, architectures.two_hidden(prepared.width), block_size=32
    )
    assert prepared._blocks.getNumPartitions() == 5 and prepared._blocks.count() > 10


def test_a_resumed_search_packs_and_caches_its_rows_once(
    spark, learnable_dir, sparse_fits, monkeypatch
):
    releases = []

    def watched(*arguments):
        blocks = pack_examples(*arguments)
        blocks.unpersist = Mock(wraps=blocks.unpersist)
        releases.append(blocks.unpersist)
        return blocks

    monkeypatch.setattr("stargauge.operators.training.pack_examples", watched)
    assert training.tune_resume(spark, learnable_dir).count() == 10
    assert sparse_fits == [2] * 10 and [release.call_count for release in releases] == [
        1
    ]


def test_a_deep_fit_equals_that_of_spark_ml(spark, examples):
    prepared = TrainingSet.prepare(examples, TextCleaner())
    assert_fits_agree(
        spark, prepared, replace(architectures.deep(prepared.width), max_iter=5)
    )


def test_a_fit_from_given_weights_equals_that_of_spark_ml(spark, examples):
    prepared = TrainingSet.prepare(examples, TextCleaner())
    shape = replace(architectures.compact(prepared.width), max_iter=4)
    assert_fits_agree(
        spark, prepared, shape, start=np.sin(np.arange(shape.n_weights)).tolist()
    )


@pytest.mark.parametrize("query", EXPECTED_HASHING_PASSES)
def test_a_query_hashes_its_training_tokens_once(
    spark, learnable_dir, sparse_fits, monkeypatch, query
):
    monkeypatch.setattr(features, "HashingTF", Mock(wraps=features.HashingTF))
    assert query(spark, learnable_dir).collect()
    assert features.HashingTF.call_count == EXPECTED_HASHING_PASSES[query]


@pytest.mark.parametrize("width", [features.AUTO_WIDTH, 1024])
def test_staged_counts_give_the_training_set_of_their_tokens(examples, width):
    expected = TrainingSet.prepare(examples, TextCleaner(), width)
    found = TrainingSet.prepare(
        stage_term_counts(examples, width), TextCleaner(), width
    )
    assert found.fingerprint() == expected.fingerprint()
    assert found.features.collect() == expected.features.collect()


def test_sparse_rows_that_do_not_fit_in_memory_go_to_disk(spark, examples):
    prepared = TrainingSet.prepare(examples, TextCleaner())
    with default_settings(spark, FORCE_SPARSE_CONF), prepared.reused():
        level = prepared._blocks.getStorageLevel()
    assert level.useMemory and level.useDisk


@pytest.mark.parametrize("layers", [(70_001, 5), (70_001, 7, 6, 5), (40, 20, 3, 5)])
@pytest.mark.parametrize("lengths", [[0, 0], [1], [3, 0, 9000, *[12] * 900, 1]])
def test_indexed_rows_give_the_gradient_of_plain_ones(layers, lengths):
    rng = np.random.default_rng(0)
    buckets = layers[0] - 1 - rng.integers(40, size=sum(lengths))
    rows = SparseRows(
        np.array(lengths), buckets, rng.choice([0, 0.01, 0.3], sum(lengths))
    )
    classes = rng.integers(5, size=len(lengths))
    shares = rng.random(len(lengths))
    network = Network(
        layers, rng.normal(size=architectures.Architecture(layers, 0).n_weights)
    )
    packed = IndexedRows.of(rows).pack(classes)
    found = network.indexed_loss_and_gradient(*IndexedRows.unpack(packed), shares)
    for one, expected in zip(found, network.loss_and_gradient(rows, classes, shares)):
        np.testing.assert_allclose(one, expected, rtol=1e-10, atol=1e-10)


def test_all_runs_of_a_wide_gradient_share_one_input_matrix(monkeypatch):
    rng = np.random.default_rng(0)
    shape = architectures.two_hidden(240, 144, 120)
    matrices = []
    rows = SparseRows(
        np.full(2000, 15), rng.integers(240, size=30_000), rng.random(30_000)
    )
    network = Network(shape.layers, rng.normal(size=shape.n_weights))
    classes = rng.integers(5, size=2000)

    def watched(*arguments, dense=SparseRows.dense):
        matrices.append(dense(*arguments))
        return matrices[-1]

    monkeypatch.setattr(SparseRows, "dense", watched)
    _, gradient = network.loss_and_gradient(rows, classes)
    assert len(matrices) > 1 and all(
        np.shares_memory(one, matrices[0]) for one in matrices
    )
    apart = sum(
        network.loss_and_gradient(part, classes[at])[1] for at, part in rows.runs(100)
    )
    np.testing.assert_allclose(gradient, apart, atol=1e-9)


def test_a_deep_gradient_multiplies_rare_buckets_only_in_the_runs_that_hit_them(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    shape = architectures.deep(240)
    widths = []
    lengths = rng.permutation([0] * 1200 + [15] * 4000)
    buckets = rng.integers(40, size=lengths.sum())
    buckets[::150] = np.tile(np.arange(40, 240), 2)
    rows = SparseRows(lengths, buckets, rng.random(len(buckets)))
    classes = rng.integers(5, size=len(lengths))
    shares = rng.random(len(lengths))
    network = Network(shape.layers, rng.normal(size=shape.n_weights))

    def watched(part, out, dense=SparseRows.dense):
        widths.append(out.shape[1])
        return dense(part, out)

    monkeypatch.setattr(SparseRows, "dense", watched)
    found = network.loss_and_gradient(rows, classes, shares)
    assert min(widths) == 0 and sorted(widths)[-2:] == [40, 240]
    monkeypatch.setattr("stargauge.operators.network._DENSE_MIN_UNITS", 1000)
    for one, cell_by_cell in zip(
        found, network.loss_and_gradient(rows, classes, shares)
    ):
        np.testing.assert_allclose(one, cell_by_cell, rtol=1e-10, atol=1e-10)


def test_cached_rows_come_back_with_the_float_type_that_numpy_adds_fast():
    rows = SparseRows(np.array([1, 2]), np.array([4, 0, 4]), np.array([0.1, 0.2, 0.3]))
    unpacked, _ = IndexedRows.unpack(IndexedRows.of(rows).pack(np.array([0, 1])))
    values = unpacked.sparse().values
    assert values.dtype is np.dtype(float) and values.tolist() == [0.1, 0.2, 0.3]


def test_a_trial_scores_copies_alike_and_without_a_vector_for_every_cell():
    rng = np.random.default_rng(0)
    shape = architectures.two_hidden(240, 144, 120)
    lengths = np.array([0, 700, *rng.integers(30, size=99)])
    cells = (rng.integers(240, size=lengths.sum()), rng.random(lengths.sum()))
    rows = SparseRows(*(np.tile(one, 30) for one in (lengths, *cells)))
    network = Network(shape.layers, rng.normal(size=shape.n_weights))
    tracemalloc.start()
    scores = network.raw_scores(rows).reshape(30, -1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8e6 and (scores == scores[0]).all()
    matrix = rng.normal(size=(240, 144))
    np.testing.assert_allclose(
        rows.times(matrix), rows.dense(np.empty((3030, 240))) @ matrix, atol=1e-10
    )
