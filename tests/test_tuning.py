from dataclasses import replace

import pytest
from stargauge.operators.trials import best_trials
from stargauge.plans import training
from stargauge.plans.dataset import Dataset
from tests import brute_force

pytestmark = pytest.mark.slow

ALLOWED_LAYER_SIZES = set(range(4, 49, 4))


@pytest.fixture(scope="module")
def examples(spark, learnable_dir):
    dataset = Dataset(spark, learnable_dir)
    return dataset.staged_examples("train"), dataset.cleaner


@pytest.fixture(scope="module")
def unbroken_search(spark, learnable_dir):
    return sorted(training.tune_classifier(spark, learnable_dir).collect())


def get_layer_sizes(rows):
    return [(row.layer_left, row.layer_right) for row in rows]


def test_search_records_ten_trials_and_marks_the_first_best(unbroken_search, learnable):
    counts = [
        len(brute_force.examples(learnable[name]))
        for name in ("reviews_train", "reviews_test")
    ]
    assert [row[:5] for row in unbroken_search] == [
        (k, "model_run", 47, *counts) for k in range(10)
    ]
    for row in unbroken_search:
        assert {
            row.layer_left,
            row.layer_right,
        } <= ALLOWED_LAYER_SIZES and row.status == "ok"
        assert -1 <= row.loss <= 0 and row.loss * row.n_test == pytest.approx(
            round(row.loss * row.n_test)
        )
    assert [row for row in unbroken_search if row.is_best] == [
        min(unbroken_search, key=lambda row: row.loss)
    ]


def test_resumed_search_samples_same_layer_sizes_as_uninterrupted(
    spark, learnable_dir, unbroken_search
):
    rows = sorted(training.tune_resume(spark, learnable_dir).collect())
    assert [row.attempt for row in rows] == [1] * 4 + [2] * 6
    assert get_layer_sizes(rows) == get_layer_sizes(unbroken_search)


def test_zero_layer_sizes_fall_back_to_defaults(spark, learnable_dir):
    rows = training.trial_objective(spark, learnable_dir).collect()
    hidden_sizes = [(10, 10), (10, 10), (20, 40), (100, 50)]
    assert [row.layers for row in rows] == [[47, *pair, 5] for pair in hidden_sizes]
    assert rows[0].loss == rows[1].loss and rows[0].n_weights == 645


@pytest.mark.parametrize(
    ("query", "n_trials"),
    [(training.tune_validate_refit, 10), (training.adaptive_search, 16)],
)
def test_best_validation_trial_is_refitted_and_tested(
    spark, learnable, learnable_dir, query, n_trials
):
    *trials, refit = sorted(query(spark, learnable_dir).collect())
    assert [(row.fit_no, row.stage) for row in trials] == [
        (k, "search") for k in range(n_trials)
    ]
    assert {row.n_train + row.n_scored for row in trials} == {refit.n_train}
    assert {
        size for pair in get_layer_sizes(trials) for size in pair
    } <= ALLOWED_LAYER_SIZES
    assert get_layer_sizes([refit]) == get_layer_sizes(
        [max(trials, key=lambda row: row.accuracy)]
    )
    assert (refit.fit_no, refit.n_scored) == (
        n_trials,
        len(brute_force.examples(learnable["reviews_test"])),
    )
    assert refit.accuracy > 0.9
    adaptive_trials = [row for row in trials if row.asDict().get("steered")]
    assert len(adaptive_trials) == (8 if query is training.adaptive_search else 0)
    assert all(
        get_layer_sizes(trials).count(pair) == 1
        for pair in get_layer_sizes(adaptive_trials)
    )
