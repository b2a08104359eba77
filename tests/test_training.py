"""Weights are solver-specific, so these tests check counts, invariants and held-out accuracy."""

import hashlib
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.errors import StaleStateError, TrainingError
from stargauge.jobs import experiments, group_models, refresh
from stargauge.jobs.prepare import clean_pool
from stargauge.operators import architectures
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.splits import stage_examples, stage_folds
from stargauge.operators.training import TrainingSet
from stargauge.plans import training
from stargauge.plans.dataset import Dataset
from stargauge.session import default_settings
from stargauge.settings import TRAINING_PARTITIONS
from stargauge.sources.models import load_model, save_model
from tests import brute_force, made_up

pytestmark = pytest.mark.slow

FEATURE_WIDTH = 47
TRAIN_ORDER, TEST_ORDER = "54132", "51432"


@pytest.fixture(scope="module")
def train(learnable):
    return brute_force.examples(learnable["reviews_train"])


@pytest.fixture(scope="module")
def held_out(learnable):
    return brute_force.examples(learnable["reviews_test"])


@pytest.fixture(scope="module")
def data(spark, learnable_dir):
    return Dataset(spark, learnable_dir)


def assign_fold(row: dict) -> int:
    return int(hashlib.md5(" ".join(row["words"]).encode()).hexdigest()[:8], 16) % 5


def make_reviews_df(spark, rows):
    return made_up.table(spark, "reviews_train", rows)


def test_clean_pool_quarantines_invalid_records_and_reuses_cache(
    data, learnable, tmp_path
):
    pool = clean_pool(data.lines(), data.cleaner, str(tmp_path))
    assert pool.n_records == {
        split: len(learnable[f"reviews_{split}"]) for split in ("train", "test")
    }
    reasons = Counter(row.reason for row in pool.quarantined.collect())
    assert reasons == {"blank": 1, "malformed": 2, "invalid_rating": 4}
    empty_df = data.lines().limit(0)
    cached_pool = clean_pool(empty_df, data.cleaner, str(tmp_path), read_cache=True)
    assert cached_pool.n_records == pool.n_records
    with pytest.raises(StaleStateError):
        clean_pool(
            empty_df, data.cleaner.keeping("not"), str(tmp_path), read_cache=True
        )
    assert clean_pool(empty_df, data.cleaner, str(tmp_path)).examples.count() == 0


def test_partitions_and_model_are_independent_of_parallelism_and_input_partitioning(
    spark, train, tmp_path
):
    examples_df = stage_examples(
        make_reviews_df(spark, train + train[:1] * 400), TextCleaner()
    )

    def partition_and_fit(df, cores: int):
        conf = {
            "spark.sql.leafNodeDefaultParallelism": cores,
            "spark.sql.shuffle.partitions": cores,
        }
        with default_settings(spark, conf):
            training_set = TrainingSet.prepare(df, TextCleaner())
            partitioned_rows = training_set.features.withColumn(
                "partition", F.spark_partition_id()
            ).collect()
            return partitioned_rows, training_set.fit(
                architectures.two_hidden(training_set.width, max_iter=5)
            )

    partitioned_rows, model = partition_and_fit(examples_df.coalesce(1), cores=2)
    rerun_rows, rerun_model = partition_and_fit(examples_df.repartition(7), cores=13)
    assert partitioned_rows == rerun_rows and len(partitioned_rows) == len(train) + 400
    assert max(
        Counter(row.partition for row in partitioned_rows).values()
    ) < 0.25 * len(partitioned_rows)
    assert model.network.weights == pytest.approx(rerun_model.network.weights, abs=1e-9)
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)).training_partitions == 5
    with default_settings(spark, {TRAINING_PARTITIONS.key: "3"}):
        assert (
            TrainingSet.prepare(
                examples_df, TextCleaner()
            ).features.rdd.getNumPartitions()
            == 3
        )


def test_deep_network_exports_each_test_example(spark, learnable_dir, held_out, caplog):
    rows = training.train_evaluate_export(spark, learnable_dir).collect()
    assert "label orders differ" in caplog.text
    assert sorted(row.review_id for row in rows) == sorted(
        row["review_id"] for row in held_out
    )
    for row in rows:
        probability = json.loads(row.probability)
        assert len(probability) == 5 and sum(probability) == pytest.approx(1)
        assert (
            row.prediction
            == np.argmax(probability)
            == TRAIN_ORDER.index(row.predicted_stars)
        )
        assert row.label == TEST_ORDER.index(row.stars)
    assert np.mean([row.predicted_stars == row.stars for row in rows]) >= 0.3


def test_pooled_fit_shares_label_index_and_feature_width_across_splits(
    spark, learnable_dir, train, held_out
):
    rows = training.pooled_corpus_fit(spark, learnable_dir).collect()
    expected = Counter(("train", row["stars"]) for row in train)
    expected.update(("test", row["stars"]) for row in held_out)
    assert {(row.model_set, row.stars): row.n_examples for row in rows} == expected
    assert all(
        (row.label, row.feature_width) == (TRAIN_ORDER.index(row.stars), FEATURE_WIDTH)
        for row in rows
    )
    assert sum(row.n_correct for row in rows) > 0.9 * expected.total()


def test_reloaded_model_scores_rated_and_unrated_reviews(
    spark, learnable, learnable_dir
):
    rows = training.train_save_reload(spark, learnable_dir).collect()
    assert len(rows) == len(brute_force.kept(learnable["reviews_test"]))
    assert all(
        row.predicted_stars == TRAIN_ORDER[np.argmax(row.probability)] for row in rows
    )
    assert np.mean([row.predicted_stars == row.stars for row in rows]) > 0.9


def test_cross_validation_assigns_duplicate_texts_to_same_fold(
    spark, learnable_dir, train
):
    for fold, row in enumerate(
        sorted(training.cross_validate(spark, learnable_dir).collect())
    ):
        train_lengths = [
            len(example["words"]) for example in train if assign_fold(example) != fold
        ]
        assert row[:4] == (
            fold,
            len(train_lengths),
            len(train) - len(train_lengths),
            max(train_lengths),
        )
        assert row.accuracy > (0.9 if row.feature_width == FEATURE_WIDTH else 0.4)


def test_cross_validation_accuracy_is_null_for_single_distinct_text(spark):
    folds = stage_folds(
        make_reviews_df(spark, [made_up.make_review(1, "good")] * 3), TextCleaner()
    )
    rows = experiments.cross_validation(folds, TextCleaner()).collect()
    assert Counter(row[1:] for row in rows) == {(3, 0, 1, None): 4, (0, 3, 0, None): 1}


def test_learning_curve_adds_one_fold_at_a_time_up_to_full_training_set(
    spark, learnable_dir, train
):
    rows = sorted(training.learning_curve(spark, learnable_dir).collect())
    assert [row.n_train for row in rows] == [
        sum(assign_fold(row) < n for row in train) for n in range(1, 6)
    ]
    assert rows[-1].n_train == len(train) and rows[-1].test_accuracy > 0.9


def test_text_variants_keep_different_rows(spark, learnable_dir, train, held_out):
    rows = training.text_variant_ablation(spark, learnable_dir).collect()
    count_deltas = {
        row.variant: (row.n_train - len(train), row.n_test - len(held_out))
        for row in rows
    }
    assert count_deltas == {
        "body": (0, 0),
        "body_with_not": (1, 1),
        "title_and_body": (1, 1),
    }
    assert all(row.accuracy > 0.9 for row in rows)


def test_width_sweep_counts_active_buckets_and_breaks_ties_by_smallest_width(
    spark, learnable_dir, train
):
    rows = sorted(training.feature_width_sweep(spark, learnable_dir).collect())
    for row, width in zip(rows, training.SWEEP_WIDTHS, strict=True):
        doc_freq = Counter()
        for example in train:
            doc_freq.update(
                {brute_force.bucket(word, width) for word in example["words"]}
            )
        assert row.n_active == sum(count >= 5 for count in doc_freq.values())
        assert row.n_weights == 7 * width + 90 and row.accuracy > 0.9
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.accuracy)
    ]


def test_architectures_are_compared_on_the_same_examples(
    spark, learnable_dir, train, held_out
):
    rows = {
        row.preset: row
        for row in training.architecture_comparison(spark, learnable_dir).collect()
    }
    assert {name: row.layers[1:-1] for name, row in rows.items()} == {
        "linear": [],
        "compact": [7, 6],
        "two_hidden": [10, 10],
        "deep": [23, 11, 4, 11, 23, 4],
    }
    assert {(row.n_train, row.n_test) for row in rows.values()} == {
        (len(train), len(held_out))
    }
    assert min(rows["linear"].test_accuracy, rows["compact"].test_accuracy) > 0.9


def test_category_model_predicts_known_and_missing_categories(spark, learnable_dir):
    rows = training.predict_product_category(spark, learnable_dir).collect()
    assert all(
        row.n_classes == 3 and row.predicted_category is not None for row in rows
    )
    labeled_rows = [row for row in rows if row.product_category is not None]
    assert len(labeled_rows) < len(rows)
    assert (
        np.mean(
            [row.predicted_category == row.product_category for row in labeled_rows]
        )
        > 0.9
    )


def test_single_class_raises_training_error(spark):
    rows = [
        made_up.make_review(1, "lamp", product_category="home"),
        made_up.make_review(2, "box"),
    ]
    with pytest.raises(TrainingError, match="1 distinct"):
        experiments.fit_on_label_column(
            make_reviews_df(spark, rows), TextCleaner(), "product_category", 16
        )


def test_dedicated_models_are_saved_for_large_categories(
    spark, data, train, held_out, tmp_path
):
    splits = [
        data.staged_examples(split, "product_category") for split in ("train", "test")
    ]
    rows = group_models.compare_group_models(
        *splits, data.cleaner, str(tmp_path)
    ).collect()
    assert {row.product_category for row in rows} == set(made_up.CATEGORY_KEYWORDS)
    global_model = load_model(spark, f"{tmp_path}/global")
    home_model = load_model(spark, f"{tmp_path}/groups", "home")
    n_train = Counter(example.get("product_category") for example in train)
    for row in rows:
        test_examples = [
            example
            for example in held_out
            if example.get("product_category") == row.product_category
        ]
        assert row.n_train == n_train[row.product_category]
        assert (row.n_test, row.has_own_model) == (
            len(test_examples),
            row.product_category == "home",
        )
        assert row.global_accuracy == pytest.approx(
            brute_force.accuracy(global_model, test_examples)
        )
        assert row.own_accuracy == (
            brute_force.accuracy(home_model, test_examples)
            if row.has_own_model
            else None
        )


def test_category_models_reach_high_held_out_accuracy(spark, learnable_dir, held_out):
    rows = training.per_category_models(spark, learnable_dir).collect()
    assert sum(row.n_test for row in rows) == len(held_out)
    [home_row] = [row for row in rows if row.has_own_model]
    assert min(home_row.own_accuracy, home_row.global_accuracy) > 0.9


def test_early_stopping_reaches_low_validation_loss(spark, learnable_dir, train):
    rows = training.train_early_stopping(spark, learnable_dir).collect()
    [best_round] = [row for row in rows if row.is_kept]
    assert (
        len(rows) == min(10, best_round.round_no + 2)
        and "fingerprint" not in best_round
    )
    assert (
        best_round.n_train + best_round.n_validation == len(train)
        and best_round.validation_loss < 0.5
    )


def test_early_stopping_saves_best_round_and_is_idempotent(spark, train, tmp_path):
    # With random ratings the network can only overfit, so the validation loss soon rises.
    rng = np.random.default_rng(0)
    noisy = [{**row, "stars": str(rng.integers(1, 6))} for row in train]
    folds = stage_folds(make_reviews_df(spark, noisy), TextCleaner())
    rows = sorted(
        refresh.train_with_early_stopping(folds, TextCleaner(), str(tmp_path)).collect()
    )
    [best_round] = [row for row in rows if row.is_kept]
    assert best_round == min(rows, key=lambda row: row.validation_loss)
    assert [row.round_no for row in rows] == list(range(1, best_round.round_no + 3))
    assert [row.train_loss for row in rows] == sorted(
        (row.train_loss for row in rows), reverse=True
    )
    validation = [row for row in noisy if assign_fold(row) == 1]
    assert (best_round.n_train, best_round.n_validation) == (
        len(noisy) - len(validation),
        len(validation),
    )
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert brute_force.loss(saved_model, validation) == pytest.approx(
        best_round.validation_loss
    )
    assert (
        sorted(
            refresh.train_with_early_stopping(
                folds, TextCleaner(), str(tmp_path)
            ).collect()
        )
        == rows
    )
    relabeled_folds = stage_folds(make_reviews_df(spark, train), TextCleaner())
    for changed_inputs in (
        (relabeled_folds, TextCleaner()),
        (folds, TextCleaner().keeping("not")),
    ):
        with pytest.raises(StaleStateError):
            refresh.train_with_early_stopping(*changed_inputs, str(tmp_path))
    assert (
        load_model(spark, f"{tmp_path}/model").fingerprint()
        == saved_model.fingerprint()
    )


def test_resumed_gradient_descent_matches_brute_force(spark, train, tmp_path):
    initial_model = made_up.classifier((5, 2, 5))
    examples = train[:12] * 2
    examples_df = initial_model.cleaner.examples(make_reviews_df(spark, examples))
    refresh.resume_gradient_descent(
        examples_df, initial_model, str(tmp_path), n_steps=1
    )
    resumed_df = refresh.resume_gradient_descent(
        examples_df.repartition(3), initial_model, str(tmp_path), n_steps=3
    )
    steps = sorted(resumed_df.collect())
    assert [step.step_no for step in steps] == [0, 1, 2, 3]
    next_model = initial_model
    for step in steps:
        model = next_model
        gradient = brute_force.gradient(model, examples)
        distance = np.linalg.norm(model.network.weights - initial_model.network.weights)
        expected = (
            len(examples),
            brute_force.loss(model, examples),
            np.linalg.norm(gradient),
            distance,
        )
        assert step[1:] == pytest.approx(expected, abs=1e-6)
        next_model = model.with_weights(model.network.weights - 0.2 * gradient)
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert saved_model.network.weights == pytest.approx(model.network.weights, abs=1e-6)
    for changed_inputs in (
        (examples_df.limit(5), initial_model),
        (examples_df, next_model),
    ):
        with pytest.raises(StaleStateError):
            refresh.resume_gradient_descent(*changed_inputs, str(tmp_path), n_steps=4)


def test_continued_training_starts_from_production_model_and_reduces_loss(
    spark, learnable_dir, train
):
    steps = sorted(training.continue_training(spark, learnable_dir).collect())
    assert [step[:2] for step in steps] == [
        (step_no, len(train)) for step_no in range(6)
    ]
    assert steps[0].loss == pytest.approx(
        brute_force.loss(made_up.make_production_model(), train)
    )
    assert [step.distance for step in steps[:2]] == pytest.approx(
        [0, 0.2 * steps[0].gradient_norm]
    )
    assert steps[-1].loss < steps[0].loss


def test_gradient_descent_on_empty_input_returns_no_steps(spark, tmp_path):
    model = made_up.classifier()
    empty_df = model.cleaner.examples(make_reviews_df(spark, []))
    assert refresh.resume_gradient_descent(empty_df, model, str(tmp_path)).isEmpty()


def test_retraining_adds_rated_current_reviews_and_promotes_model(
    spark, learnable_dir, train, held_out
):
    production, retrained = sorted(
        training.retrain_and_promote(spark, learnable_dir).collect()
    )
    assert production.accuracy == pytest.approx(
        brute_force.accuracy(made_up.make_production_model(), held_out)
    )
    assert (production.n_train, production.is_current) == (None, False)
    assert (retrained.n_train, retrained.is_current) == (len(train) + 2, True)


def test_retrained_model_is_not_promoted_without_improvement(spark, tmp_path):
    production = made_up.classifier()
    review = made_up.make_review(1, "good", brute_force.predicted(production, ["good"]))
    examples_df = stage_examples(
        make_reviews_df(spark, [review] * 6), production.cleaner
    )
    rows = refresh.retrain_and_compare(
        examples_df, examples_df, production, str(tmp_path)
    ).collect()
    assert [(row.accuracy, row.is_current) for row in rows] == [(1, True), (1, False)]
    deployed_model = refresh.load_production_model(spark, str(tmp_path))
    assert np.array_equal(deployed_model.network.weights, production.network.weights)
