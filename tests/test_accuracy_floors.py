"""On the supplied reviews, trained classifiers must clearly beat always guessing the commonest class."""

import multiprocessing
import os
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from stargauge.execution import run_concurrently
from stargauge.plans import training
from stargauge.session import build_session
from tests import brute_force

pytestmark = pytest.mark.slow

# Each query runs on the smallest data set that has enough examples for its floor.
SCALE_FACTORS = {
    training.per_category_models: "sf0.1",
    training.retrain_and_promote: "sf0.1",
    training.feature_width_sweep: "sf0.01",
    training.architecture_comparison: "sf0.01",
    training.cross_validate: "sf0.01",
    training.tune_validate_refit: "sf0.01",
    training.train_early_stopping: "sf0.01",
    training.text_variant_ablation: "sf0.01",
    training.pooled_corpus_fit: "sf0.01",
    training.predict_product_category: "sf0.01",
}


def majority_class_share(values) -> float:
    counts = Counter(values)
    return max(counts.values()) / counts.total()


def held_out(data_root, scale: str) -> list[dict]:
    return brute_force.examples(
        pq.read_table(data_root / scale / "reviews_test.parquet").to_pylist()
    )


def train_all(data_root) -> dict[str, list]:
    os.environ.pop("JAVA_TOOL_OPTIONS", None)
    spark = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    spark.sparkContext.setLogLevel("OFF")

    def run(query):
        return (
            query.__name__,
            query(spark, str(data_root / SCALE_FACTORS[query])).collect(),
        )

    with spark:
        return dict(run_concurrently(spark, run, SCALE_FACTORS))


@pytest.fixture(scope="module")
def results(data_root) -> dict[str, list]:
    """These fits get a JVM of their own, as they need the optimising compiler that other tests turn off."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as process:
        return process.submit(train_all, data_root).result()


@pytest.fixture(scope="module")
def guessing(data_root) -> float:
    return majority_class_share(row["stars"] for row in held_out(data_root, "sf0.01"))


def test_linear_and_compact_networks(results, guessing):
    accuracies = {
        row.preset: row.test_accuracy for row in results["architecture_comparison"]
    }
    assert min(accuracies["linear"], accuracies["compact"]) >= guessing + 0.05


def test_cross_validation(results, data_root):
    train = brute_force.examples(
        pq.read_table(data_root / "sf0.01" / "reviews_train.parquet").to_pylist()
    )
    floor = majority_class_share(row["stars"] for row in train) + 0.05
    assert fmean(row.accuracy for row in results["cross_validate"]) >= floor


def test_wider_hashing_helps(results, guessing):
    accuracies = {
        row.feature_width: row.accuracy for row in results["feature_width_sweep"]
    }
    assert accuracies[1024] > accuracies[64] and accuracies[1024] >= guessing + 0.1


def test_every_way_of_cleaning(results, guessing):
    assert (
        min(row.accuracy for row in results["text_variant_ablation"]) >= guessing + 0.05
    )


def test_the_tuned_and_refitted_network(results, guessing):
    assert max(results["tune_validate_refit"]).accuracy >= guessing + 0.05


def test_early_stopping(results):
    assert (
        min(
            row.validation_loss
            for row in results["train_early_stopping"]
            if row.is_kept
        )
        < 1.4
    )


def test_the_pooled_fit(results):
    stars = [
        row.stars for row in results["pooled_corpus_fit"] for _ in range(row.n_examples)
    ]
    n_correct = sum(row.n_correct for row in results["pooled_corpus_fit"])
    assert n_correct / len(stars) >= majority_class_share(stars) + 0.1


def test_product_categories(results):
    known = [
        row
        for row in results["predict_product_category"]
        if row.product_category is not None
    ]
    floor = majority_class_share(row.product_category for row in known) + 0.2
    assert (
        fmean(row.predicted_category == row.product_category for row in known) >= floor
    )


def test_the_models_of_large_categories(results, data_root):
    examples = held_out(data_root, "sf0.1")
    large = [row for row in results["per_category_models"] if row.n_train >= 3000]
    assert large
    for row in large:
        own = (
            one["stars"]
            for one in examples
            if one["product_category"] == row.product_category
        )
        assert min(row.own_accuracy, row.global_accuracy) > majority_class_share(own)


def test_retraining_beats_the_production_model(results):
    assert [
        row.model_name for row in results["retrain_and_promote"] if row.is_current
    ] == ["retrained"]
