import json
import subprocess
import sys
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from stargauge.errors import ModelError
from stargauge.jobs.ingest import accepted, convert_results, ingest_lines, quarantined
from stargauge.jobs.score import PredictionTable, score_lines
from stargauge.operators import architectures
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.descent import (
    prepare_descent_inputs,
    compute_loss_and_gradient,
)
from stargauge.operators.explain import top_contributing_terms
from stargauge.operators.network import SparseRows
from stargauge.operators.spark_ml import to_spark_ml
from stargauge.plans import scoring
from stargauge.session import default_settings
from stargauge.settings import MAX_WEIGHTS
from stargauge.sources.models import validate_models, load_model, get_model, save_model
from stargauge.sources.versioned import VersionedFolder
from tests import brute_force, made_up
from tests.comparison import assert_same_rows
from tests.made_up import make_message

REVIEWS = [
    made_up.make_review(k, body, "12345"[k % 5])
    for k, body in enumerate(
        [*made_up.EDGE_CASE_TEXTS[:-1], *made_up.RATING_KEYWORDS.values(), "spam " * 9]
    )
]


@pytest.mark.parametrize("layers", [(1, 5), (32, 4, 3, 5), (20, 10, 5, 2, 5, 10, 2, 5)])
def test_scores_match_spark_ml_and_brute_force(spark, layers):
    model = made_up.classifier(layers)
    reviews_df = made_up.table(spark, "reviews_train", REVIEWS)
    actual = model.predict(reviews_df.drop("stars")).orderBy("review_id").collect()
    spark_ml_rows = (
        to_spark_ml(spark, model).transform(reviews_df).orderBy("review_id").collect()
    )
    assert len(actual) == len(spark_ml_rows) == len(brute_force.kept(REVIEWS))
    for row, spark_ml_row in zip(actual, spark_ml_rows):
        assert row.probability == pytest.approx(
            list(brute_force.probabilities(model, row.words))
        )
        assert row.raw_scores == pytest.approx(list(spark_ml_row.rawPrediction))
        assert (row.predicted_stars, row.confidence) == (
            spark_ml_row.predicted_stars,
            max(row.probability),
        )


def test_identical_tokens_get_identical_scores_across_batches(spark):
    texts = ["good solid box", "Box: solid, GOOD!"]
    reviews_df = made_up.table(
        spark,
        "reviews_train",
        [made_up.make_review(k, texts[k % 2]) for k in range(203)],
    )
    assert (
        made_up.classifier((32, 60, 30, 5))
        .predict(reviews_df)
        .select("probability")
        .distinct()
        .count()
        == 1
    )


def test_network_unpickles_without_importing_stargauge(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'stargauge' not in sys.modules"
    serialized = cloudpickle.dumps(made_up.classifier().network)
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )


def test_ties_resolve_to_first_class_and_unlabeled_class_maps_to_null(spark):
    reviews_df = made_up.table(spark, "reviews_train", [made_up.make_review(1, "good")])
    uniform_model = made_up.classifier((1, 5)).with_weights(np.zeros(10))
    assert (
        uniform_model.predict(reviews_df).first().predicted_stars
        == uniform_model.labels[0]
    )
    last_class_model = replace(
        uniform_model.with_weights([0] * 9 + [900.0]), labels=("1", "2")
    )
    row = last_class_model.predict(reviews_df).first()
    assert (row.prediction, row.predicted_stars, row.confidence) == (4, None, 1)


@pytest.mark.parametrize("layers", [(6, 5), (6, 4, 3, 5)])
def test_gradient_matches_finite_differences(spark, layers):
    model = made_up.classifier(layers)
    examples = brute_force.examples(REVIEWS)
    examples_df = model.cleaner.examples(
        made_up.table(spark, "reviews_train", REVIEWS)
    ).repartition(3)
    result = compute_loss_and_gradient(
        prepare_descent_inputs(examples_df, model), model
    )
    assert (result.n_examples, result.loss) == (
        len(examples),
        pytest.approx(brute_force.loss(model, examples)),
    )
    assert result.gradient == pytest.approx(
        brute_force.gradient(model, examples), abs=1e-7
    )


def test_explanations_match_leave_one_term_out_scores(spark):
    model = made_up.classifier((3, 4, 5))
    reviews_df = model.cleaner.tokenize(made_up.table(spark, "reviews_train", REVIEWS))
    actual = top_contributing_terms(reviews_df, model, k=100).collect()
    words_by_review = {
        row["review_id"]: row["words"] for row in brute_force.kept(REVIEWS)
    }
    assert len(actual) == sum(len(set(words)) for words in words_by_review.values())
    for row in actual:
        remaining_words = [
            word for word in words_by_review[row.review_id] if word != row.term
        ]
        expected = brute_force.probabilities(model, remaining_words)[
            model.labels.index(row.predicted_stars)
        ]
        assert row.probability_without == pytest.approx(expected)


def test_saved_model_round_trips_and_requires_explicit_overwrite(spark, tmp_path):
    model_path = str(tmp_path / "model")
    cleaner = TextCleaner(frozenset({"good"}), title_col="headline")
    first = replace(made_up.classifier(), cleaner=cleaner)
    second = made_up.classifier(seed=1)
    with pytest.raises(ModelError, match="missing"):
        load_model(spark, model_path)
    save_model(spark, first, model_path)
    with pytest.raises(ModelError, match="already"):
        save_model(spark, second, model_path)
    loaded = load_model(spark, model_path)
    assert (loaded.cleaner, loaded.labels, loaded.network.layers) == (
        cleaner,
        first.labels,
        (32, 4, 3, 5),
    )
    assert np.array_equal(loaded.idf, first.idf)
    assert np.array_equal(loaded.network.weights, first.network.weights)
    save_model(spark, second, model_path, overwrite=True)
    assert np.array_equal(load_model(spark, model_path).idf, second.idf)


def test_load_model_reads_unversioned_table_but_not_incomplete_save(spark, tmp_path):
    rows = [made_up.make_model_row("model")]
    made_up.write_rows(tmp_path / "plain" / "v1_models.parquet", "saved_models", rows)
    made_up.write_rows(
        tmp_path / "stopped" / "v000000_ab12" / "part.parquet", "saved_models", rows
    )
    assert load_model(spark, str(tmp_path / "plain")).cleaner == TextCleaner()
    with pytest.raises(ModelError, match="missing"):
        load_model(spark, str(tmp_path / "stopped"))


def test_invalid_model_is_reported_by_validation_and_rejected_on_load(spark):
    oversized_row = made_up.make_model_row("huge", layers=[32, *[2**31 - 1] * 5, 5])
    models_df = made_up.table(spark, "saved_models", [oversized_row])
    assert validate_models(models_df).first().verdict == "weight_count"
    with pytest.raises(ModelError, match="unsound: weight_count"):
        get_model(models_df, "huge")


def test_exported_scores_round_trip_and_are_overwritten_on_rerun(spark, tmp_path):
    model = made_up.classifier()
    records = [
        *REVIEWS,
        made_up.make_review(90, "good", None),
        made_up.make_review(91, "good", 4),
    ]
    lines_df = made_up.table(
        spark, "review_lines", made_up.lines([*map(json.dumps, records), "{cut"])
    )
    score_lines(lines_df, model, str(tmp_path))
    score_lines(lines_df, model, str(tmp_path))
    output_df = VersionedFolder(spark, str(tmp_path)).current()
    actual = accepted(output_df).orderBy("review_id").collect()
    for row, record in zip(actual, brute_force.kept(records), strict=True):
        expected = brute_force.probabilities(model, record["words"])
        assert (
            json.loads(row.probability) == pytest.approx(list(expected))
            and " " not in row.probability
        )
        assert row.prediction == expected.argmax()
        assert row.label == (
            record["stars"] and model.labels.index(str(record["stars"]))
        )
    assert quarantined(output_df).select("line", "probability").collect() == [
        ("{cut", None)
    ]


def test_batch_score_export_scores_cleaned_records_from_all_folders(
    spark, learnable, learnable_dir
):
    texts = [row["line"] for row in learnable["review_lines"]]
    cleaned = brute_force.kept(
        [json.loads(line) for line in texts if brute_force.line_kind(line) == "record"]
    )
    model = made_up.make_production_model()
    actual = (
        scoring.batch_score_export(spark, learnable_dir)
        .select("review_id", "predicted_stars")
        .collect()
    )
    expected = [
        (row["review_id"], brute_force.predicted(model, row["words"]))
        for row in cleaned
    ]
    assert sorted(actual) == sorted(expected)


def test_sampled_accuracy_is_exact_on_small_dataset(spark, learnable, learnable_dir):
    examples = brute_force.examples(learnable["reviews_test"])
    row = scoring.sampled_accuracy(spark, learnable_dir).first()
    assert row.n_examples == row.n_sampled == len(examples)
    assert row.accuracy == pytest.approx(
        brute_force.accuracy(made_up.make_production_model(), examples)
    )


def test_sampled_accuracy_is_within_tolerance_on_large_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    row = scoring.sampled_accuracy(spark, data_dir).first()
    overall = (
        scoring.accuracy_by_slice(spark, data_dir).filter("dimension = 'all'").first()
    )
    assert (row.n_examples, row.n_sampled) == (overall.n_examples, scoring.SAMPLE_SIZE)
    assert row.accuracy == pytest.approx(overall.accuracy, abs=0.04)


def test_prediction_table_resumes_incremental_scoring(spark, tmp_path):
    initial = [
        make_message(1, 1, "good", 5),
        make_message(2, 2, "good", 6),
        make_message(3, 3, "", 9),
        make_message(4, 4, "ok"),
    ]
    updates = [
        make_message(5, 1, "junk", 20),
        make_message(6, 2, None, 21),
        make_message(7, 3, "revived?", 1, 22),
        initial[0],
    ]
    first_model = made_up.classifier()
    second_model = made_up.classifier(seed=1)
    PredictionTable(spark, str(tmp_path)).catch_up(
        made_up.table(spark, "review_feed", initial), first_model, 1
    )
    table = PredictionTable(spark, str(tmp_path))
    assert sorted(row.review_id for row in table.read().collect()) == [1, 2, 4]
    for _ in range(2):
        table.catch_up(
            made_up.table(spark, "review_feed", initial + updates), second_model, 1
        )
    assert dict(
        table.read().select("message_id", "confidence").collect()
    ) == pytest.approx(
        {
            4: brute_force.probabilities(first_model, ["ok"]).max(),
            5: brute_force.probabilities(second_model, ["junk"]).max(),
        }
    )


def test_messages_with_arrival_time_at_or_before_last_batch_are_scored(spark, tmp_path):
    initial = [make_message(1, 1, "good", 1), make_message(2, 2, "good", 2)]
    backfill = [
        make_message(3, 3, "tied", 2),
        make_message(4, 4, "backfilled", None, -50),
        make_message(5, 1, "edit", 2),
    ]
    table = PredictionTable(spark, str(tmp_path))
    for messages in (initial, initial + backfill):
        table.catch_up(
            made_up.table(spark, "review_feed", messages), made_up.classifier(), 1
        )
    assert dict(table.read().select("review_id", "message_id").collect()) == {
        1: 5,
        2: 2,
        3: 3,
        4: 4,
    }


def test_invalid_model_cannot_overwrite_valid_model(spark, tmp_path):
    model = made_up.classifier()
    save_model(spark, model, str(tmp_path))
    with pytest.raises(ModelError, match="weight_count"):
        save_model(spark, model.with_weights([1.0]), str(tmp_path), overwrite=True)
    assert load_model(spark, str(tmp_path)).fingerprint() == model.fingerprint()


def test_all_models_are_evaluated_when_max_weights_is_exceeded(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = scoring.evaluate_saved_models(spark, data_dir).collect()
    with default_settings(spark, {MAX_WEIGHTS.key: "1000"}):
        assert_same_rows(
            scoring.evaluate_saved_models(spark, data_dir).collect(), expected
        )
    assert len(expected) > 2


def test_repeated_export_has_no_duplicates_when_read_by_spark_or_pyarrow(
    spark, tmp_path
):
    lines_df = made_up.table(
        spark,
        "review_lines",
        made_up.lines([json.dumps(made_up.make_review(1, "good"))] * 3),
    )
    results_df = made_up.table(spark, "past_results", [{"run_tag": "a"}] * 3)
    exports = {
        "scores": lambda output_path: score_lines(
            lines_df, made_up.classifier(), output_path
        ),
        "records": lambda output_path: ingest_lines(lines_df, output_path),
        "results": lambda output_path: convert_results(results_df, output_path),
    }
    for name, export in exports.items():
        first, second = (export(str(tmp_path / name)).path for _ in range(2))
        assert (
            first != second
            and spark.read.parquet(second).count()
            == pq.read_table(second).num_rows
            == 3
        )


def make_random_sparse_rows(
    n_rows: int, mean_row_length: int, width: int
) -> SparseRows:
    rng = np.random.default_rng(0)
    lengths = rng.integers(2 * mean_row_length + 1, size=n_rows)
    return SparseRows(
        lengths, rng.integers(width, size=lengths.sum()), rng.random(lengths.sum())
    )


def compute_network_outputs(network, rows: SparseRows) -> list:
    loss_and_gradient = network.loss_and_gradient(
        rows, np.arange(len(rows.lengths)) % 5
    )
    return [
        network.raw_scores(rows),
        network.raw_scores_without_each_cell(rows),
        *loss_and_gradient,
    ]


def test_chunking_batches_and_long_rows_preserves_outputs(monkeypatch):
    network = made_up.classifier().network
    rows = make_random_sparse_rows(200, 6, 32)
    unchunked_outputs = compute_network_outputs(network, rows)
    monkeypatch.setattr("stargauge.operators.network._WORKING_NUMBERS", 40)
    for actual, expected in zip(
        compute_network_outputs(network, rows), unchunked_outputs
    ):
        assert actual == pytest.approx(expected)


def test_peak_memory_is_bounded_for_full_batch_with_wide_layer():
    width, hidden_size = architectures.deep(1024).layers[:2]
    network = made_up.classifier((width, hidden_size, 5)).network
    rows = make_random_sparse_rows(10_000, 15, width)
    tracemalloc.start()
    compute_network_outputs(network, rows)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 80e6
