"""Experiments that train several classifiers concurrently and compare them.

``train_df`` and ``test_df`` are staged examples unless noted otherwise. Everything is fitted on training
examples only, and each fit runs as a distributed job over all of them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.errors import TrainingError
from stargauge.execution import run_concurrently, create_local_df
from stargauge.functions.randomness import N_FOLDS
from stargauge.operators import architectures
from stargauge.operators.architectures import Architecture
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.evaluation import compute_accuracy, accuracy_agg
from stargauge.operators.features import CorpusProfile
from stargauge.operators.search_space import Sizes
from stargauge.operators.splits import hold_out, stage_examples, stage_term_counts
from stargauge.operators.training import TrainingSet

_SUMMARY_SCHEMA = "layers array<int>, n_weights bigint, n_train bigint, n_test bigint"


def cross_validation(folds_df: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Return the accuracy on each fold of a compact classifier fitted on the other folds."""

    def evaluate_fold(fold: int) -> dict:
        train_df, held_out_df = hold_out(folds_df, fold)
        training_set = TrainingSet.prepare(train_df, cleaner)
        n_held_out = held_out_df.count()
        can_evaluate = training_set.n_examples and n_held_out
        return {
            "fold": fold,
            "n_train": training_set.n_examples,
            "n_held_out": n_held_out,
            "feature_width": training_set.width,
            "accuracy": (
                compute_accuracy(training_set.fit_compact(), held_out_df)
                if can_evaluate
                else None
            ),
        }

    schema = "fold int, n_train bigint, n_held_out bigint, feature_width int, accuracy double"
    spark = folds_df.sparkSession
    return create_local_df(
        spark, run_concurrently(spark, evaluate_fold, range(N_FOLDS)), schema
    )


def compare_training_sizes(
    folds_df: DataFrame, test_df: DataFrame, cleaner: TextCleaner
) -> DataFrame:
    """Compute a learning curve: the accuracy of a compact classifier fitted on 1 to ``N_FOLDS`` folds.

    All fits use the feature width of the full training split, so that only the amount of data varies.
    """
    spark = folds_df.sparkSession
    n_test = test_df.count()
    width = CorpusProfile.of(folds_df).longest
    folds_df, test_df = stage_term_counts(folds_df, width), stage_term_counts(
        test_df, width
    )

    def evaluate_training_size(n_folds: int) -> dict:
        train_df = folds_df.filter(F.col("fold") < n_folds)
        training_set = TrainingSet.prepare(train_df, cleaner, width)
        row = {"n_folds": n_folds, "n_train": training_set.n_examples, "n_test": n_test}
        if training_set.n_examples:
            model = training_set.fit_compact()
            row.update(
                train_accuracy=compute_accuracy(model, train_df),
                test_accuracy=compute_accuracy(model, test_df),
            )
        return row

    schema = "n_folds int, n_train bigint, n_test bigint, train_accuracy double, test_accuracy double"
    return create_local_df(
        spark,
        run_concurrently(spark, evaluate_training_size, range(1, N_FOLDS + 1)),
        schema,
    )


def compare_cleaners(
    train_reviews_df: DataFrame,
    test_reviews_df: DataFrame,
    variants: Mapping[str, TextCleaner],
) -> DataFrame:
    """The test accuracy of a compact classifier for each way of cleaning the raw reviews."""

    def evaluate_cleaner(variant: str) -> dict:
        cleaner = variants[variant]
        training_set = TrainingSet.prepare(
            stage_examples(train_reviews_df, cleaner), cleaner
        )
        scored_df = training_set.fit_compact().score(cleaner.examples(test_reviews_df))
        n_test, accuracy = scored_df.agg(F.count("*"), accuracy_agg()).first()
        return {
            "variant": variant,
            "n_train": training_set.n_examples,
            "n_test": n_test,
            "feature_width": training_set.width,
            "accuracy": accuracy,
        }

    schema = "variant string, n_train bigint, n_test bigint, feature_width int, accuracy double"
    spark = train_reviews_df.sparkSession
    return create_local_df(
        spark, run_concurrently(spark, evaluate_cleaner, variants), schema
    )


def compare_hash_widths(
    train_df: DataFrame, test_df: DataFrame, cleaner: TextCleaner, widths: Sequence[int]
) -> DataFrame:
    """The test accuracy of a compact classifier at each hash width. The narrowest wins a tie."""
    spark = train_df.sparkSession
    n_test = test_df.count()

    def evaluate_width(width: int) -> dict:
        training_set = TrainingSet.prepare(train_df, cleaner, width)
        model = training_set.fit_compact()
        return {
            "feature_width": width,
            "n_train": training_set.n_examples,
            "n_test": n_test,
            "n_active": training_set.space.n_active,
            "n_weights": len(model.network.weights),
            "accuracy": compute_accuracy(model, test_df),
        }

    rows = run_concurrently(spark, evaluate_width, sorted(widths))
    best_row = max(rows, key=lambda row: row["accuracy"] or 0)
    schema = """feature_width int, n_train bigint, n_test bigint, n_active int, n_weights bigint,
        accuracy double, is_best boolean"""
    return create_local_df(
        spark, [{**row, "is_best": row is best_row} for row in rows], schema
    )


def compare_architectures(
    train_df: DataFrame,
    test_df: DataFrame,
    cleaner: TextCleaner,
    presets: Mapping[str, Callable[[int], Architecture]],
) -> DataFrame:
    """The training and test accuracy of each preset on the same features."""
    spark = train_df.sparkSession
    n_test = test_df.count()
    width = CorpusProfile.of(train_df).longest
    train_df = stage_term_counts(train_df, width)
    training_set = TrainingSet.prepare(train_df, cleaner, width)
    architectures_by_name = {
        name: preset(training_set.width) for name, preset in presets.items()
    }
    for architecture in architectures_by_name.values():
        architecture.check(spark)
    test_df = stage_term_counts(test_df, width)

    def evaluate_preset(name: str) -> dict:
        model = training_set.fit(architectures_by_name[name])
        return {
            "preset": name,
            **_summarize_fit(training_set, model, n_test),
            "train_accuracy": compute_accuracy(model, train_df),
            "test_accuracy": compute_accuracy(model, test_df),
        }

    with training_set.reused():
        rows = run_concurrently(spark, evaluate_preset, architectures_by_name)
    schema = (
        f"preset string, {_SUMMARY_SCHEMA}, train_accuracy double, test_accuracy double"
    )
    return create_local_df(spark, rows, schema)


def compare_layer_sizes(
    train_df: DataFrame,
    test_df: DataFrame,
    cleaner: TextCleaner,
    layer_sizes: Sequence[Sizes],
) -> DataFrame:
    """Return the search trial loss for each pair of layer sizes. Identical architectures are fitted once."""
    spark = train_df.sparkSession
    n_test = test_df.count()
    if not n_test:
        raise TrainingError("there are no examples to evaluate trials on")
    training_set = TrainingSet.prepare(train_df, cleaner)
    architectures_by_sizes = {
        sizes: architectures.two_hidden(training_set.width, *sizes)
        for sizes in layer_sizes
    }
    unique_architectures = list(dict.fromkeys(architectures_by_sizes.values()))

    def run_trial(architecture: Architecture) -> dict:
        model = training_set.fit(architecture)
        return {
            **_summarize_fit(training_set, model, n_test),
            "loss": -compute_accuracy(model, test_df),
        }

    with training_set.reused():
        results = dict(
            zip(
                unique_architectures,
                run_concurrently(spark, run_trial, unique_architectures),
            )
        )
    rows = [
        {
            "requested_left": left,
            "requested_right": right,
            **results[architecture],
            "status": "ok",
        }
        for (left, right), architecture in architectures_by_sizes.items()
    ]
    schema = f"requested_left int, requested_right int, {_SUMMARY_SCHEMA}, loss double, status string"
    return create_local_df(spark, rows, schema)


def fit_on_label_column(
    df: DataFrame, cleaner: TextCleaner, label_col: str, width: int
) -> TextClassifier:
    """Train a compact classifier on raw rows to predict any string column, skipping rows with a null label."""
    labelled_df = cleaner.tokenize(df.filter(F.col(label_col).isNotNull()))
    training_set = TrainingSet.prepare(
        stage_term_counts(labelled_df.select(label_col, "words"), width),
        cleaner,
        width,
        label_col,
    )
    n_classes = len(training_set.space.labels)
    if n_classes < 2:
        raise TrainingError(
            f"{label_col} has {n_classes} distinct values; at least 2 are needed"
        )
    return training_set.fit(architectures.compact(training_set.width, n_classes))


def _summarize_fit(
    training_set: TrainingSet, model: TextClassifier, n_test: int
) -> dict:
    return {
        "layers": model.network.layers,
        "n_weights": len(model.network.weights),
        "n_train": training_set.n_examples,
        "n_test": n_test,
    }
