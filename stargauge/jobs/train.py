"""Training jobs that start from raw JSON Lines: a line table with ``train`` and ``test`` folders."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.ratings import is_correct
from stargauge.jobs.prepare import (
    EncodedSplits,
    clean_pool,
    encode_splits,
    compute_accuracy,
)
from stargauge.jobs.score import result_columns
from stargauge.operators import architectures
from stargauge.operators.architectures import Architecture
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.evaluation import score_first_rows
from stargauge.operators.features import AUTO_WIDTH
from stargauge.operators.labels import label_column
from stargauge.operators.training import TrainingSet
from stargauge.sources.models import save_model
from stargauge.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """The outputs of a training run. ``accuracy`` is ``None`` if there are no test examples."""

    splits: EncodedSplits
    model: TextClassifier
    predictions: DataFrame
    predictions_path: str
    accuracy: float | None


@dataclass(frozen=True)
class PooledReport:
    """A model fitted on both splits and its in-sample metrics, which do not measure held-out performance."""

    model: TextClassifier
    fit: DataFrame
    smoke_check_correct: bool


def train_and_export(
    lines: DataFrame,
    cleaner: TextCleaner,
    output_path: str,
    preset: Callable[[int], Architecture] = architectures.deep,
    width: int = AUTO_WIDTH,
    refit_on_test: bool = True,
) -> TrainingReport:
    """Fit a model on the training split and evaluate it on the test split.

    Publishes ``cleaned`` (examples and quarantine), ``model`` and ``predictions`` under ``output_path``.
    """
    spark = lines.sparkSession
    pool = clean_pool(lines, cleaner, f"{output_path}/cleaned")
    splits = encode_splits(pool, width, refit_on_test)
    training = splits.training_set()
    model = training.fit(preset(training.width))
    save_model(spark, model, f"{output_path}/model", overwrite=True)
    results = (
        splits.for_test(model).score(splits.test_examples()).select(result_columns())
    )
    folder = VersionedFolder(spark, f"{output_path}/predictions")
    predictions = folder.publish(results)
    accuracy = compute_accuracy(predictions)
    log.info("test accuracy %s", accuracy)
    return TrainingReport(splits, model, predictions, folder.current_path(), accuracy)


def fit_on_pool(
    lines: DataFrame,
    cleaner: TextCleaner,
    output_path: str,
    read_cache: bool = False,
    width: int = AUTO_WIDTH,
) -> PooledReport:
    """Fit the label order, IDF and compact network on both splits combined.

    Publishes ``cleaned`` and ``model`` under ``output_path``. With ``read_cache``, an existing
    ``cleaned`` table is reused if available.
    """
    examples = clean_pool(lines, cleaner, f"{output_path}/cleaned", read_cache).examples
    training = TrainingSet.prepare(examples, cleaner, width)
    model = training.fit_compact()
    save_model(lines.sparkSession, model, f"{output_path}/model", overwrite=True)
    sample_row = score_first_rows(examples, model, "line_id").first()
    log.info(
        "smoke check: rating %s predicted as %s",
        sample_row.stars,
        sample_row.predicted_stars,
    )
    fit_metrics = (
        model.score(examples)
        .groupBy("model_set", "stars")
        .agg(
            label_column(model.labels),
            F.lit(model.width).alias("feature_width"),
            F.count("*").alias("n_examples"),
            F.count_if(is_correct()).alias("n_correct"),
        )
    )
    return PooledReport(
        model, fit_metrics, sample_row.stars == sample_row.predicted_stars
    )
