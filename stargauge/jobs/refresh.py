"""Jobs for checkpointed, resumable training and for promoting models to production."""

import logging
import uuid
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.errors import TrainingError
from stargauge.execution import cached, create_local_df
from stargauge.fingerprints import (
    fingerprint,
    validate_fingerprint,
    compute_fingerprint,
)
from stargauge.operators import architectures, descent
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.evaluation import mean_log_loss, rank_models
from stargauge.operators.features import CorpusProfile
from stargauge.operators.splits import VALIDATION_FOLD, hold_out, stage_term_counts
from stargauge.operators.training import TrainingSet
from stargauge.sources.models import load_model, save_model, save_models
from stargauge.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)

_ROUND_SCHEMA = """round_no int, n_train bigint, n_validation bigint, train_loss double,
    validation_loss double, weights array<double>, fingerprint string"""
_STEP_SCHEMA = """step_no int, n_examples bigint, loss double, gradient_norm double,
    distance double, weights array<double>, gradient array<double>, fingerprint string"""
_POINTER_SCHEMA = "model_name string, catalogue string"


def train_with_early_stopping(
    folds: DataFrame,
    cleaner: TextCleaner,
    output_path: str,
    max_rounds: int = 10,
    iters_per_round: int = 10,
    patience: int = 2,
) -> DataFrame:
    """Train the compact network until validation loss has not improved for ``patience`` rounds.

    Each round's weights and losses are checkpointed to ``<output_path>/rounds`` so the job can resume. The
    round with the lowest validation loss is saved as ``<output_path>/model``. Returns one row per round.
    Checkpoints written for different examples or settings are rejected.
    """
    spark = folds.sparkSession
    train, validation = hold_out(folds)
    if validation.isEmpty():
        raise TrainingError("the validation fold is empty")
    width = CorpusProfile.of(train).longest
    term_counts = stage_term_counts(folds, width)
    train, _ = hold_out(term_counts)
    training = TrainingSet.prepare(train, cleaner, width)
    architecture = replace(
        architectures.compact(training.width), max_iter=iters_per_round
    )
    folder = VersionedFolder(spark, f"{output_path}/rounds", _ROUND_SCHEMA)
    history = [
        row.asDict() for row in folder.history().orderBy("round_no").take(max_rounds)
    ]
    job_fingerprint = fingerprint(
        training.fingerprint(), compute_fingerprint(folds), iters_per_round
    )
    validate_fingerprint(
        (state["fingerprint"] for state in history), job_fingerprint, folder.location
    )

    def get_best_round() -> dict:
        return min(history, key=lambda state: state["validation_loss"])

    with training.reused():
        while not history or len(history) < min(
            max_rounds, get_best_round()["round_no"] + patience
        ):
            model = training.fit(
                architecture, start=history[-1]["weights"] if history else None
            )
            state = _evaluate_round(term_counts, model)
            # The solver's objective slightly overweights a short final block of rows, so the exact
            # mean loss can rise near the optimum. In that case, keep the previous round's weights.
            if history and state["train_loss"] > history[-1]["train_loss"]:
                log.warning(
                    "training loss rose to %s; keeping the earlier weights",
                    state["train_loss"],
                )
                state = history[-1]
            history.append(
                {**state, "round_no": len(history) + 1, "fingerprint": job_fingerprint}
            )
            folder.write(
                len(history), create_local_df(spark, history[-1:], _ROUND_SCHEMA)
            )
    best = get_best_round()
    save_model(
        spark,
        training.classifier(architecture, best["weights"]),
        f"{output_path}/model",
        overwrite=True,
    )
    is_best = F.col("round_no") == best["round_no"]
    return (
        folder.history().drop("weights", "fingerprint").withColumn("is_kept", is_best)
    )


def _evaluate_round(folds: DataFrame, model: TextClassifier) -> dict:
    train_metrics, validation_metrics = sorted(
        model.score(folds)
        .groupBy(F.col("fold") == VALIDATION_FOLD)
        .agg(F.count("*").alias("n_examples"), mean_log_loss(model).alias("loss"))
        .collect()
    )
    return {
        "n_train": train_metrics.n_examples,
        "n_validation": validation_metrics.n_examples,
        "train_loss": train_metrics.loss,
        "validation_loss": validation_metrics.loss,
        "weights": model.network.weights,
    }


def resume_gradient_descent(
    examples: DataFrame,
    base_model: TextClassifier,
    output_path: str,
    n_steps: int = 5,
    step_size: float = descent.STEP_SIZE,
) -> DataFrame:
    """Run full-batch gradient descent from ``base_model``, keeping its labels, IDF and layers fixed.

    Each step is checkpointed to ``<output_path>/steps`` so the job can resume, and the last one is saved
    as ``<output_path>/model``. Returns one row per step from 0, or no rows if there are no examples.
    Checkpoints written for a different model, step size or examples are rejected.
    """
    spark = examples.sparkSession
    folder = VersionedFolder(spark, f"{output_path}/steps", _STEP_SCHEMA)
    state = folder.current().first()
    with cached(descent.prepare_descent_inputs(examples, base_model)) as inputs:
        job_fingerprint = fingerprint(
            base_model.fingerprint(), compute_fingerprint(inputs), step_size
        )
        validate_fingerprint(
            [state.fingerprint] if state else [], job_fingerprint, folder.location
        )
        for step_no in range(state["step_no"] + 1 if state else 0, n_steps + 1):
            model = base_model
            if state:
                previous_model = base_model.with_weights(state["weights"])
                model = descent.apply_gradient_step(
                    previous_model, np.asarray(state["gradient"]), step_size
                )
            loss_and_grad = descent.compute_loss_and_gradient(inputs, model)
            if loss_and_grad is None:
                break
            state = {
                "step_no": step_no,
                "n_examples": loss_and_grad.n_examples,
                "loss": loss_and_grad.loss,
                "gradient_norm": np.linalg.norm(loss_and_grad.gradient),
                "distance": np.linalg.norm(
                    model.network.weights - base_model.network.weights
                ),
                "weights": model.network.weights,
                "gradient": loss_and_grad.gradient,
                "fingerprint": job_fingerprint,
            }
            folder.write(step_no, create_local_df(spark, [state], _STEP_SCHEMA))
    if state:
        save_model(
            spark,
            base_model.with_weights(state["weights"]),
            f"{output_path}/model",
            overwrite=True,
        )
    return folder.history().drop("weights", "gradient", "fingerprint")


def retrain_and_compare(
    train: DataFrame, test: DataFrame, production_model: TextClassifier, registry: str
) -> DataFrame:
    """Retrain at the production model's feature width, and promote the new model if it is more accurate.

    Both models are saved to a new catalogue under ``registry`` before the ``<registry>/current`` pointer
    is updated, so an interrupted job leaves the production model unchanged.
    """
    spark = train.sparkSession
    training = TrainingSet.prepare(
        train, production_model.cleaner, production_model.width
    )
    models = {"production": production_model, "retrained": training.fit_compact()}
    metrics = {row.model_name: row for row in rank_models(test, models).collect()}
    improved = (
        bool(metrics)
        and metrics["retrained"].n_correct > metrics["production"].n_correct
    )
    best_name = "retrained" if improved else "production"

    catalogue = f"catalogues/{uuid.uuid4().hex}"
    save_models(spark, models, f"{registry}/{catalogue}")
    pointer = create_local_df(
        spark, [{"model_name": best_name, "catalogue": catalogue}], _POINTER_SCHEMA
    )
    VersionedFolder(spark, f"{registry}/current").publish(pointer)
    log.info("model %r is in service", best_name)

    rows = [
        {
            "model_name": name,
            "n_train": training.n_examples if name == "retrained" else None,
            "n_test": metrics[name].n_examples if metrics else 0,
            "accuracy": metrics[name].accuracy if metrics else None,
            "is_current": name == best_name,
        }
        for name in models
    ]
    schema = "model_name string, n_train bigint, n_test bigint, accuracy double, is_current boolean"
    return create_local_df(spark, rows, schema)


def load_production_model(spark: SparkSession, registry: str) -> TextClassifier:
    """Load the model selected by the last completed :func:`retrain_and_compare` run."""
    pointer = VersionedFolder(spark, f"{registry}/current").current().first()
    return load_model(spark, f"{registry}/{pointer.catalogue}", pointer.model_name)
