"""Queries that train, tune and compare classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.jobs import experiments, group_models, refresh, train, tune
from stargauge.operators import feed
from stargauge.operators.architectures import PRESETS
from stargauge.operators.splits import stage_examples, stage_folds
from stargauge.operators.training import TrainingSet
from stargauge.plans.dataset import Dataset
from stargauge.sources.models import load_model, save_model
from stargauge.sources.storage import new_work_folder

REQUESTED_SIZES = ((0, 40), (40, 0), (20, 40), (100, 50))
SWEEP_WIDTHS = (64, 256, 1024, 4096)
CATEGORY_WIDTH = 1024
TRIALS_BEFORE_STOP = 4


def train_evaluate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the deep network on the raw training files and export its test predictions.

    Returns one row per test example. Each split has its own label order and IDF: ``label`` follows the
    test split's order, while ``prediction`` and ``probability`` follow the training split's.
    """
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "training")
    report = train.train_and_export(data.lines(), data.cleaner, output_dir)
    return report.predictions.drop("confidence")


def pooled_corpus_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the compact network on the union of both raw splits and return in-sample counts per rating.

    The model is evaluated on its training data, so the counts do not measure generalization.
    """
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "pooled")
    return train.fit_on_pool(data.lines(), data.cleaner, output_dir).fit


def train_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the compact classifier, save it, and score the test reviews with the reloaded model.

    Returns one row per cleaned test review, rated or not. ``probability`` is in the training label order.
    """
    data = Dataset(spark, data_dir)
    model_dir = new_work_folder(spark, "model")
    model = TrainingSet.prepare(
        data.staged_examples("train"), data.cleaner
    ).fit_compact()
    save_model(spark, model, model_dir)
    predictions_df = load_model(spark, model_dir).predict(data.reviews("test"))
    return predictions_df.select("review_id", "stars", "predicted_stars", "probability")


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the two hidden layer sizes over ten trials, starting from the raw files.

    Returns one row per trial. ``loss`` is the negated test accuracy after two iterations, and ``is_best``
    flags the trial with the lowest loss.
    """
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "tuning")
    search = tune.tune_from_lines(data.lines(), data.cleaner, output_dir)
    run_columns = ["run_name", "feature_width", "n_train", "n_test"]
    result_columns = ["layer_left", "layer_right", "loss", "status", "is_best"]
    return search.trials().select("trial_no", *run_columns, *result_columns)


def tune_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a search after four trials, then resume it using only its persisted trial history.

    Returns one row per trial. ``attempt`` indicates whether the trial ran before or after the restart.
    """
    data = Dataset(spark, data_dir)
    history_dir = new_work_folder(spark, "history")
    training_set = TrainingSet.prepare(data.staged_examples("train"), data.cleaner)
    test_df = data.staged_examples("test")
    with training_set.reused():
        initial_search = tune.LayerSearch.validating_on(
            training_set, test_df, history_dir
        )
        initial_search.run_random(TRIALS_BEFORE_STOP)
        resumed_search = tune.LayerSearch.validating_on(
            training_set, test_df, history_dir, run_id=initial_search.run_id
        )
        resumed_search.run_random()
    result_columns = ["layer_left", "layer_right", "loss", "is_best"]
    return resumed_search.trials().select(
        "trial_no", "attempt", "feature_width", "n_test", *result_columns
    )


def trial_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the search objective on fixed layer size pairs, including its fallback for size 0.

    Returns one row per requested pair, with the ``layers`` that were actually fitted.
    """
    data = Dataset(spark, data_dir)
    return experiments.compare_layer_sizes(
        *_staged_splits(data), data.cleaner, REQUESTED_SIZES
    )


def tune_validate_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune layer sizes on a validation fold, refit the best model on all folds and test it once.

    Returns ten ``search`` rows and one ``final`` row. The final accuracy is unbiased because the test
    split is not used for model selection.
    """
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "tuning")
    return tune.tune_and_refit(
        _staged_folds(data), data.examples("test"), data.cleaner, output_dir
    )


def adaptive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight random trials and two batches of four adaptive trials, then test the best model.

    Returns one row per fit, as in :func:`tune_validate_refit`. ``steered`` flags the adaptive trials,
    which are chosen from earlier results and never repeat earlier layer sizes.
    """
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "tuning")
    n_trials, n_random = 16, 8
    strategy = partial(
        tune.LayerSearch.run_adaptive, n_trials=n_trials, n_random=n_random, wave_size=4
    )
    results_df = tune.tune_and_refit(
        _staged_folds(data), data.examples("test"), data.cleaner, output_dir, strategy
    )
    return results_df.withColumn(
        "steered", F.col("fit_no").between(n_random, n_trials - 1)
    )


def train_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping on validation loss and keep the model from the best round.

    Returns one row per round of ten iterations, with the training and validation log loss.
    """
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "training")
    return refresh.train_with_early_stopping(
        _staged_folds(data), data.cleaner, output_dir
    )


def continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the production model and run five checkpointed gradient steps on the training split.

    Returns one row per step, starting at 0. ``distance`` is the distance from the original weights.
    """
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "training")
    return refresh.resume_gradient_descent(
        data.examples("train"), data.model(), output_dir
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the compact classifier's accuracy and its variability with five-fold cross-validation.

    Returns one row per held-out fold. Identical cleaned texts share a fold, so duplicates cannot leak
    across folds and inflate the accuracy.
    """
    data = Dataset(spark, data_dir)
    return experiments.cross_validation(_staged_folds(data), data.cleaner)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on one to all five folds, to see whether more reviews would still raise test accuracy.

    One row per number of folds. A wide gap between training and test accuracy also calls for more data.
    """
    data = Dataset(spark, data_dir)
    return experiments.compare_training_sizes(
        _staged_folds(data), data.staged_examples("test"), data.cleaner
    )


def text_variant_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether keeping "not" or including the title improves the classifier.

    Returns one row per cleaning variant. Each variant retains different reviews, so row counts and
    feature widths also differ.
    """
    data = Dataset(spark, data_dir)
    variants = {
        "body": data.cleaner,
        "body_with_not": data.cleaner.keeping("not"),
        "title_and_body": data.cleaner.with_title(),
    }
    return experiments.compare_cleaners(
        data.reviews("train"), data.reviews("test"), variants
    )


def feature_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train at several feature widths to measure the effect of hash collisions on accuracy.

    Returns one row per width. ``n_active`` counts buckets that meet the minimum document frequency for IDF.
    """
    data = Dataset(spark, data_dir)
    return experiments.compare_hash_widths(
        *_staged_splits(data), data.cleaner, SWEEP_WIDTHS
    )


def architecture_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deep, compact and search networks with a linear baseline.

    Returns one row per preset, with its training and test accuracy. All presets use the same features.
    """
    data = Dataset(spark, data_dir)
    return experiments.compare_architectures(
        *_staged_splits(data), data.cleaner, PRESETS
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a product category classifier on review text and score every cleaned test review.

    Reviews without a category are scored too, so the predictions can be used to impute missing values.
    """
    data = Dataset(spark, data_dir)
    model = experiments.fit_on_label_column(
        data.reviews("train"), data.cleaner, "product_category", CATEGORY_WIDTH
    )
    return model.predict(data.reviews("test")).select(
        "review_id",
        "product_category",
        F.lit(len(model.labels)).alias("n_classes"),
        F.col("predicted_stars").alias("predicted_category"),
        "confidence",
    )


def per_category_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rating classifier per product category and compare each with a global model.

    Returns one row per category in the test split. A category needs at least 200 training examples to
    get its own model.
    """
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "models")
    splits = _staged_splits(data, "product_category")
    return group_models.compare_group_models(*splits, data.cleaner, output_dir)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the feed's rated reviews and promote the new model only if it does better on test data.

    Each feed review uses its latest version by ``written_at``, falling back to a late rating if it has no
    valid rating. Returns one row for each of the two models; ``is_current`` flags the one being served.
    """
    data = Dataset(spark, data_dir)
    registry_dir = new_work_folder(spark, "registry")
    production_model = data.model()
    columns = ["review_id", "stars", *data.cleaner.input_columns]
    messages = data.table("review_feed").select("message_id", "written_at", *columns)
    feed_reviews = feed.with_resolved_rating(
        feed.current_versions(messages), data.table("late_ratings")
    )
    reviews = (
        data.reviews("train").select(columns).unionByName(feed_reviews.select(columns))
    )
    examples = stage_examples(reviews, data.cleaner, width=production_model.width)
    return refresh.retrain_and_compare(
        examples, data.examples("test"), production_model, registry_dir
    )


def _staged_splits(data: Dataset, *extra_columns: str) -> list[DataFrame]:
    return [data.staged_examples(split, *extra_columns) for split in ("train", "test")]


def _staged_folds(data: Dataset) -> DataFrame:
    return stage_folds(data.reviews("train"), data.cleaner)
