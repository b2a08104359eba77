"""Queries that validate saved models, score with them and evaluate their predictions."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.jobs.score import PredictionTable, score_lines
from stargauge.operators import evaluation
from stargauge.operators.explain import top_contributing_terms
from stargauge.operators.feed import score_messages
from stargauge.operators.spark_ml import to_spark_ml
from stargauge.plans.dataset import Dataset
from stargauge.sources.models import validate_models, iter_valid_model_groups
from stargauge.sources.storage import new_work_folder

SAMPLE_SIZE = 2000


def saved_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved model and report its first failed check, if any.

    The error codes are ``bad_layers``, ``width_mismatch``, ``bad_labels``, ``weight_count`` and
    ``not_finite``.
    """
    validated = validate_models(Dataset(spark, data_dir).table("saved_models"))
    return validated.select(
        "model_name", "verdict", "feature_width", "n_weights", "expected_weights"
    )


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cleaned test reviews with the production model: one row per review and class.

    ``raw_score`` is the logit (the output before softmax), and ``is_predicted`` flags the most
    probable class.
    """
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    class_no = F.col("class_no")
    class_scores = model.predict(dataset.reviews("test")).select(
        "*", F.posexplode(F.lit(list(model.labels))).alias("class_no", "class_stars")
    )
    return class_scores.select(
        "review_id",
        class_no,
        "class_stars",
        F.get("raw_scores", class_no).alias("raw_score"),
        F.get("probability", class_no).alias("probability"),
        (class_no == F.col("prediction")).alias("is_predicted"),
    )


def score_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the production model by scoring the cleaned test review with the lowest ID."""
    dataset = Dataset(spark, data_dir)
    tokenized = dataset.cleaner.tokenize(dataset.reviews("test"))
    scored = evaluation.score_first_rows(tokenized, dataset.model(), "review_id")
    return scored.select("review_id", "stars", "predicted_stars", "confidence")


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the production model in Spark ML format, reload it and score the test reviews.

    Use this format with tools that serve Spark ML models. ``probability`` is in label order.
    """
    dataset = Dataset(spark, data_dir)
    model_path = new_work_folder(spark, "model")
    to_spark_ml(spark, dataset.model()).save(model_path)
    scored = PipelineModel.load(model_path).transform(dataset.reviews("test"))
    probability = vector_to_array(F.col("probability")).alias("probability")
    return scored.select("review_id", "predicted_stars", probability)


def batch_score_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all raw files with the production model, write the result file and read it back.

    One row per record that passes cleaning. ``label`` and ``prediction`` are indexes into the model's
    label order, and ``probability`` is a string listing the probabilities in the same order.
    """
    dataset = Dataset(spark, data_dir)
    output_path = new_work_folder(spark, "scored")
    return score_lines(dataset.lines(), dataset.model(), output_path).accepted.drop(
        "stars"
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every valid saved model on the test split and flag the best one.

    One row per model, each using its own width, IDF and label order. ``mean_abs_error`` is in stars.
    """
    dataset = Dataset(spark, data_dir)
    model_groups = iter_valid_model_groups(
        dataset.table("saved_models"), dataset.cleaner
    )
    return evaluation.rank_model_groups(dataset.examples("test"), model_groups)


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate model's wins and losses against the production model in each category.

    A ``mcnemar`` statistic above 3.84 means that the difference is significant at the 5% level.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.compare_models(
        dataset.examples("test"), dataset.model(), dataset.model("candidate")
    )


def accuracy_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the production model's test accuracy down by category, rating, length and negation.

    One row per ``dimension`` and ``slice``. The slices of each dimension add up to the row ``all``.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.accuracy_per_slice(dataset.examples("test"), dataset.model())


def refit_accuracy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how refitting IDF or labels on the test split distorts the production model's accuracy.

    One row for each of the four combinations. ``gap`` is the difference from the baseline accuracy
    without refitting.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.accuracy_after_refits(
        dataset.staged_examples("test"), dataset.model()
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ten most confident predictions that are off by at least two stars.

    The raw text is included to help distinguish mislabeled reviews from model errors.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.top_confident_errors(
        dataset.examples("test"), dataset.model(), k=10
    ).select(
        "product_category",
        "rank_no",
        "review_id",
        "stars",
        "predicted_stars",
        "confidence",
        "review_body",
    )


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the production model's test accuracy from a repeatable random sample.

    One row. 2,000 examples are scored, which puts the standard error near one percentage point.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.estimate_accuracy(
        dataset.examples("test"), dataset.model(), SAMPLE_SIZE
    )


def product_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's actual rating with the rating predicted from its review text.

    ``mean_expected_stars`` weights each rating by its probability, and ``mean_stars`` covers rated
    reviews only.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.product_ratings(dataset.reviews("train"), dataset.model())


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to each cleaned test review's prediction.

    ``probability_without`` is the probability of the predicted rating when the term is removed.
    """
    dataset = Dataset(spark, data_dir)
    return top_contributing_terms(
        dataset.cleaner.tokenize(dataset.reviews("test")), dataset.model()
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in the feed's predicted ratings relative to the test split's.

    ``psi`` is the population stability index. It needs no ground truth, so it can detect drift before
    the actual ratings arrive.
    """
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    scored_messages = score_messages(dataset.feed(), model, "written_at")
    return evaluation.weekly_drift(
        scored_messages, model.predict(dataset.reviews("test"))
    )


def prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in batches into a new table of current predictions and return that table.

    One row per review whose most recently written version passes cleaning. If cleaning filters out an
    update, the review's row is deleted.
    """
    dataset = Dataset(spark, data_dir)
    table = PredictionTable(spark, new_work_folder(spark, "predictions"))
    table.catch_up(dataset.feed(), dataset.model())
    return table.read()
