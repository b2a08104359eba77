"""Evaluation of rating classifiers. Examples must have ``words`` and a string ``stars`` column."""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.execution import create_local_df, evaluate_once
from stargauge.functions import text
from stargauge.functions.dates import utc_week_start
from stargauge.functions.probability import log_loss
from stargauge.functions.ratings import (
    N_CLASSES,
    RATINGS,
    is_correct,
    star_error,
    parse_rating,
)
from stargauge.operators.classifier import TextClassifier, with_scores
from stargauge.operators.features import FeatureSpace
from stargauge.operators.grouping import top_per_group
from stargauge.operators.labels import class_index
from stargauge.operators.splits import draw_sample
from stargauge.sources.storage import materialize

_RANKING_SCHEMA = """model_name string, n_examples bigint, n_correct bigint, accuracy double,
    mean_abs_error double, log_loss double, is_best boolean"""


def accuracy_agg() -> Column:
    """Return an aggregate expression for the accuracy of scored examples; null if there are none."""
    return F.avg(is_correct().cast("double"))


def mean_log_loss(model: TextClassifier) -> Column:
    """Return an aggregate expression for the mean log loss of examples scored by ``model``."""
    return F.avg(log_loss("probability", class_index(model.labels)))


def compute_accuracy(model: TextClassifier, examples_df: DataFrame) -> float | None:
    """Return the fraction of examples predicted correctly, or ``None`` if there are no examples."""
    return model.score(examples_df).agg(accuracy_agg()).first()[0]


def score_first_rows(
    tokenized_df: DataFrame, model: TextClassifier, key_col: str, n: int = 1
) -> DataFrame:
    """Score only the ``n`` rows with the lowest key, as a smoke test of a model."""
    return model.score(tokenized_df.orderBy(key_col).limit(n))


def _accuracy_metrics() -> list[Column]:
    return [
        F.count("*").alias("n_examples"),
        F.count_if(is_correct()).alias("n_correct"),
        accuracy_agg().alias("accuracy"),
        F.avg(star_error()).alias("mean_abs_error"),
    ]


def rank_models(
    examples_df: DataFrame, models: Mapping[str, TextClassifier]
) -> DataFrame:
    """Compute one row of metrics per model in a single pass. Ties for best are broken by model name."""
    if not models:
        return create_local_df(examples_df.sparkSession, [], _RANKING_SCHEMA)
    predictions = [
        F.struct(
            F.lit(name).alias("model_name"),
            F.col("scores")[k]["predicted_stars"].alias("predicted_stars"),
            log_loss(
                F.col("scores")[k]["probability"], class_index(model.labels)
            ).alias("loss"),
        )
        for k, (name, model) in enumerate(models.items())
    ]
    return _with_best_flag(
        with_scores(examples_df, list(models.values()))
        .select("stars", F.inline(F.array(*predictions)))
        .groupBy("model_name")
        .agg(*_accuracy_metrics(), F.avg("loss").alias("log_loss"))
    )


def rank_model_groups(
    examples_df: DataFrame, model_groups: Iterable[Mapping[str, TextClassifier]]
) -> DataFrame:
    """Like :func:`rank_models`, with one pass for each group of models that fit in memory together."""
    metrics_df = None
    for models in model_groups:
        ranked_df = rank_models(examples_df, models)
        metrics_df = (
            ranked_df
            if metrics_df is None
            else _with_best_flag(materialize(metrics_df).unionByName(ranked_df))
        )
    return rank_models(examples_df, {}) if metrics_df is None else metrics_df


def _with_best_flag(metrics_df: DataFrame) -> DataFrame:
    rank_window = Window.orderBy(F.desc("n_correct"), "model_name")
    return metrics_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


def compare_models(
    examples_df: DataFrame,
    production: TextClassifier,
    candidate: TextClassifier,
    group_col: str = "product_category",
) -> DataFrame:
    """Compute, per group, the contingency table of two models' correctness and McNemar's statistic."""
    stars = F.col("stars")
    production_pred, candidate_pred = (
        F.col("scores")[k]["predicted_stars"] for k in (0, 1)
    )
    only_production = F.col("only_production")
    only_candidate = F.col("only_candidate")
    return (
        with_scores(examples_df, [production, candidate])
        .groupBy(group_col)
        .agg(
            F.count_if((production_pred == stars) & (candidate_pred == stars)).alias(
                "both_right"
            ),
            F.count_if((production_pred == stars) & (candidate_pred != stars)).alias(
                "only_production"
            ),
            F.count_if((production_pred != stars) & (candidate_pred == stars)).alias(
                "only_candidate"
            ),
            F.count_if((production_pred != stars) & (candidate_pred != stars)).alias(
                "both_wrong"
            ),
            F.count_if(production_pred != candidate_pred).alias("n_disagree"),
        )
        .withColumn(
            "mcnemar",
            F.try_divide(
                (only_production - only_candidate) ** 2,
                only_production + only_candidate,
            ),
        )
    )


def accuracy_after_refits(examples_df: DataFrame, model: TextClassifier) -> DataFrame:
    """Compute the accuracy reported if the IDF, label order or both are refitted on staged examples.

    With a refitted label order, a prediction is correct if its index equals the refitted label index.
    The row with no refit is the model's true accuracy, and ``gap`` is each row's difference from it.
    """
    refitted_space = FeatureSpace.fit(examples_df, model.width)

    def build_accuracy_agg(refits_idf: bool, refits_labels: bool) -> Column:
        label = class_index(refitted_space.labels if refits_labels else model.labels)
        return F.avg(
            F.col("scores")[int(refits_idf)]["prediction"]
            .eqNullSafe(label)
            .cast("double")
        )

    outcomes = [
        F.struct(
            F.lit(refits_idf).alias("refits_idf"),
            F.lit(refits_labels).alias("refits_labels"),
            F.count("*").alias("n_examples"),
            build_accuracy_agg(refits_idf, refits_labels).alias("accuracy"),
            (
                build_accuracy_agg(refits_idf, refits_labels)
                - build_accuracy_agg(False, False)
            ).alias("gap"),
        )
        for refits_idf in (False, True)
        for refits_labels in (False, True)
    ]
    return (
        with_scores(examples_df, [model, replace(model, idf=refitted_space.idf)])
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(F.inline("outcomes"))
        .filter(F.col("n_examples") > 0)
    )


def accuracy_per_slice(examples_df: DataFrame, model: TextClassifier) -> DataFrame:
    """Compute accuracy overall and by category, rating, token count and use of "not", in one pass."""
    n_tokens = F.size("words")
    has_negation = F.array_contains(
        text.split_words(model.cleaner.source_text()), "not"
    )
    slices = {
        "all": F.lit("all"),
        "category": F.col("product_category"),
        "stars": F.col("stars"),
        "length": F.when(n_tokens <= 5, "1-5")
        .when(n_tokens <= 15, "6-15")
        .when(n_tokens <= 50, "16-50")
        .otherwise("51+"),
        "negation": F.when(has_negation, "yes").otherwise("no"),
    }
    slice_map = F.map_from_arrays(F.lit(list(slices)), F.array(*slices.values()))
    return (
        model.score(
            examples_df.select(
                "stars", "words", evaluate_once(slice_map).alias("slices")
            )
        )
        .select(
            "stars", "predicted_stars", F.explode("slices").alias("dimension", "slice")
        )
        .groupBy("dimension", "slice")
        .agg(*_accuracy_metrics())
    )


def top_confident_errors(
    examples_df: DataFrame, model: TextClassifier, k: int, min_error: int = 2
) -> DataFrame:
    """Return the ``k`` most confident predictions per category that are off by ``min_error`` stars or more.

    Confidence is rounded to six decimals for ranking, and ties are broken by ``review_id``.
    """
    errors_df = model.score(examples_df).filter(star_error() >= min_error)
    order_by = [F.round("confidence", 6).desc(), "review_id"]
    return top_per_group(errors_df, ["product_category"], order_by, k)


def estimate_accuracy(
    examples_df: DataFrame, model: TextClassifier, sample_size: int
) -> DataFrame:
    """Estimate accuracy on a reproducible random sample of examples. ``review_id`` must be unique."""
    n_examples = examples_df.count()
    inputs_df = examples_df.select("review_id", "stars", "words")
    return model.score(
        draw_sample(inputs_df, "review_id", sample_size, n_examples)
    ).agg(
        F.lit(n_examples).cast("bigint").alias("n_examples"),
        F.count("*").alias("n_sampled"),
        F.count_if(is_correct()).alias("n_correct"),
        accuracy_agg().alias("accuracy"),
    )


def product_ratings(reviews_df: DataFrame, model: TextClassifier) -> DataFrame:
    """Compute each product's mean predicted, expected and actual rating, deduplicating on ``review_id``.

    Duplicates are dropped after scoring, so the shuffle moves a few numbers per review and no text.
    """
    expected_stars = sum(
        int(stars) * F.col("probability")[k] for k, stars in enumerate(model.labels)
    )
    return (
        model.predict(reviews_df.filter(F.col("product_id").isNotNull()))
        .select(
            "review_id",
            "product_id",
            parse_rating("predicted_stars").alias("predicted"),
            expected_stars.alias("expected"),
            parse_rating().alias("given"),
        )
        .dropDuplicates(["review_id"])
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("predicted").alias("mean_predicted_stars"),
            F.avg("expected").alias("mean_expected_stars"),
            F.count("given").alias("n_rated"),
            F.avg("given").alias("mean_stars"),
        )
    )


def weekly_drift(
    scored_messages_df: DataFrame, scored_baseline_df: DataFrame
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of predicted ratings against a baseline.

    Counts use add-one smoothing, so the index stays finite when a rating is absent.
    """
    counts = [F.count_if(F.col("predicted_stars") == stars) for stars in RATINGS]
    baseline_counts = scored_baseline_df.agg(*counts).first()
    psi = F.lit(0.0)
    for count, baseline_count in zip(counts, baseline_counts):
        share = (count + 1) / (F.count("*") + N_CLASSES)
        baseline_share = (baseline_count + 1) / (sum(baseline_counts) + N_CLASSES)
        psi += (share - baseline_share) * F.log(share / baseline_share)
    return (
        scored_messages_df.filter(F.col("written_at").isNotNull())
        .groupBy(utc_week_start("written_at").alias("week_start"))
        .agg(
            F.count("*").alias("n_messages"),
            F.avg(parse_rating("predicted_stars")).alias("mean_predicted_stars"),
            psi.alias("psi"),
        )
    )
