"""Evaluation metrics for result files with rows of ``(run_tag, prediction, label, probability)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.execution import evaluate_once
from stargauge.functions.probability import (
    brier_score,
    class_rank,
    log_loss,
    parse_probabilities,
)
from stargauge.functions.ratings import N_CLASSES

OK = "ok"
SUM_TOLERANCE = 1e-6


def is_scored() -> Column:
    """Check that prediction and label are both valid class indices. The result is never null."""
    classes = [float(class_index) for class_index in range(N_CLASSES)]
    return F.coalesce(
        F.col("prediction").isin(classes) & F.col("label").isin(classes), F.lit(False)
    )


def parse_results(results: DataFrame) -> DataFrame:
    """Add the parsed ``probabilities`` and a ``verdict`` with the row's first validation error, if any."""
    probability_sum = sum(
        F.col("probabilities")[class_index] for class_index in range(N_CLASSES)
    )
    validation_status = (
        F.when(F.col("probabilities").isNull(), "bad_text")
        .when(F.abs(probability_sum - 1) > SUM_TOLERANCE, "bad_sum")
        .when(~is_scored(), "bad_class")
        .otherwise(OK)
    )
    parsed_df = results.withColumn(
        "probabilities", evaluate_once(parse_probabilities("probability"))
    )
    return parsed_df.withColumn("verdict", validation_status)


def filter_valid_results(results: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with integer classes and parsed ``probabilities``."""
    valid_df = parse_results(results).filter(F.col("verdict") == OK)
    return valid_df.select("run_tag", *_integer_classes(), "probabilities")


def accuracy_per_run(results: DataFrame) -> DataFrame:
    """Compute each run's accuracy and its majority-class baseline."""
    scored_label = F.when(is_scored(), F.col("label")).alias("scored_label")
    label_count = F.when(F.col("scored_label").isNotNull(), F.col("n_rows")).otherwise(
        0
    )
    return (
        results.groupBy("run_tag", scored_label)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_scored() & (F.col("prediction") == F.col("label"))).alias(
                "n_correct"
            ),
        )
        .groupBy("run_tag")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(label_count).alias("n_scored"),
            F.sum("n_correct").alias("n_correct"),
            F.try_divide(F.sum("n_correct"), F.sum(label_count)).alias("accuracy"),
            F.try_divide(F.max(label_count), F.sum(label_count)).alias(
                "majority_share"
            ),
        )
    )


def confusion_cells(results: DataFrame) -> DataFrame:
    """Compute each run's confusion matrix, one row per cell, including cells with a zero count."""
    cell_index = (F.col("label") * N_CLASSES + F.col("prediction")).cast("int")
    n_rows = F.coalesce(F.try_element_at("counts", "cell"), F.lit(0))
    label_count = F.sum("n_rows").over(Window.partitionBy("run_tag", "label"))
    return (
        results.filter(is_scored())
        .groupBy("run_tag", cell_index.alias("cell"))
        .count()
        .groupBy("run_tag")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "count"))).alias(
                "counts"
            )
        )
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(N_CLASSES**2 - 1))))
        .select(
            "run_tag",
            (F.col("cell") / N_CLASSES).cast("int").alias("label"),
            (F.col("cell") % N_CLASSES).alias("prediction"),
            n_rows.alias("n_rows"),
        )
        .withColumn("share_of_label", F.try_divide("n_rows", label_count))
    )


def metrics_per_class(results: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per run and class, plus each run's macro and weighted F1.

    Undefined metrics are reported as 0.
    """
    is_true, is_predicted = (
        F.col(name) == F.col("class_no") for name in ("label", "prediction")
    )
    n_true, n_predicted, true_positives = (
        F.sum(F.when(condition, F.col("n_rows")))
        for condition in (is_true, is_predicted, is_true & is_predicted)
    )
    by_run = Window.partitionBy("run_tag")
    return (
        confusion_cells(results)
        .withColumn(
            "class_no", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy("run_tag", "class_no")
        .agg(
            n_true.alias("n_true"),
            n_predicted.alias("n_predicted"),
            F.zeroifnull(F.try_divide(true_positives, n_predicted)).alias(
                "class_precision"
            ),
            F.zeroifnull(F.try_divide(true_positives, n_true)).alias("class_recall"),
            F.zeroifnull(F.try_divide(2 * true_positives, n_true + n_predicted)).alias(
                "f1"
            ),
        )
        .withColumns(
            {
                "macro_f1": F.avg("f1").over(by_run),
                "weighted_f1": F.sum(F.expr("f1 * n_true")).over(by_run)
                / F.sum("n_true").over(by_run),
            }
        )
    )


def scoring_rules(valid_df: DataFrame) -> DataFrame:
    """Compute log loss, Brier score and top-2 accuracy over each run's valid rows."""
    label = F.col("label")
    return valid_df.groupBy("run_tag").agg(
        F.count("*").alias("n_rows"),
        F.avg(log_loss("probabilities", label)).alias("log_loss"),
        F.avg(brier_score("probabilities", label)).alias("brier"),
        F.avg((class_rank("probabilities", label) <= 2).cast("double")).alias(
            "top2_accuracy"
        ),
    )


def _integer_classes() -> list[Column]:
    return [F.col(name).cast("int") for name in ("prediction", "label")]
