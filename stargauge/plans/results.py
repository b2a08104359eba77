"""Queries on the result files of previous training runs."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.jobs.ingest import convert_results
from stargauge.operators import calibration, results
from stargauge.sources.storage import materialize, new_work_folder
from stargauge.sources.tables import read_table

TARGET_PERCENTS = (60, 70, 80, 90)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and majority-class baseline.

    Only rows whose prediction and label are both valid class indexes count as scored.
    """
    return results.accuracy_per_run(read_table(spark, data_dir, "past_results"))


def probability_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the results with typed probabilities and return every row with its validation status.

    The error codes are ``bad_text``, ``bad_sum`` and ``bad_class``. Other probability queries use
    only the ``ok`` rows.
    """
    past_results = read_table(spark, data_dir, "past_results")
    output = convert_results(past_results, new_work_folder(spark, "results"))
    return output.accepted.unionByName(output.quarantined.drop("probability"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run.

    25 rows per run. ``share_of_label`` is the cell count normalized by the total for its true label.
    """
    return results.confusion_cells(read_table(spark, data_dir, "past_results"))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall and F1, plus macro and weighted F1.

    Five rows per run. A metric with a zero denominator is reported as 0.
    """
    return results.metrics_per_class(read_table(spark, data_dir, "past_results"))


def probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's log loss, Brier score and top-2 accuracy.

    Unlike accuracy, log loss and Brier score penalize high-confidence errors more heavily.
    """
    return results.scoring_rules(_read_valid_results(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean confidence with its accuracy across ten confidence bins.

    ``calibration_error`` is the run's expected calibration error (ECE): the mean absolute difference
    between the two, weighted by each bin's row count.
    """
    return calibration.compute_reliability_bins(_read_valid_results(spark, data_dir))


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each run and class.

    The AUC is null if a run has no positive or no negative examples for the class.
    """
    return calibration.compute_one_vs_rest_auc(_stage_valid_results(spark, data_dir))


def confidence_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest confidence threshold at which each run meets a target accuracy, and its coverage.

    Predictions at or above ``threshold`` can be accepted without manual review. ``threshold`` is null
    if the target cannot be reached.
    """
    return calibration.find_confidence_thresholds(
        _stage_valid_results(spark, data_dir), TARGET_PERCENTS
    )


def temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit temperature scaling for each run to calibrate its probabilities.

    A temperature above 1 means the run was overconfident. Log loss is reported before and after
    scaling.
    """
    return calibration.fit_temperatures(_read_valid_results(spark, data_dir))


def _read_valid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.filter_valid_results(read_table(spark, data_dir, "past_results"))


def _stage_valid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the valid results so that two-pass queries parse them only once."""
    return materialize(_read_valid_results(spark, data_dir).drop("probability"))
