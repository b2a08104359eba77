"""Probability calibration metrics per run. All functions expect results filtered to usable rows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.probability import clipped_log
from stargauge.functions.ratings import N_CLASSES
from stargauge.operators.grouping import running_aggregates, with_quantile_blocks

MAX_TEMPERATURE = 10.0

# The temperature grid, as exponents of MAX_TEMPERATURE. These are Chebyshev points from -1 to 1, between
# which the loss can be interpolated to about 1e-10. The middle one is 0, for a temperature of 1.
_EXPONENTS = np.sin(np.linspace(-np.pi / 2, np.pi / 2, 49))
_UNSCALED = len(_EXPONENTS) // 2


def _get_confidences(results_df: DataFrame) -> DataFrame:
    return results_df.select(
        "run_tag",
        F.get("probabilities", "prediction").alias("confidence"),
        (F.col("prediction") == F.col("label")).alias("correct"),
    )


def compute_reliability_bins(results_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute accuracy per equal-width confidence bin, and each run's expected calibration error."""
    bin_no = F.least(F.floor(n_bins * F.col("confidence")), F.lit(n_bins - 1)).cast(
        "int"
    )
    weighted_error = F.expr("n_rows * abs(accuracy - mean_confidence)")
    run_window = Window.partitionBy("run_tag")
    return (
        _get_confidences(results_df)
        .groupBy("run_tag", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("confidence").alias("mean_confidence"),
            F.avg(F.col("correct").cast("double")).alias("accuracy"),
        )
        .withColumn(
            "calibration_error",
            F.sum(weighted_error).over(run_window) / F.sum("n_rows").over(run_window),
        )
    )


def compute_one_vs_rest_auc(results_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for each run and class, counting ties as one half.

    Cumulative counts at each distinct score give the concordant and discordant pair counts without
    materializing any pairs. Ties are included in both counts, so they cancel out of the difference.
    """
    group_cols = ["run_tag", "class_no"]
    scores_df = results_df.select(
        "run_tag", "label", F.posexplode("probabilities").alias("class_no", "score")
    )
    is_positive = F.col("label") == F.col("class_no")
    counts_df = (
        with_quantile_blocks(scores_df, "score")
        .groupBy(*group_cols, "block", "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    cumsum_cols = {
        f"{name}_so_far": F.col(name).cast("double")
        for name in ("positives", "negatives")
    }
    net_concordant = F.sum(
        F.expr("positives * negatives_so_far - negatives * positives_so_far")
    )
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    return (
        running_aggregates(
            counts_df.withColumns(cumsum_cols),
            group_cols,
            "score",
            dict.fromkeys(cumsum_cols, F.sum),
        )
        .groupBy(*group_cols)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            (0.5 + F.try_divide(net_concordant, 2.0 * n_positive * n_negative)).alias(
                "auc"
            ),
        )
    )


def find_confidence_thresholds(
    results_df: DataFrame, target_percents: Sequence[int]
) -> DataFrame:
    """Find, per run, the lowest confidence threshold that meets each target accuracy."""
    confidences_df = _get_confidences(results_df).withColumn(
        "doubt", -F.col("confidence")
    )
    counts_df = (
        with_quantile_blocks(confidences_df, "doubt")
        .groupBy("run_tag", "block", "doubt")
        .agg(F.count("*").alias("accepted"), F.count_if("correct").alias("correct"))
    )
    meets_target = F.expr("100 * correct >= target_percent * accepted")
    # All three columns increase together, so their qualifying maxima belong to the same threshold.
    negated_confidence, n_accepted, n_correct = (
        F.max(F.when(meets_target, F.col(name)))
        for name in ("doubt", "accepted", "correct")
    )
    return (
        running_aggregates(
            counts_df, ["run_tag"], "doubt", {"accepted": F.sum, "correct": F.sum}
        )
        .withColumn("target_percent", F.explode(F.lit(list(target_percents))))
        .groupBy("run_tag", "target_percent")
        .agg(
            F.abs(negated_confidence).alias("threshold"),
            F.zeroifnull(n_accepted).alias("n_accepted"),
            F.zeroifnull(n_accepted / F.max("accepted")).alias("coverage"),
            (n_correct / n_accepted).alias("accuracy"),
        )
    )


def fit_temperatures(results_df: DataFrame) -> DataFrame:
    """Find the temperature between 0.1 and 10 that minimises each run's log loss.

    The loss is smooth in the logarithm of the temperature, so it is evaluated at Chebyshev points in
    one pass and minimised on the interpolating polynomial. An iterative solver would need one pass
    per step, and would have to send every run's current estimate back to the tasks.
    """
    temperatures = [float(MAX_TEMPERATURE**exponent) for exponent in _EXPONENTS]
    label_log_prob = clipped_log(F.get("probabilities", "label"))
    margins = {
        f"margin_{k}": clipped_log(F.col("probabilities")[k]) - label_log_prob
        for k in range(N_CLASSES)
    }
    loss = F.log(sum(F.exp(F.col(name) / F.col("temperature")) for name in margins))
    loss_curve = F.sort_array(F.collect_list(F.struct("temperature", "loss")))["loss"]
    return (
        results_df.withColumns(margins)
        .withColumn("temperature", F.explode(F.lit(temperatures)))
        .groupBy("run_tag", "temperature")
        .agg(F.count("*").alias("n_rows"), F.avg(loss).alias("loss"))
        .groupBy("run_tag", "n_rows")
        .agg(loss_curve.alias("losses"))
        .withColumn("best", _find_loss_minimum(F.col("losses")))
        .select(
            "run_tag",
            "n_rows",
            "best.temperature",
            F.col("losses")[_UNSCALED].alias("loss_before"),
            F.col("best.loss").alias("loss_after"),
        )
    )


def _find_loss_minimum(losses: Column) -> Column:
    """Return the ``temperature`` and ``loss`` at a loss curve's minimum. Flat curves give temperature 1."""

    def find_minimum(grid_losses: list[float]) -> dict[str, float]:
        polynomial = np.polynomial.Chebyshev.fit(
            _EXPONENTS, grid_losses, len(grid_losses) - 1
        )
        critical_points = np.clip(polynomial.deriv().trim(1e-14).roots().real, -1, 1)
        exponents = np.concatenate([[0.0], _EXPONENTS, critical_points])
        values = np.concatenate(
            [
                [grid_losses[_UNSCALED]],
                grid_losses,
                polynomial(critical_points).clip(min=0),
            ]
        )
        best_index = np.argmax(values <= values.min() + 1e-13)
        return {
            "temperature": MAX_TEMPERATURE ** exponents[best_index],
            "loss": values[best_index],
        }

    @F.arrow_udf("temperature double, loss double")
    def find_minima(curves: pa.Array) -> pa.Array:
        result_type = pa.struct({"temperature": pa.float64(), "loss": pa.float64()})
        return pa.array(
            [find_minimum(grid_losses) for grid_losses in curves.to_pylist()],
            result_type,
        )

    return find_minima(losses)
