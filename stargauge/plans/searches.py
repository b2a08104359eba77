"""Queries that plan hyperparameter searches over layer sizes and report on their trial logs."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.jobs.tune import TrialStates
from stargauge.operators import trials
from stargauge.operators.search_space import draw_sizes, planned_trials, size_pairs
from stargauge.operators.splits import split_into_batches
from stargauge.sources.storage import new_work_folder
from stargauge.sources.tables import read_table


def search_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate layer size pairs and their sampling probabilities for each feature width.

    Widths below 10 cannot be searched. ``n_weights`` indicates the training cost of a trial.
    """
    return size_pairs(read_table(spark, data_dir, "search_runs"))


def search_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible trial plan for every registered search.

    Returns one row per run and trial within the run's budget. Each run is sampled independently.
    """
    return draw_sizes(planned_trials(read_table(spark, data_dir, "search_runs")))


def trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the trial log in batches into a new trial state table and return that table.

    Returns one row per trial, from its latest log entry. Non-finite losses become null.
    """
    states = TrialStates(spark, new_work_folder(spark, "trials"))
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "trial_log"), "entry_id", 2
    ):
        states.merge(batch_df)
    return states.read(read_table(spark, data_dir, "search_runs"))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the best layer sizes of every search.

    Only trials whose latest entry is ``ok`` with a finite loss compete.
    """
    return trials.best_trials(read_table(spark, data_dir, "trial_log"))


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running best loss of each search to show whether it has converged.

    Returns one row per finished trial, in trial order. ``improved`` flags trials that set a new best.
    """
    return trials.running_best_trials(read_table(spark, data_dir, "trial_log"))


def pending_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unfinished trials of each registered search, with the reason for each.

    ``reason`` is ``not_started``, ``interrupted`` or ``failed``. Interrupted and failed trials include
    the layer sizes to retry.
    """
    runs = read_table(spark, data_dir, "search_runs")
    return trials.unfinished_trials(runs, read_table(spark, data_dir, "trial_log"))
