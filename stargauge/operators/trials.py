"""Reports on trial logs, where a hyperparameter search records every trial status change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.grouping import latest_per_key, running_aggregates
from stargauge.operators.search_space import SIZE_COLUMNS, planned_trials
from stargauge.sources.tables import SCHEMAS

TRIAL_KEY = ("run_id", "trial_no")
STATE_SCHEMA = f"{SCHEMAS['trial_log']}, first_logged_at timestamp"

_ENTRY_ORDER = ("logged_at", "entry_id")
_TRIALS_PER_BLOCK = 4096


def finite_loss() -> Column:
    """Return the loss, or null if it is NaN or infinite."""
    return F.when(F.abs("loss") < float("inf"), F.col("loss"))


def is_finished() -> Column:
    """Return whether an entry has status ``ok`` and a finite loss. Never null."""
    return F.col("status").eqNullSafe("ok") & finite_loss().isNotNull()


def latest_entries(trial_log: DataFrame) -> DataFrame:
    """Return the latest entry for each trial, breaking ties by highest ``entry_id``."""
    return latest_per_key(trial_log, TRIAL_KEY, _ENTRY_ORDER)


def merge_states(states: DataFrame) -> DataFrame:
    """Deduplicate like :func:`latest_entries`, keeping each trial's earliest ``first_logged_at``."""
    return latest_per_key(states, TRIAL_KEY, _ENTRY_ORDER, {"first_logged_at": F.min})


def best_trials(trial_log: DataFrame) -> DataFrame:
    """Return each run's finished trial with the lowest loss, breaking ties by lowest ``trial_no``."""
    best_trial = F.min(F.struct("loss", "trial_no", *SIZE_COLUMNS))
    return (
        latest_entries(trial_log)
        .filter(is_finished())
        .groupBy("run_id")
        .agg(best_trial.alias("best"), F.count("*").alias("n_finished"))
        .select("run_id", "best.*", "n_finished")
        .select(
            "run_id",
            "trial_no",
            *SIZE_COLUMNS,
            "loss",
            F.expr("-loss AS accuracy"),
            "n_finished",
        )
    )


def running_best_trials(trial_log: DataFrame) -> DataFrame:
    """Return each finished trial with its run's best result so far and the finished trials since."""
    finished = (
        latest_entries(trial_log)
        .filter(is_finished())
        .select(
            *TRIAL_KEY,
            "loss",
            F.floor(F.col("trial_no") / _TRIALS_PER_BLOCK).alias("block"),
            F.lit(1).alias("place"),
        )
    )
    numbered = running_aggregates(finished, ["run_id"], "trial_no", {"place": F.sum})
    candidates = numbered.withColumn("best", F.struct("loss", "trial_no", "place"))
    return running_aggregates(
        candidates, ["run_id"], "trial_no", {"best": F.min}
    ).select(
        *TRIAL_KEY,
        "loss",
        F.col("best.loss").alias("best_loss"),
        F.col("best.trial_no").alias("best_trial_no"),
        (F.col("best.trial_no") == F.col("trial_no")).alias("improved"),
        (F.col("place") - F.col("best.place")).cast("int").alias("trials_since_best"),
    )


def unfinished_trials(runs: DataFrame, trial_log: DataFrame) -> DataFrame:
    """Return planned trials that have no valid result, with the reason and the sizes to retry."""
    status = F.col("status")
    reason = (
        F.when(status.isNull(), "not_started")
        .when(status == "running", "interrupted")
        .otherwise("failed")
    )
    return (
        planned_trials(runs)
        .join(latest_entries(trial_log), list(TRIAL_KEY), "left")
        .filter(~is_finished())
        .select(*TRIAL_KEY, reason.alias("reason"), *SIZE_COLUMNS)
    )
