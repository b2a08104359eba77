"""Utilities for splitting reviews into training and test sets, folds, samples and batches."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.randomness import SEED, assign_fold, uniform
from stargauge.functions.ratings import is_valid_rating
from stargauge.operators.cleaning import TextCleaner, has_words
from stargauge.operators.features import AUTO_WIDTH, with_term_counts
from stargauge.sources.storage import materialize

VALIDATION_FOLD = 1

_QUANTILE_SAMPLE = 2000


def tag_split(df: DataFrame, split_name: str) -> DataFrame:
    """Prepend a ``model_set`` column containing the split name."""
    return df.select(F.lit(split_name).alias("model_set"), "*")


def stack_splits(**splits: DataFrame) -> DataFrame:
    """Tag the splits and union them by column name. Ratings are cast to string and duplicates are kept."""
    tagged_dfs = (
        tag_split(cast_stars_to_string(df), split_name)
        for split_name, df in splits.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def cast_stars_to_string(df: DataFrame) -> DataFrame:
    """Cast the ``stars`` column to string, if present."""
    if "stars" not in df.columns:
        return df
    return df.withColumn("stars", F.col("stars").cast("string"))


def filter_split(splits_df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of one split from a union of tagged splits."""
    return splits_df.filter(F.col("model_set") == split_name)


def count_rows_after_filters(splits_df: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Count total rows and the rows dropped or kept by the cleaning filters, per split and language."""
    is_null_text = F.col(cleaner.text_col).isNull()
    passes_filters = cleaner.in_language() & has_words()
    return (
        replace(cleaner, language_col=None)
        .with_words(splits_df)
        .groupBy("model_set", cleaner.language_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_null_text).alias("n_null_body"),
            F.count_if(~is_null_text & ~has_words()).alias("n_no_tokens"),
            F.count_if(passes_filters).alias("n_kept"),
            F.count_if(passes_filters & is_valid_rating()).alias("n_examples"),
        )
    )


def stage_term_counts(
    tokenized: DataFrame, width: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``words`` with hashed term counts and materialise them for fitting and scoring at one width.

    With the automatic width the buckets are not known yet, so the tokens are staged unhashed.
    """
    return materialize(
        with_term_counts(tokenized, width).drop("words") if width else tokenized,
        partition_by,
    )


def stage_examples(
    reviews: DataFrame,
    cleaner: TextCleaner,
    *extra_columns: str,
    width: int = AUTO_WIDTH
) -> DataFrame:
    """Clean reviews once and materialise their ratings and tokens for reuse across passes.

    If ``width`` is given, the tokens are hashed in the same pass, as in :func:`stage_term_counts`.
    """
    return stage_term_counts(
        cleaner.examples(reviews).select("stars", "words", *extra_columns), width
    )


def stage_folds(reviews: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Stage examples as in :func:`stage_examples`, adding a ``fold`` column."""
    examples = cleaner.examples(reviews)
    return materialize(
        examples.select("stars", "words", assign_fold("words").alias("fold"))
    )


def hold_out(
    folds_df: DataFrame, fold: int = VALIDATION_FOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation examples, holding out ``fold`` for validation."""
    return folds_df.filter(F.col("fold") != fold), folds_df.filter(
        F.col("fold") == fold
    )


def draw_sample(
    df: DataFrame, key_col: str, sample_size: int, n_rows: int, seed: int = SEED
) -> DataFrame:
    """Draw a deterministic uniform sample of ``sample_size`` out of ``n_rows`` rows, without replacement.

    Select the rows with the lowest hashes of the unique ``key_col``. A cheap prefilter keeps about twice
    as many rows as needed, so the final sort stays small; the probability of keeping too few is below 1e-40.
    """
    key_hash = uniform(seed, key_col)
    return (
        df.filter(key_hash < (2 * sample_size + 200) / max(n_rows, 1))
        .orderBy(key_hash, key_col)
        .limit(sample_size)
    )


def split_into_batches(df: DataFrame, column: str, n_batches: int) -> list[DataFrame]:
    """Split rows into ascending ranges of roughly equal size by a non-null integer or timestamp column.

    The boundaries are quantiles of a hash-based sample of the values, so they are robust to outliers and
    independent of the table layout. Each range is a plain filter, so a table stored in order is read once.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    values_df = df.select(
        (F.unix_micros(column) if is_timestamp else F.col(column)).alias("number")
    )
    sample = sorted(
        row.number
        for row in values_df.orderBy(F.xxhash64("number")).take(_QUANTILE_SAMPLE)
    )
    if not sample:
        return []
    bounds = sorted(
        {sample[len(sample) * k // n_batches] for k in range(1, n_batches)}
        - {sample[0]}
    )
    below_bounds = [
        F.col(column) < (F.timestamp_micros(F.lit(b)) if is_timestamp else b)
        for b in bounds
    ]
    return [
        df.filter(~lower & upper)
        for lower, upper in pairwise([F.lit(False), *below_bounds, F.lit(True)])
    ]
