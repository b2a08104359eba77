"""Queries that union, clean and tokenize reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions import contractions
from stargauge.functions.text import drop_stop_words
from stargauge.jobs.ingest import clean_with_cache
from stargauge.operators.cleaning import TextCleaner, cleaned_text
from stargauge.operators.splits import count_rows_after_filters, stack_splits
from stargauge.plans.dataset import Dataset
from stargauge.sources.storage import new_work_folder


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test reviews by column name, tagging each row with its split.

    The two tables differ in column order and rating type. Ratings are cast to string; no rows are dropped.
    """
    data = Dataset(spark, data_dir)
    return stack_splits(
        train=data.table("reviews_train"), test=data.table("reviews_test")
    )


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning filter, per split and language.

    ``n_rows`` includes rows with a null body or no tokens. ``n_kept`` counts the rows that pass cleaning,
    and ``n_examples`` those that also have a valid rating.
    """
    data = Dataset(spark, data_dir)
    return count_rows_after_filters(data.pool(), data.cleaner)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the English training reviews, dropping those that are empty after cleaning.

    All input columns and duplicate rows are preserved. The cleaned text is added as ``feat_review_body``.
    """
    data = Dataset(spark, data_dir)
    return data.cleaner.clean(data.reviews("train"))


def cleaning_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of each cleaning step for every test review.

    No rows are filtered out, so the trace also shows why a review would be dropped.
    """
    data = Dataset(spark, data_dir)
    reviews = data.reviews("test").select("review_id", "review_body")
    return data.cleaner.trace(reviews).drop("review_body")


def keep_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the training reviews with "not" exempt from stop word removal.

    ``n_not`` counts its occurrences per review, and ``rescued`` flags reviews that would otherwise be empty.
    """
    data = Dataset(spark, data_dir)
    tokenized_df = data.cleaner.keeping("not").tokenize(data.reviews("train"))
    return tokenized_df.select(
        "review_id",
        cleaned_text(),
        (F.size("words") - F.size(F.array_remove("words", "not"))).alias("n_not"),
        (F.size(drop_stop_words("words", data.cleaner.stop_words)) == 0).alias(
            "rescued"
        ),
    )


def concat_title_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each training review's title and body, then clean the result.

    ``joined_text`` is the text before cleaning. A review with only a title can still pass cleaning.
    """
    data = Dataset(spark, data_dir)
    cleaner = data.cleaner.with_title()
    tokenized_df = cleaner.tokenize(data.reviews("train"))
    return tokenized_df.select(
        "review_id", cleaner.source_text().alias("joined_text"), cleaned_text()
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens and token count of each training review that passes cleaning.

    Token order and duplicates are preserved, exactly matching the input to feature hashing.
    """
    data = Dataset(spark, data_dir)
    tokenized_df = data.cleaner.tokenize(data.reviews("train"))
    return tokenized_df.select(
        "review_id", "words", F.size("words").alias("words_count")
    )


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand English contractions in every training review, before any filtering.

    Default cleaning turns "can't" into "ca" and misses contractions with uppercase letters or curly
    apostrophes. This shows the text that ``TextCleaner(full_contractions=True)`` cleans instead.
    """
    reviews = Dataset(spark, data_dir).reviews("train")
    expanded_body = contractions.expand_contractions("review_body").alias(
        "expanded_body"
    )
    return reviews.select(
        "review_id", "language", "review_body", expanded_body
    ).withColumn("changed", ~F.col("expanded_body").eqNullSafe(F.col("review_body")))


def cleaned_stage_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both cleaned splits to a new cache, then read them back as a restarted job would.

    Returns one row per review that passes cleaning. ``from_cache`` flags a cache hit, meaning the raw
    tables were not read.
    """
    data = Dataset(spark, data_dir)
    cache_dir = new_work_folder(spark, "cleaned")

    def load_inputs() -> tuple[DataFrame, TextCleaner]:
        return data.pool(), data.cleaner

    clean_with_cache(spark, load_inputs, cache_dir)
    return clean_with_cache(spark, load_inputs, cache_dir)
