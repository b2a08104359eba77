"""Queries for choosing a feature width and stop word list, and for interpreting hashed features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators import vocabulary
from stargauge.operators.features import CorpusProfile
from stargauge.plans.dataset import Dataset

COLLISION_WIDTHS = (256, 1024, 4096, 65536, 262144)
LENGTH_PERCENTILES = (25, 50, 75, 90, 99)
FREQUENT_TERM_SHARE = 0.0015


def hash_collision_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hash collisions among training terms at the automatic feature width and at fixed widths.

    Returns one row per width. ``n_muted`` counts buckets below the minimum document frequency for IDF,
    and ``colliding_share`` is the fraction of all tokens that hash to a bucket with multiple terms.
    """
    examples = Dataset(spark, data_dir).staged_examples("train")
    auto_width = CorpusProfile.of(examples).longest
    collisions_df = vocabulary.collisions_by_width(
        examples, sorted({auto_width, *COLLISION_WIDTHS} - {0})
    )
    is_automatic = (F.col("feature_width") == auto_width).alias("is_automatic")
    return collisions_df.select(
        "feature_width", is_automatic, *collisions_df.columns[1:]
    )


def bucket_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most frequent terms in each hash bucket at the automatic feature width.

    Feature hashing stores no vocabulary, so this mapping is needed to interpret feature weights.
    """
    return vocabulary.top_terms_per_bucket(
        Dataset(spark, data_dir).examples("train"), k=3
    )


def rating_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty terms most strongly associated with each rating, ranked by chi-square.

    A term is counted once per example and must occur in at least five examples.
    """
    return vocabulary.indicative_terms(Dataset(spark, data_dir).examples("train"), k=20)


def stop_word_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which stop words correlate with higher or lower ratings and may be worth keeping.

    Returns one row per stop word in use, with the mean rating of the reviews with and without it.
    """
    data = Dataset(spark, data_dir)
    return vocabulary.rating_by_stop_word(data.reviews("train"), data.cleaner)


def unseen_term_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's weekly out-of-vocabulary token rate relative to the training data.

    Unseen tokens silently hash to the same buckets as known ones, so a rising rate calls for retraining.
    Weeks are based on ``written_at`` in UTC, and redelivered messages are deduplicated.
    """
    data = Dataset(spark, data_dir)
    messages = data.cleaner.tokenize(data.feed()).select(
        "message_id", "written_at", "words"
    )
    return vocabulary.unseen_terms_by_week(
        messages.dropDuplicates(["message_id"]), data.examples("train")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct training terms, per product category and overall.

    ``n_terms`` is approximate and can be used to choose a feature width. The other counts are exact.
    """
    return vocabulary.vocabulary_sizes(Dataset(spark, data_dir).examples("train"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of review length in tokens to show whether the longest review is an outlier.

    Returns one row per split and percentile. The longest training review sets the automatic feature width.
    """
    data = Dataset(spark, data_dir)
    return vocabulary.length_percentiles(
        data.cleaner.examples(data.pool()), LENGTH_PERCENTILES
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent terms after cleaning, as candidates for the stop word list.

    Includes terms that account for at least 0.15% of all tokens. The counts are exact.
    """
    examples = Dataset(spark, data_dir).examples("train")
    return vocabulary.frequent_terms(examples, FREQUENT_TERM_SHARE)
