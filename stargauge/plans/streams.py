"""Queries that backfill a streaming job from the stored tables and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators.feed import find_hot_reviews
from stargauge.plans.dataset import Dataset
from stargauge.plans.features import FIXED_WIDTH
from stargauge.sources.storage import new_work_folder
from stargauge.streaming.ingest import CleanedLines, IncrementalIdf
from stargauge.streaming.learning import OnlineTraining
from stargauge.streaming.runner import replay
from stargauge.streaming.scoring import (
    DailyAccuracy,
    LateRatingMatches,
    ProductRatings,
    ScoredMessages,
)


def stream_ingest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean raw lines as they arrive, appending the cleaned reviews to a table.

    Returns one row per record that passes cleaning. Malformed lines are quarantined and never fail the
    stream.
    """
    data = Dataset(spark, data_dir)
    job = CleanedLines(spark, new_work_folder(spark, "cleaned"))
    job.start(replay(data.lines(), "line_id"), data.cleaner).awaitTermination()
    return job.read().accepted


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming message exactly once with the production model.

    Returns one row per message that passes cleaning. Edits count as separate messages, and redeliveries
    are deduplicated.
    """
    data = Dataset(spark, data_dir)
    job = ScoredMessages(spark, new_work_folder(spark, "scored"))
    model = data.model()
    job.start(_replayed_feed(data), model).awaitTermination()
    return job.read()


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the production model's daily accuracy, updating past days as late messages arrive.

    Returns one row per UTC day of ``written_at``. ``n_late`` counts messages that took more than a day
    to arrive.
    """
    data = Dataset(spark, data_dir)
    job = DailyAccuracy(spark, new_work_folder(spark, "days"))
    model = data.model()
    job.start(_replayed_feed(data), model).awaitTermination()
    return job.read()


def stream_idf_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the training split's document frequencies and IDF as messages arrive.

    Returns one row per bucket, matching a batch fit over the training examples and all cleaned messages.
    """
    data = Dataset(spark, data_dir)
    job = IncrementalIdf(spark, new_work_folder(spark, "idf"))
    job.start(
        _replayed_feed(data), data.examples("train"), data.cleaner, FIXED_WIDTH
    ).awaitTermination()
    return job.read()


def stream_late_rating_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to the ratings that follow within a week, and flag the correct predictions.

    Returns one row per matched message and rating. Either side may arrive first, with any delay.
    """
    data = Dataset(spark, data_dir)
    job = LateRatingMatches(spark, new_work_folder(spark, "matches"))
    model = data.model()
    ratings = replay(data.table("late_ratings"), "arrived_at")
    hot_reviews = find_hot_reviews(
        data.table("review_feed"), data.table("late_ratings")
    )
    job.start(_replayed_feed(data), ratings, model, hot_reviews).awaitTermination()
    return job.read()


def stream_product_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each product's predicted rating as new reviews and edits arrive.

    Returns one row per product, aggregated over the latest version of each review by ``written_at``.
    ``n_negative`` counts one- and two-star predictions.
    """
    data = Dataset(spark, data_dir)
    job = ProductRatings(spark, new_work_folder(spark, "products"))
    model = data.model()
    job.start(_replayed_feed(data), model).awaitTermination()
    return job.read()


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production network online, evaluating it on each micro-batch before the update.

    Returns one row per micro-batch. The ``frozen`` metrics are for the production model without updates.
    """
    data = Dataset(spark, data_dir)
    job = OnlineTraining(spark, new_work_folder(spark, "online"))
    model = data.model()
    job.start(_replayed_feed(data), model).awaitTermination()
    return job.read()


def _replayed_feed(data: Dataset) -> DataFrame:
    return replay(data.feed(), "arrived_at")
