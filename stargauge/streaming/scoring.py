"""Streaming jobs that score the review feed with a saved model and maintain prediction metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stargauge.execution import cached
from stargauge.functions.dates import add_hours, utc_day
from stargauge.functions.ratings import is_correct, is_valid_rating
from stargauge.operators import feed
from stargauge.operators.classifier import TextClassifier
from stargauge.sources.versioned import MergedTable, VersionedFolder
from stargauge.streaming.runner import StreamJob

LATE_AFTER_HOURS = 24


class ScoredMessages(StreamJob):
    """Appends one prediction per eligible message, even with duplicate or late deliveries."""

    SCHEMA = """message_id bigint, review_id bigint, written_at timestamp, predicted_stars string,
        confidence double"""

    def start(self, messages: DataFrame, model: TextClassifier) -> StreamingQuery:
        """Start the streaming query that scores the feed."""
        return self._start_appending(
            feed.score_messages(messages, model, "review_id", "written_at")
        )

    def read(self) -> DataFrame:
        """Return the predictions written so far."""
        return self._read_appended(self.SCHEMA)


class DailyAccuracy(StreamJob):
    """Tracks model accuracy by event date (``written_at``). Late messages update their original date."""

    SCHEMA = """written_day date, n_scored bigint, n_late bigint, n_rated bigint, n_correct bigint,
        accuracy double"""

    def start(self, messages: DataFrame, model: TextClassifier) -> StreamingQuery:
        """Start the streaming query, publishing metrics for all days after each micro-batch."""
        timestamped_messages = messages.filter(F.col("written_at").isNotNull())
        is_late = F.col("arrived_at") > add_hours("written_at", LATE_AFTER_HOURS)
        daily_metrics = (
            feed.score_messages(
                timestamped_messages, model, "stars", "written_at", "arrived_at"
            )
            .groupBy(utc_day("written_at").alias("written_day"))
            .agg(
                F.count("*").alias("n_scored"),
                F.count_if(is_late).alias("n_late"),
                F.count_if(is_valid_rating()).alias("n_rated"),
                F.count_if(is_correct()).alias("n_correct"),
            )
            .withColumn("accuracy", F.try_divide("n_correct", "n_rated"))
        )
        return self._start(
            daily_metrics.writeStream.outputMode("complete").foreachBatch(self._publish)
        )

    def read(self) -> DataFrame:
        """Return the latest published metrics."""
        return VersionedFolder(self.spark, self.table_path, self.SCHEMA).current()

    def _publish(self, daily_metrics: DataFrame, _batch_id: int) -> None:
        VersionedFolder(self.spark, self.table_path).publish(daily_metrics)


class LateRatingMatches(StreamJob):
    """Joins predictions to late ratings and appends the matches, regardless of arrival order."""

    SCHEMA = """message_id bigint, rating_id bigint, review_id bigint, stars string,
        predicted_stars string, is_correct boolean"""

    def start(
        self,
        messages: DataFrame,
        late_ratings: DataFrame,
        model: TextClassifier,
        hot_review_ids: Sequence[int] = (),
        n_salts: int = feed.MATCH_SALTS,
    ) -> StreamingQuery:
        """Start joining the streams. ``hot_review_ids`` and ``n_salts`` must not change across restarts."""
        matches = feed.match_late_ratings(
            messages, late_ratings, model, hot_review_ids, n_salts
        )
        return self._start_appending(matches)

    def read(self) -> DataFrame:
        """Return the matches written so far."""
        return self._read_appended(self.SCHEMA)


class ProductRatings(StreamJob):
    """Maintains each product's predicted rating, retracting an edited review's previous contribution."""

    def start(self, messages: DataFrame, model: TextClassifier) -> StreamingQuery:
        """Start the streaming query that merges rating deltas into the product totals."""
        deltas = feed.product_deltas(feed.score_versions(messages, model))
        return self._start(
            deltas.writeStream.outputMode("update").foreachBatch(self._merge)
        )

    def read(self) -> DataFrame:
        """Return rating metrics for products with at least one contributing review."""
        mean_stars = (F.col("star_sum") / F.col("n_reviews")).alias(
            "mean_predicted_stars"
        )
        return (
            self._products()
            .read()
            .select("product_id", "n_reviews", "n_negative", mean_stars)
        )

    def _merge(self, deltas: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of deltas into the product totals.

        The table skips batches it has already applied, but the state store still needs them fully consumed.
        """
        with cached(deltas):
            deltas.count()
            self._products().apply(batch_id, deltas)

    def _products(self) -> MergedTable:
        return MergedTable(
            self.spark,
            self.table_path,
            feed.PRODUCT_TOTALS_SCHEMA,
            feed.sum_product_totals,
        )
