"""Online training: incrementally update a network from the rated reviews in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stargauge.execution import cached, create_local_df
from stargauge.operators import descent
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.evaluation import rank_models
from stargauge.operators.grouping import deduplicate_by_key
from stargauge.sources.versioned import VersionedFolder
from stargauge.streaming.runner import StreamJob


class OnlineTraining(StreamJob):
    """Evaluates the network on each batch, then runs a few gradient descent steps on that batch.

    Every example is scored before it is used for training, so the metrics are out-of-sample. The
    frozen initial model is also evaluated as a baseline to measure the gain from the updates.
    """

    SCHEMA = """batch_no bigint, n_examples bigint, accuracy double, log_loss double,
        frozen_accuracy double, frozen_log_loss double, weights array<double>"""

    def start(
        self,
        messages_df: DataFrame,
        initial_model: TextClassifier,
        steps_per_batch: int = 3,
        step_size: float = descent.STEP_SIZE,
    ) -> StreamingQuery:
        """Start training on the feed. Metrics and weights are committed in one row, so each batch applies once."""

        def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as examples_df:
                # Even a retried batch must be fully consumed so that the state store can commit.
                if not examples_df.count() or self._updates().find(batch_id):
                    return
                model = self.current_model(initial_model)
                metrics = _evaluate_batch(examples_df, model, initial_model)
                weights = descent.run_gradient_descent(
                    examples_df, model, steps_per_batch, step_size
                ).network.weights
            update = {"batch_no": batch_id, **metrics, "weights": weights}
            self._updates().write(
                batch_id, create_local_df(self.spark, [update], self.SCHEMA)
            )

        rated_df = initial_model.cleaner.examples(messages_df).select(
            "message_id", "stars", "words"
        )
        return self._start(
            deduplicate_by_key(rated_df, "message_id").writeStream.foreachBatch(
                train_on_batch
            )
        )

    def current_model(self, initial_model: TextClassifier) -> TextClassifier:
        """Return the initial model with the latest committed weights applied, if any."""
        latest_update = self._updates().current().first()
        return (
            initial_model.with_weights(latest_update.weights)
            if latest_update
            else initial_model
        )

    def read(self) -> DataFrame:
        """Read the metrics for each non-empty batch."""
        return self._updates().history().drop("weights")

    def _updates(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.table_path, self.SCHEMA)


def _evaluate_batch(
    examples_df: DataFrame, model: TextClassifier, initial_model: TextClassifier
) -> dict:
    frozen_metrics, live_metrics = sorted(
        rank_models(examples_df, {"frozen": initial_model, "live": model}).collect()
    )
    return {
        "n_examples": live_metrics.n_examples,
        "accuracy": live_metrics.accuracy,
        "log_loss": live_metrics.log_loss,
        "frozen_accuracy": frozen_metrics.accuracy,
        "frozen_log_loss": frozen_metrics.log_loss,
    }
