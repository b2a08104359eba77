"""Batch scoring with a saved model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.probability import format_probabilities
from stargauge.jobs import ingest
from stargauge.operators import feed
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.labels import label_column
from stargauge.operators.splits import split_into_batches
from stargauge.sources.versioned import MergedTable, VersionedFolder


def result_columns() -> list[Column]:
    """Return the result file columns to select from scored records that have a ``label``."""
    return [
        *map(F.col, ("line_id", "review_id", "stars", "label")),
        F.col("prediction").cast("double"),
        F.col("predicted_stars"),
        F.col("confidence"),
        format_probabilities("probability").alias("probability"),
    ]


def score_lines(
    lines: DataFrame, model: TextClassifier, location: str
) -> ingest.IngestResult:
    """Score a line table's accepted records, and publish the results and quarantined lines in one pass."""
    scored = model.score_or_null(ingest.parse_and_route_lines(lines, model.cleaner))
    audit_cols = ["file_name", "line_no", "reason", "line", "outcome"]
    labelled = scored.withColumn("label", label_column(model.labels)).select(
        *result_columns(), *audit_cols
    )
    folder = VersionedFolder(lines.sparkSession, location)
    table = folder.publish(labelled, partition_by=["outcome"])
    results = ingest.accepted(table).drop(*audit_cols)
    return ingest.IngestResult(
        results, ingest.get_quarantined_lines(table), folder.current_path()
    )


class PredictionTable:
    """A table that stores the prediction for the current version of each review."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._versions = MergedTable(
            spark, location, feed.VERSION_SCHEMA, feed.current_versions
        )

    def apply(self, batch_no: int, messages: DataFrame, model: TextClassifier) -> None:
        """Score one batch of messages and upsert the results atomically."""
        self._versions.apply(batch_no, feed.score_versions(messages, model))

    def catch_up(
        self, messages: DataFrame, model: TextClassifier, n_batches: int = 3
    ) -> None:
        """Apply messages that are newer than the stored version of their review, in arrival order.

        The table itself acts as the checkpoint. A later call resumes after an interruption and picks
        up any messages added to the feed, regardless of their arrival time.
        """
        last_batch_no = self._versions.last_batch()
        if last_batch_no is not None:
            messages = feed.filter_newer_messages(messages, self._versions.read())
        batches = split_into_batches(messages, "arrived_at", n_batches)
        for batch_no, batch in enumerate(
            batches, start=0 if last_batch_no is None else last_batch_no + 1
        ):
            self.apply(batch_no, batch, model)

    def read(self) -> DataFrame:
        """Return the predictions. Tombstones stay in storage so older versions cannot undo a delete."""
        return self._versions.read().filter(F.col("confidence").isNotNull())
