"""Streaming jobs that preprocess incoming text: cleaning and incremental IDF updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stargauge.errors import StargaugeError
from stargauge.execution import cached
from stargauge.jobs import ingest
from stargauge.operators.cleaning import TextCleaner, cleaned_text
from stargauge.operators.features import (
    active_buckets,
    hash_terms,
    idf_table,
    idf_weight,
)
from stargauge.operators.grouping import deduplicate_by_key
from stargauge.sources.jsonl import number_lines, read_text_stream
from stargauge.sources.storage import Scratch
from stargauge.sources.versioned import VersionedFolder
from stargauge.streaming.runner import StreamJob

_CLEANED_COLUMNS = ("line_id", "folder", "review_id", "stars", "feat_review_body")
_CLEANED_SCHEMA = """line_id bigint, file_name string, line_no bigint, reason string, line string,
    folder string, review_id bigint, stars string, feat_review_body string, outcome string"""


def _clean(lines_df: DataFrame, cleaner: TextCleaner) -> DataFrame:
    return ingest.parse_and_route_lines(lines_df, cleaner).select(
        *ingest.QUARANTINE_COLUMNS,
        "folder",
        "review_id",
        "stars",
        cleaned_text(),
        "outcome",
    )


def _split_outcomes(df: DataFrame) -> ingest.IngestResult:
    return ingest.IngestResult(
        ingest.accepted(df).select(*_CLEANED_COLUMNS), ingest.get_quarantined_lines(df)
    )


class CleanedLines(StreamJob):
    """Parses and cleans incoming lines into one table of accepted reviews and quarantined lines."""

    def start(self, lines_df: DataFrame, cleaner: TextCleaner) -> StreamingQuery:
        """Start processing a stream of line table rows."""
        return self._start_appending(_clean(lines_df, cleaner), "outcome")

    def read(self) -> ingest.IngestResult:
        """Read the accepted reviews and quarantined lines written so far."""
        return _split_outcomes(self._read_appended(_CLEANED_SCHEMA))


class CleanedFiles(StreamJob):
    """Like :class:`CleanedLines`, but for raw JSON Lines files whose lines are not yet numbered."""

    # Size of the line ID range reserved for each batch.
    _IDS_PER_BATCH = 1 << 38

    def start(
        self, landing_dir: str, cleaner: TextCleaner, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Start ingesting from a landing folder. Files must be fully written before they are moved in."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._batches().find(batch_id):
                line_id = F.col("line_id") + batch_id * self._IDS_PER_BATCH
                with Scratch(self.spark):
                    lines_df = number_lines(batch_df, files_per_batch).withColumn(
                        "line_id", line_id
                    )
                    self._batches().write(batch_id, _clean(lines_df, cleaner))

        return self._start(
            read_text_stream(
                self.spark, landing_dir, files_per_batch
            ).writeStream.foreachBatch(append_batch)
        )

    def read(self) -> ingest.IngestResult:
        """Read the accepted reviews and quarantined lines written so far."""
        return _split_outcomes(self._batches().history())

    def _batches(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.table_path, _CLEANED_SCHEMA)


class IncrementalIdf(StreamJob):
    """Counts each new message as a document and publishes the updated IDF after every batch."""

    SCHEMA = "bucket int, n_docs bigint, doc_freq bigint, idf double"

    # Sentinel bucket added to every document, so one streaming aggregation also yields the document count.
    _ALL_DOCUMENTS = -1

    def start(
        self,
        messages_df: DataFrame,
        base_df: DataFrame,
        cleaner: TextCleaner,
        width: int,
    ) -> StreamingQuery:
        """Start consuming the feed. The tokenized rows of ``base_df`` are counted on the first start only."""
        folder = VersionedFolder(self.spark, self.table_path, self.SCHEMA)
        if not folder.latest():
            with cached(base_df.select("words")) as documents_df:
                folder.publish(idf_table(documents_df, width, documents_df.count()))
        elif folder.current().count() != width:
            raise StargaugeError(
                f"the counts in {self.location} are not of width {width}"
            )
        initial_idf_df = folder.read([folder.find(0)])

        def publish_idf(counts_df: DataFrame, _batch_id: int) -> None:
            with cached(counts_df):
                n_docs = F.col("n_docs") + (
                    counts_df.agg(F.max("count")).first()[0] or 0
                )
                doc_freq = F.col("doc_freq") + F.zeroifnull("count")
                folder.publish(
                    initial_idf_df.join(counts_df, "bucket", "left").select(
                        "bucket",
                        n_docs.alias("n_docs"),
                        doc_freq.alias("doc_freq"),
                        idf_weight(n_docs, doc_freq).alias("idf"),
                    )
                )

        buckets = F.array_append(active_buckets(), self._ALL_DOCUMENTS).alias("buckets")
        message_buckets_df = hash_terms(cleaner.tokenize(messages_df), width).select(
            "message_id", buckets
        )
        counts_df = (
            deduplicate_by_key(message_buckets_df, "message_id")
            .select(F.explode("buckets").alias("bucket"))
            .groupBy("bucket")
            .count()
        )
        return self._start(
            counts_df.writeStream.outputMode("complete").foreachBatch(publish_idf)
        )

    def read(self) -> DataFrame:
        """Read the latest published IDF table."""
        return VersionedFolder(self.spark, self.table_path, self.SCHEMA).current()
