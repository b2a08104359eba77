"""Build examples and features from the raw lines of the training and test splits."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.fingerprints import fingerprint, validate_fingerprint
from stargauge.functions.ratings import is_valid_rating
from stargauge.jobs import ingest
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.cleaning import TextCleaner, has_words
from stargauge.operators.features import AUTO_WIDTH, FeatureSpace
from stargauge.operators.labels import label_column
from stargauge.operators.splits import filter_split
from stargauge.operators.training import TrainingSet
from stargauge.sources.jsonl import RECORD, parse_lines
from stargauge.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)

SPLITS = ("train", "test")
INVALID_RATING = "invalid_rating"

_POOL_SCHEMA = """line_id bigint, file_name string, line_no bigint, kind string, reason string,
    line string, review_id bigint, stars string, words array<string>, cleaner string,
    outcome string, model_set string"""


@dataclass(frozen=True)
class CleanedPool:
    """Both splits after parsing and cleaning, as read back from storage.

    Attributes:
        examples: ``model_set``, ``line_id``, ``review_id``, ``stars`` and ``words``.
        quarantined: bad lines and records without a valid rating, with file and line number.
        n_records: record count per split before filtering.
    """

    cleaner: TextCleaner
    examples: DataFrame
    quarantined: DataFrame
    n_records: Mapping[str, int]


@dataclass(frozen=True)
class EncodedSplits:
    """A cleaned pool with a feature space for each split. Both use the training split's feature width."""

    pool: CleanedPool
    train_space: FeatureSpace
    test_space: FeatureSpace

    def features(self) -> DataFrame:
        """Return all examples with ``label`` and ``features`` columns."""
        train = self.train_space.encode(filter_split(self.pool.examples, "train"))
        return train.unionByName(
            self.test_space.encode(filter_split(self.pool.examples, "test"))
        )

    def training_set(self) -> TrainingSet:
        """Return the training split, encoded for model fitting."""
        train = filter_split(self.pool.examples, "train")
        return TrainingSet.encode(train, self.pool.cleaner, self.train_space)

    def test_examples(self) -> DataFrame:
        """Return the test examples with a ``label`` column from the test feature space."""
        return filter_split(self.pool.examples, "test").withColumn(
            "label", label_column(self.test_space.labels)
        )

    def for_test(self, model: TextClassifier) -> TextClassifier:
        """Return a copy of ``model`` that uses the IDF of the test feature space."""
        return replace(model, idf=self.test_space.idf)


def clean_pool(
    lines: DataFrame, cleaner: TextCleaner, location: str, read_cache: bool = False
) -> CleanedPool:
    """Parse and clean a line table's ``train`` and ``test`` folders in one pass, and publish them.

    With ``read_cache``, a complete cached pool is reused without reading ``lines``.
    A cache built with different cleaner settings is rejected.
    """
    folder = VersionedFolder(lines.sparkSession, location, _POOL_SCHEMA)
    cleaner_hash = fingerprint(cleaner.settings())
    if read_cache and folder.latest():
        table = folder.current()
        validate_fingerprint(
            (row.cleaner for row in table.select("cleaner").take(1)),
            cleaner_hash,
            location,
        )
    else:
        split_lines = lines.filter(F.col("folder").isin(*SPLITS)).withColumnRenamed(
            "folder", "model_set"
        )
        parsed = parse_lines(
            split_lines, ["review_id", "stars", *cleaner.input_columns]
        )
        bad_rating_reason = F.when(is_valid_rating(), None).otherwise(INVALID_RATING)
        routed = ingest.with_outcome(
            parsed, F.coalesce(ingest.bad_line_reason(), bad_rating_reason)
        )
        routed = (
            cleaner.with_words(routed)
            .drop(*cleaner.input_columns)
            .withColumn("cleaner", F.lit(cleaner_hash))
        )
        table = folder.publish(routed, ["outcome", "model_set"])
    count_exprs = [
        F.count_if(F.col("model_set") == split).alias(split) for split in SPLITS
    ]
    n_records = table.filter(F.col("kind") == RECORD).agg(*count_exprs).first().asDict()
    log.info("%(train)d training records, %(test)d test records", n_records)
    examples = ingest.accepted(table).filter(has_words())
    return CleanedPool(
        cleaner,
        examples.select("model_set", "line_id", "review_id", "stars", "words"),
        ingest.quarantined(table).select("model_set", *ingest.QUARANTINE_COLUMNS),
        n_records,
    )


def encode_splits(
    pool: CleanedPool, width: int = AUTO_WIDTH, refit_on_test: bool = True
) -> EncodedSplits:
    """Fit the feature spaces for the training and test splits.

    With ``refit_on_test``, the test split gets its own label order and IDF. Its labels then match
    the network's outputs only if ratings rank the same in both splits; a mismatch logs a warning.
    Without it, the training feature space is used for both splits, as it would be at inference time.
    """
    train_space = FeatureSpace.fit(filter_split(pool.examples, "train"), width)
    log.info("feature width %d", train_space.width)
    test = filter_split(pool.examples, "test")
    if refit_on_test and train_space.width:
        test_space = FeatureSpace.fit(test, train_space.width)
    else:
        test_space = replace(train_space, n_examples=test.count())
    if test_space.labels != train_space.labels:
        log.warning(
            "label orders differ: %s in training, %s in test; equal labels are not equal ratings",
            train_space.labels,
            test_space.labels,
        )
    return EncodedSplits(pool, train_space, test_space)


def compute_accuracy(scored: DataFrame) -> float | None:
    """Return the fraction of rows where ``prediction`` equals ``label``, or ``None`` for empty input."""
    return scored.agg(F.avg(F.expr("prediction <=> label").cast("double"))).first()[0]
