"""Access to the tables of a review dataset."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators.classifier import TextClassifier
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.splits import (
    stack_splits,
    stage_examples,
    cast_stars_to_string,
)
from stargauge.sources.models import get_model
from stargauge.sources.tables import read_table, read_text_table


@dataclass(frozen=True)
class Dataset:
    """Lazy accessor for the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return read_table(self.spark, self.data_dir, name)

    def text_table(self, name: str) -> DataFrame:
        """Read a table for downstream text parsing or cleaning."""
        return read_text_table(self.spark, self.data_dir, name)

    @cached_property
    def cleaner(self) -> TextCleaner:
        """The text cleaner configured with the dataset's English stop words."""
        return TextCleaner.from_table(self.table("stop_words"))

    def reviews(self, split: str) -> DataFrame:
        """Read the raw reviews of the ``train`` or ``test`` split, with ratings cast to string."""
        return cast_stars_to_string(self.text_table(f"reviews_{split}"))

    def pool(self) -> DataFrame:
        """Union the raw reviews of both splits, with the split name in ``model_set``."""
        return stack_splits(train=self.reviews("train"), test=self.reviews("test"))

    def examples(self, split: str) -> DataFrame:
        """Return a split's cleaned examples for single-pass use."""
        return self.cleaner.examples(self.reviews(split))

    def staged_examples(self, split: str, *extra_columns: str) -> DataFrame:
        """Clean and stage a split's examples for reuse across multiple passes."""
        return stage_examples(self.reviews(split), self.cleaner, *extra_columns)

    def lines(self) -> DataFrame:
        """Read the raw JSON lines from all folders."""
        return self.text_table("review_lines")

    def feed(self) -> DataFrame:
        """Read all messages in the review feed."""
        return self.text_table("review_feed")

    def model(self, name: str = "production") -> TextClassifier:
        """Load a saved model, raising an error if it is missing or invalid."""
        return get_model(self.table("saved_models"), name, self.cleaner)
