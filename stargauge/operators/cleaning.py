"""Text cleaning: tokenize raw rows and filter out those that cannot be classified."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.execution import collect_bounded, evaluate_once
from stargauge.functions import text
from stargauge.functions.contractions import expand_contractions
from stargauge.functions.ratings import is_valid_rating


def has_words() -> Column:
    """Return whether a tokenized row has at least one token."""
    return F.size("words") > 0


def cleaned_text() -> Column:
    """Join a row's tokens with single spaces."""
    return F.array_join("words", " ").alias("feat_review_body")


@dataclass(frozen=True)
class TextCleaner:
    """A text preprocessor configured with input columns, stop words and a language filter.

    A row's *tokens* are its lower-cased runs of ASCII letters that are not stop words. A row is
    *retained* if it matches the language and has a token, and is an *example* if it also has a valid
    rating. All transformations are row-wise and support both batch and streaming DataFrames.

    Attributes:
        title_col: an optional column to prepend to the text.
        language_col: the column with the language tag; ``None`` disables the language filter.
        full_contractions: expand all contractions first, not only a plain ``n't``.
    """

    stop_words: frozenset[str] = text.ENGLISH_STOP_WORDS
    text_col: str = "review_body"
    title_col: str | None = None
    language_col: str | None = "language"
    language: str = "en"
    full_contractions: bool = False

    @classmethod
    def from_table(
        cls, stop_words_df: DataFrame, language: str = "en"
    ) -> "TextCleaner":
        """Create a cleaner for one language from a ``(word, language)`` table of stop words."""
        words_df = (
            stop_words_df.filter(F.col("language") == language)
            .select("word")
            .distinct()
        )
        rows = collect_bounded(words_df, "stop words")
        return cls(frozenset(row.word for row in rows), language=language)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "TextCleaner":
        """Create a cleaner from the output of :meth:`settings`."""
        return cls(**{**settings, "stop_words": frozenset(settings["stop_words"])})

    def settings(self) -> dict[str, Any]:
        """Return the configuration as a serializable dict, to be stored with a model."""
        return {**asdict(self), "stop_words": sorted(self.stop_words)}

    def keeping(self, *words: str) -> "TextCleaner":
        """Return a copy of the cleaner with ``words`` removed from its stop words."""
        return replace(self, stop_words=self.stop_words - set(words))

    def with_title(self, title_col: str = "review_title") -> "TextCleaner":
        """Return a copy of the cleaner that prepends the title to the text."""
        return replace(self, title_col=title_col)

    @property
    def input_columns(self) -> list[str]:
        """The columns that the cleaner reads."""
        return [
            name for name in (self.title_col, self.text_col, self.language_col) if name
        ]

    def source_text(self) -> Column:
        """Return the input text, with the title prepended and contractions expanded if configured."""
        source = F.col(self.text_col)
        if self.title_col:
            source = text.join_title_and_body(self.title_col, source)
        return expand_contractions(source) if self.full_contractions else source

    def in_language(self) -> Column:
        """Return whether a row's language tag exactly matches the configured language."""
        return (
            F.col(self.language_col) == self.language
            if self.language_col
            else F.lit(True)
        )

    def with_words(self, df: DataFrame) -> DataFrame:
        """Add ``words`` to every row: its tokens, or an empty array if :meth:`tokenize` would drop it."""
        source = F.when(self.in_language(), self.source_text())
        return df.withColumn("words", text.split_words(source)).withColumn(
            "words", evaluate_once(text.drop_stop_words("words", self.stop_words))
        )

    def tokenize(self, df: DataFrame) -> DataFrame:
        """Add the tokens as ``words``, dropping rows that fail the language filter or have no tokens."""
        return self.with_words(df.filter(self.in_language())).filter(has_words())

    def examples(self, reviews_df: DataFrame) -> DataFrame:
        """Return the retained reviews that have a valid rating, with ``words`` and ``stars`` as a string."""
        rated_df = reviews_df.filter(is_valid_rating()).withColumn(
            "stars", F.col("stars").cast("string")
        )
        return self.tokenize(rated_df)

    def clean(self, df: DataFrame) -> DataFrame:
        """Return the retained rows with their cleaned text in ``feat_review_body``."""
        return (
            self.tokenize(df)
            .withColumn("feat_review_body", cleaned_text())
            .drop("words")
        )

    def trace(self, df: DataFrame) -> DataFrame:
        """Add a column with the output of each cleaning step, for auditing."""
        return (
            df.withColumn("negation_expanded", text.expand_negation(self.source_text()))
            .withColumn("letters_only", text.replace_non_letters("negation_expanded"))
            .withColumn("lowered", F.lower("letters_only"))
            .withColumn(
                "stop_words_removed",
                text.remove_stop_words_from_text("lowered", self.stop_words),
            )
            .withColumn("collapsed", text.collapse_whitespace("stop_words_removed"))
            .withColumn("feat_review_body", F.trim("collapsed"))
        )
