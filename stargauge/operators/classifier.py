"""A fitted text classifier, and helpers for scoring with one or more models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.execution import evaluate_once
from stargauge.fingerprints import fingerprint
from stargauge.operators.cleaning import TextCleaner, has_words
from stargauge.operators.features import with_term_counts
from stargauge.operators.network import Network, SparseRows, to_list_array, softmax

_SCORE_TYPES = {
    "raw_scores": "array<double>",
    "probability": "array<double>",
    "prediction": "int",
    "predicted_stars": "string",
    "confidence": "double",
}


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """A fitted model for raw text, made up of a cleaner, label order, IDF weights and a network.

    Scoring adds ``raw_scores`` and ``probability`` in label order, ``prediction`` (the index of
    the most probable class, the first on ties), ``predicted_stars`` (its label) and ``confidence``
    (its probability). It requires no shuffle and supports streaming. ``training_partitions`` is the
    partition count needed to reproduce the fit, if known.
    """

    cleaner: TextCleaner
    labels: tuple[str, ...]
    idf: np.ndarray
    network: Network
    training_partitions: int | None = None

    @property
    def width(self) -> int:
        return len(self.idf)

    @property
    def output_classes(self) -> list[str | None]:
        """The class label of each output unit, or ``None`` for classes not seen in training."""
        return [*self.labels, *[None] * (self.network.layers[-1] - len(self.labels))]

    def fingerprint(self) -> str:
        """Return a digest of all state that affects the scores."""
        network = self.network
        return fingerprint(
            self.cleaner.settings(),
            self.labels,
            self.idf,
            network.layers,
            network.weights,
        )

    def with_weights(self, weights: ArrayLike) -> "TextClassifier":
        """Return a copy of the classifier with the given network weights."""
        return replace(self, network=Network(self.network.layers, np.asarray(weights)))

    def score(self, tokenized_df: DataFrame) -> DataFrame:
        """Score rows that already have a ``words`` column."""
        return with_scores(tokenized_df, [self]).select(
            *tokenized_df.columns, F.inline("scores")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Clean raw rows and score those that pass the cleaner's filters. No rating column is needed."""
        return self.score(self.cleaner.tokenize(df))

    def score_or_null(self, tokenized_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, but a row without tokens gets null scores."""
        masked_scores = {
            name: F.when(has_words(), F.col(name)) for name in _SCORE_TYPES
        }
        return self.score(tokenized_df).withColumns(masked_scores)


def with_scores(tokenized_df: DataFrame, models: Sequence[TextClassifier]) -> DataFrame:
    """Add ``scores``, an array with one struct of score columns per model, in a single pass."""
    hashed_df = tokenized_df
    for width in sorted({model.width for model in models}):
        hashed_df = with_term_counts(hashed_df, width)
    scores = [_score(model, F.unwrap_udt(f"tf_{model.width}")) for model in models]
    return hashed_df.select(
        *tokenized_df.columns, evaluate_once(F.array(*scores)).alias("scores")
    )


def _score(model: TextClassifier, term_counts: Column) -> Column:
    network = model.network
    idf = model.idf
    classes = model.output_classes

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _SCORE_TYPES.items())
    )
    def score(vectors: pa.Array) -> pa.Array:
        features = SparseRows.weigh(
            vectors.field("indices"), vectors.field("values"), idf
        )
        raw_scores = network.raw_scores(features)
        probability = softmax(raw_scores)
        prediction = pa.array(probability.argmax(axis=1), pa.int32())
        lengths = np.full(len(vectors), len(classes))
        columns = [
            to_list_array(raw_scores, lengths),
            to_list_array(probability, lengths),
            prediction,
            pa.array(classes, pa.string()).take(prediction),
            pa.array(probability.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(columns, list(_SCORE_TYPES))

    return score(term_counts)
