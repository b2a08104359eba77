"""Shared training utilities for text classifiers: bounded, deduplicated sampling and logistic regression."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    flatten_list_array,
    matrix_to_list_array,
    iter_text_slices,
    sanitize_text,
)
from stargauge.llm.signatures import MinHash
from stargauge.operators.splits import draw_sample
from stargauge.sources.storage import materialize

_SKETCH_HASHES = 16


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids and return the full ``text``, its hash ``key`` and ``label``.

    Null labels and labels outside [0, 1] are ignored. Multiple labels for the same id or text are averaged.
    Near-duplicates are reduced to one text so that heavily duplicated content does not dominate training.
    The sample is deterministic and independent of row order and partitioning.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")
    )
    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    valid_labels = (
        valid_labels.filter("label BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = materialize(
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = draw_sample(valid_labels, "doc_id", max_rows, valid_labels.count())
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "key", F.xxhash64("text")
    )
    sample = materialize(
        sample.groupBy("key", "text").agg(F.avg("label").alias("label"))
    )
    return sample.join(
        F.broadcast(_find_near_duplicate_keys(sample)), "key", "left_anti"
    )


def _find_near_duplicate_keys(sample: DataFrame) -> DataFrame:
    """Return the keys of sampled texts that share most of their MinHash values with lower-keyed texts."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash()
        for batch in iter_text_slices(batches):
            minima = minhash.minima(minhash.hashed_sets(batch["text"]), _SKETCH_HASHES)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "minima": matrix_to_list_array(minima.astype(np.int64)),
                }
            )

    sketches = (
        sample.mapInArrow(compute_sketches, "key long, minima array<long>")
        .toArrow()
        .sort_by("key")
    )
    n_new_hashes = np.zeros(len(sketches), int)
    for hashes in (
        flatten_list_array(sketches["minima"])[1].reshape(-1, _SKETCH_HASHES).T
    ):
        n_new_hashes[np.unique(hashes, return_index=True)[1]] += 1
    duplicate_keys = np.asarray(sketches["key"])[2 * n_new_hashes < _SKETCH_HASHES]
    return sample.sparkSession.createDataFrame(pa.table({"key": duplicate_keys}))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class LogisticModel(NamedTuple):
    """Weights and intercept of a fitted logistic regression."""

    weights: np.ndarray
    intercept: float


def fit_logistic(sample: DataFrame, n_features: int, penalty: float) -> LogisticModel:
    """Fit a non-negative logistic regression to a bounded sample of ``key``, ``features`` and soft ``label``.

    ``penalty`` is the L2 regularization strength (the precision of a normal prior on each weight). Labels
    are smoothed towards 0.5, as in Platt scaling, so a single-class sample has a finite solution. An empty
    sample gives a model that predicts 0.5. Rows are summed in key order to make the weights reproducible.
    """
    sample = materialize(sample.select("key", "features", "label"))
    n_rows = sample.count()
    if not n_rows:
        return LogisticModel(np.zeros(n_features), 0.0)
    smoothed_label = (F.col("label") * n_rows + 0.5) / (n_rows + 1)
    df = sample.coalesce(1).sortWithinPartitions("key")
    df = df.select(
        "features",
        F.posexplode(F.array(1 - smoothed_label, smoothed_label)).alias(
            "label", "weight"
        ),
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=penalty / n_rows,
        standardization=False,
        maxIter=60,
        lowerBoundsOnCoefficients=Matrices.dense(1, n_features, np.zeros(n_features)),
    ).fit(df)
    return LogisticModel(model.coefficients.toArray(), model.intercept)
