"""Exact mean loss and gradient of a classifier over a DataFrame, for small controlled updates.

Spark ML's solvers average over blocks of rows, so their steps depend on how the data is
partitioned. Summing over individual rows avoids this.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.execution import cached
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.features import hash_terms
from stargauge.operators.labels import class_index
from stargauge.operators.network import SparseRows

STEP_SIZE = 0.2


@dataclass(frozen=True, eq=False)
class LossGradient:
    """The mean cross-entropy over a set of examples, and its gradient with respect to the weights."""

    n_examples: int
    loss: float
    gradient: np.ndarray


def prepare_descent_inputs(examples_df: DataFrame, model: TextClassifier) -> DataFrame:
    """Return the class index and hashed term counts of each example whose rating is a model label."""
    known_label_df = examples_df.filter(F.col("stars").isin(*model.labels))
    return (
        hash_terms(known_label_df, model.width)
        .select(
            class_index(model.labels).alias("class_no"), F.unwrap_udt("tf").alias("tf")
        )
        .select("class_no", "tf.indices", "tf.values")
    )


def compute_loss_and_gradient(
    inputs_df: DataFrame, model: TextClassifier
) -> LossGradient | None:
    """Compute the mean loss and gradient in one pass, or return ``None`` if there are no examples.

    ``inputs_df`` is the output of :func:`prepare_descent_inputs`. Each task emits partial sums, which
    are added element-wise in a shuffle. The size of the collected result depends only on the
    network, not on the number of tasks.
    """
    network, idf = model.network, model.idf

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 + len(network.weights))
        for batch in batches:
            features = SparseRows.weigh(batch["indices"], batch["values"], idf)
            loss, gradient = network.loss_and_gradient(
                features, batch["class_no"].to_numpy()
            )
            totals += np.concatenate([[batch.num_rows, loss], gradient])
        if totals[0]:
            yield pa.record_batch({"position": np.arange(len(totals)), "total": totals})

    totals_table = (
        inputs_df.mapInArrow(sum_partition, "position bigint, total double")
        .groupBy("position")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    if not totals_table.num_rows:
        return None
    totals = totals_table.sort_by("position")["total"].to_numpy()
    return LossGradient(
        int(totals[0]), float(totals[1] / totals[0]), totals[2:] / totals[0]
    )


def apply_gradient_step(
    model: TextClassifier, gradient: np.ndarray, step_size: float = STEP_SIZE
) -> TextClassifier:
    """Return the classifier after one step of gradient descent."""
    return model.with_weights(model.network.weights - step_size * gradient)


def run_gradient_descent(
    examples_df: DataFrame,
    model: TextClassifier,
    n_steps: int,
    step_size: float = STEP_SIZE,
) -> TextClassifier:
    """Return the classifier after ``n_steps`` steps of full-batch gradient descent."""
    with cached(prepare_descent_inputs(examples_df, model)) as inputs_df:
        for _ in range(n_steps):
            if loss_gradient := compute_loss_and_gradient(inputs_df, model):
                model = apply_gradient_step(model, loss_gradient.gradient, step_size)
    return model
