"""Distributed perceptron training, using Spark ML when the dense data is small and sparse rows otherwise."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from numpy.typing import ArrayLike
from pyspark import RDD
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.errors import TrainingError
from stargauge.execution import cached
from stargauge.fingerprints import fingerprint
from stargauge.functions.randomness import SEED
from stargauge.operators import lbfgs
from stargauge.operators.architectures import Architecture, compact
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.features import AUTO_WIDTH, FeatureSpace
from stargauge.operators.network import Network
from stargauge.operators.spark_ml import initialize_network
from stargauge.operators.sparse_training import mean_loss_and_gradient, pack_examples
from stargauge.settings import DENSE_TRAINING_BYTES, TRAINING_PARTITIONS

# Number of rows that Spark ML stacks into one matrix.
BLOCK_SIZE = 128

# Spark aggregates the gradients of this many partitions without an extra shuffle in each iteration.
MIN_PARTITIONS = 5
# Spark ML caches its input as dense matrices.
_DENSE_BYTES_PER_PARTITION = 128 << 20


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Labelled feature vectors, with the preprocessing state needed to build a text classifier.

    Spark ML's result depends on how the rows are partitioned. ``features`` is therefore repartitioned into
    ``partitions`` partitions by row content alone, independent of the available cores and the input layout.
    """

    cleaner: TextCleaner
    space: FeatureSpace
    features: DataFrame
    n_examples: int
    partitions: int

    @classmethod
    def prepare(
        cls,
        examples: DataFrame,
        cleaner: TextCleaner,
        width: int = AUTO_WIDTH,
        label_col: str = "stars",
        n_partitions: int | None = None,
    ) -> "TrainingSet":
        """Fit label order, width and IDF on staged examples tokenised by ``cleaner``, then encode them."""
        return cls.encode(
            examples,
            cleaner,
            FeatureSpace.fit(examples, width, label_col),
            n_partitions,
        )

    @classmethod
    def encode(
        cls,
        examples: DataFrame,
        cleaner: TextCleaner,
        space: FeatureSpace,
        n_partitions: int | None = None,
    ) -> "TrainingSet":
        """Encode the examples that ``space`` was fitted on.

        ``n_partitions`` defaults to the session's ``spark.stargauge.trainingPartitions``. If that is unset,
        use one partition per 128 MB of dense rows, with a minimum of five.
        """
        partitions_by_size = math.ceil(
            space.n_examples * space.width * 8 / _DENSE_BYTES_PER_PARTITION
        )
        n_partitions = n_partitions or TRAINING_PARTITIONS.of(examples.sparkSession)
        n_partitions = n_partitions or max(MIN_PARTITIONS, partitions_by_size)
        features = _repartition_deterministically(
            space.encode(examples).select("label", "features"), n_partitions
        )
        return cls(cleaner, space, features, space.n_examples, n_partitions)

    @property
    def width(self) -> int:
        return self.space.width

    @property
    def stays_sparse(self) -> bool:
        """Whether the data exceeds the size limit for Spark ML's dense matrices."""
        return self.n_examples * self.width * 8 > DENSE_TRAINING_BYTES.of(
            self.features.sparkSession
        )

    def fingerprint(self) -> str:
        """Return a digest of the cleaner settings, label order, IDF and example count."""
        return fingerprint(
            self.cleaner.settings(), self.space.labels, self.space.idf, self.n_examples
        )

    def subset(self, examples: DataFrame, n_examples: int) -> "TrainingSet":
        """Encode a subset with the full set's label order and IDF, and a proportional partition count."""
        n_partitions = math.ceil(self.partitions * n_examples / self.n_examples)
        return replace(
            self.encode(examples, self.cleaner, self.space, n_partitions),
            n_examples=n_examples,
        )

    @contextmanager
    def reused(self) -> Iterator["TrainingSet"]:
        """Cache the encoded, repartitioned vectors for all fits inside the ``with`` block."""
        with cached(self._blocks if self.stays_sparse else self.features):
            yield self

    def fit(
        self,
        architecture: Architecture,
        start: ArrayLike | None = None,
        seed: int = SEED,
        block_size: int = BLOCK_SIZE,
    ) -> TextClassifier:
        """Train with L-BFGS on all examples, from the weights in ``start`` or seeded random weights."""
        if not self.n_examples:
            raise TrainingError("there are no examples to train on")
        architecture.check(self.features.sparkSession)
        fit_weights = self._fit_sparse if self.stays_sparse else self._fit_dense
        with self.reused():
            return self.classifier(
                architecture, fit_weights(architecture, start, seed, block_size)
            )

    def fit_compact(self) -> TextClassifier:
        """Train the compact rating network, the fixed architecture that experiments use for comparisons."""
        return self.fit(compact(self.width))

    def classifier(
        self, architecture: Architecture, weights: ArrayLike
    ) -> TextClassifier:
        """Build a text classifier from weights trained on these features."""
        network = Network(architecture.layers, np.asarray(weights))
        return TextClassifier(
            self.cleaner, self.space.labels, self.space.idf, network, self.partitions
        )

    @cached_property
    def _blocks(self) -> RDD:
        return pack_examples(self.features, self.n_examples, self.partitions)

    def _fit_dense(
        self,
        architecture: Architecture,
        start: ArrayLike | None,
        seed: int,
        block_size: int,
    ) -> np.ndarray:
        estimator = MultilayerPerceptronClassifier(
            layers=list(architecture.layers),
            maxIter=architecture.max_iter,
            seed=seed,
            blockSize=block_size,
        )
        if start is not None:
            estimator.setInitialWeights(Vectors.dense(start))
        return estimator.fit(self.features).weights.toArray()

    def _fit_sparse(
        self,
        architecture: Architecture,
        start: ArrayLike | None,
        seed: int,
        block_size: int,
    ) -> np.ndarray:
        """Train on sparse rows with the same initial weights, loss and steps as :meth:`_fit_dense`.

        Only floating-point rounding differs.
        """
        layers = architecture.layers
        if layers[0] != self.width or layers[-1] < len(self.space.labels):
            raise TrainingError(
                f"layers {layers} do not fit width {self.width} and the classes"
            )
        if start is None:
            start = initialize_network(
                self.features.sparkSession, layers, seed=seed
            ).weights.toArray()

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            return mean_loss_and_gradient(
                self._blocks, Network(layers, weights), block_size
            )

        return lbfgs.minimize(
            objective, np.asarray(start, float), architecture.max_iter
        )


def _repartition_deterministically(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort so that each row's partition and position depend only on the row values.

    Duplicate rows are counted first and then distributed round-robin to avoid partition skew.
    """
    count, salt = F.col("count"), F.col("turn")
    n_copies = F.floor(count / n_partitions) + (salt < count % n_partitions).cast("int")
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("digest", F.xxhash64(*df.columns))
        .withColumn(
            "turn",
            F.explode(F.sequence(F.lit(0), F.least(count, F.lit(n_partitions)) - 1)),
        )
        .repartitionById(
            n_partitions,
            ((F.pmod("digest", F.lit(n_partitions)) + salt) % n_partitions).cast("int"),
        )
        .sortWithinPartitions("digest")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), n_copies)))
        .select(*df.columns)
    )
