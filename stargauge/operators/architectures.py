"""Network architectures and their iteration limits, parameterised by the feature width."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import SparkSession

from stargauge.errors import TrainingError
from stargauge.functions.ratings import N_CLASSES
from stargauge.settings import MAX_WEIGHTS

FALLBACK_LAYER_SIZE = 10


@dataclass(frozen=True)
class Architecture:
    """Layer sizes, from input to output, of a network with sigmoid hidden layers and a softmax output."""

    layers: tuple[int, ...]
    max_iter: int

    @property
    def n_weights(self) -> int:
        """The number of weights and biases."""
        return sum(
            (n_inputs + 1) * n_outputs for n_inputs, n_outputs in pairwise(self.layers)
        )

    @property
    def usable(self) -> bool:
        """Whether every layer has at least one unit."""
        return min(self.layers) >= 1

    def check(self, spark: SparkSession) -> None:
        """Fail fast if a layer is empty or the network has too many weights."""
        if not self.usable:
            raise TrainingError(
                f"feature width {self.layers[0]} leaves {self.layers} a layer empty"
            )
        MAX_WEIGHTS.check(spark, self.n_weights, f"weights of layers {self.layers}")


def deep(width: int) -> Architecture:
    """Return an architecture with six hidden layers scaled to ``width``, which must be at least 10."""
    half = width // 2
    quarter = width // 4
    tenth = width // 10
    return Architecture(
        (width, half, quarter, tenth, quarter, half, tenth, N_CLASSES), max_iter=50
    )


def compact(width: int, n_classes: int = N_CLASSES) -> Architecture:
    """Return an architecture with two small, fixed-size hidden layers."""
    return Architecture((width, 7, 6, n_classes), max_iter=100)


def two_hidden(
    width: int, left: int = 0, right: int = 0, max_iter: int = 2
) -> Architecture:
    """Return the architecture for one search trial. If either hidden size is 0, both fall back to 10."""
    hidden_sizes = (
        (left, right) if left and right else (FALLBACK_LAYER_SIZE, FALLBACK_LAYER_SIZE)
    )
    return Architecture((width, *hidden_sizes, N_CLASSES), max_iter)


def linear(width: int) -> Architecture:
    """Return a baseline architecture with no hidden layers (multinomial logistic regression)."""
    return Architecture((width, N_CLASSES), max_iter=100)


NETWORK_PRESETS = {"deep": deep, "compact": compact, "two_hidden": two_hidden}
PRESETS = {**NETWORK_PRESETS, "linear": linear}
