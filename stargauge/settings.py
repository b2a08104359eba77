"""Library-specific Spark settings, configured with ``--conf spark.stargauge.NAME=VALUE``.

The limits bound the state that every task holds in memory. Exceeding one raises an error; data is never truncated.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession

from stargauge.errors import SizeLimitError


class Setting(NamedTuple):
    """An integer Spark setting and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value for this setting, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))

    def check(self, spark: SparkSession, size: int, description: str) -> None:
        """Raise ``SizeLimitError`` if ``size`` exceeds this limit."""
        if size > self.of(spark):
            raise SizeLimitError(
                f"{description}: more than {self.of(spark)}; raise {self.key} if memory allows"
            )


# Each task needs 8 bytes per weight, and the optimiser needs about twenty times that.
MAX_WEIGHTS = Setting("spark.stargauge.maxWeights", 50_000_000)
MAX_WIDTH = Setting("spark.stargauge.maxWidth", 1 << 24)

# Maximum number of distinct stop words, classes, or trials per hyperparameter search.
MAX_LIST_ITEMS = Setting("spark.stargauge.maxListItems", 100_000)

# Number of partitions for the training data; 0 derives it from the data size.
TRAINING_PARTITIONS = Setting("spark.stargauge.trainingPartitions", 0)

# Maximum size in bytes of one fit's training data as dense matrices. Larger training sets stay sparse.
DENSE_TRAINING_BYTES = Setting("spark.stargauge.denseTrainingBytes", 48 << 20)

# Set to 0 to deduplicate streams only in the state store, which saves a pass if no row is heavily duplicated.
PRE_DEDUPLICATE_STREAMS = Setting("spark.stargauge.thinStreamCopies", 1)
