"""Deterministic hash-based sampling. Results depend on a row's values, never on its partition or position."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 1234
N_FOLDS = 5


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined by the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def assign_fold(tokens: Column | str, n_folds: int = N_FOLDS) -> Column:
    """Assign a fold by hashing the tokens. Duplicate texts share a fold, which prevents leakage across folds."""
    digest = F.md5(F.array_join(tokens, " "))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_folds).cast(
        "int"
    )
