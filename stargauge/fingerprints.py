"""Fingerprints of a job's inputs, stored with its checkpoints so that only the same job can resume them."""

import hashlib
import json
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.errors import StaleStateError


def fingerprint(*parts: object) -> str:
    """Return a SHA-256 digest of JSON-serializable values and NumPy arrays."""

    def hash_array(values: np.ndarray) -> str:
        return hashlib.sha256(np.asarray(values, float).tobytes()).hexdigest()

    return hashlib.sha256(
        json.dumps(parts, sort_keys=True, default=hash_array).encode()
    ).hexdigest()


def compute_fingerprint(df: DataFrame) -> str:
    """Return a digest of all rows in a DataFrame, independent of row order and partitioning."""
    n_rows, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(28)"))
    ).first()
    return fingerprint(n_rows, str(hash_sum))


def validate_fingerprint(
    stored: Iterable[str | None], expected: str, location: str
) -> None:
    """Raise ``StaleStateError`` if any stored fingerprint differs from the expected one."""
    if any(actual != expected for actual in stored):
        raise StaleStateError(
            f"{location} was made from other data or settings; give a new location"
        )
