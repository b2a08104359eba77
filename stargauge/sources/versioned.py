"""Versioned Parquet outputs with atomic commits.

Every write goes to a new numbered subfolder, which is committed only once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten or deleted, so a failed job leaves the last committed output intact.
"""

import logging
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stargauge.errors import StargaugeError
from stargauge.execution import create_local_df, quoted
from stargauge.sources.storage import list_paths

log = logging.getLogger(__name__)

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION_PATH = re.compile(r".*/v(-?\d+)_\w+")


class Version(NamedTuple):
    """The number and path of one table in a versioned folder."""

    number: int
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered Parquet tables: versions of one output, or the steps of one job.

    Providing ``schema`` skips schema inference and allows reading a folder that is still empty.
    """

    spark: SparkSession
    location: str
    schema: str | None = None

    def newest_first(self, below: float = math.inf) -> Iterator[Version]:
        """Yield committed versions before version ``below``, newest first, checking success markers lazily."""
        matches = map(
            _VERSION_PATH.fullmatch, list_paths(self.spark, f"{self.location}/v*")
        )
        attempts = sorted(
            (Version(int(match[1]), match[0]) for match in matches if match),
            reverse=True,
        )
        for number, candidates in groupby(attempts, key=lambda attempt: attempt.number):
            if number < below:
                committed = (
                    attempt
                    for attempt in candidates
                    if list_paths(self.spark, f"{attempt.path}/_SUCCESS")
                )
                yield from islice(committed, 1)

    def latest(self, below: float = math.inf) -> Version | None:
        """Return the latest committed version before version ``below``, or ``None``."""
        return next(self.newest_first(below), None)

    def find(self, number: int) -> Version | None:
        """Return the committed version with this number, or ``None``."""
        version = self.latest(below=number + 1)
        return version if version and version.number == number else None

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def write(
        self, number: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a version, then read it back and return it."""
        path = f"{self.location}/v{number:06d}_{uuid.uuid4().hex[:8]}"
        df.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(
            path
        )
        log.info("wrote %s", path)
        return _read(self.spark, [path], df.schema).select(*map(quoted, df.columns))

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write the next version, superseding the current one, then read it back and return it."""
        return self.write(self.next_number(), df, partition_by)

    def current_path(self) -> str:
        """Return the path of the latest committed version, which is immutable and readable as plain Parquet."""
        if latest := self.latest():
            return latest.path
        raise StargaugeError(f"no complete output in {self.location}")

    def current(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read(islice(self.newest_first(), 1))

    def history(self) -> DataFrame:
        """Read all committed versions into one DataFrame."""
        return self.read(self.newest_first())

    def read(self, versions: Iterable[Version]) -> DataFrame:
        """Read the given versions into one DataFrame."""
        paths = [version.path for version in versions]
        if paths:
            return _read(self.spark, paths, self.schema)
        if self.schema is None:
            raise FileNotFoundError(f"no complete output in {self.location}")
        return create_local_df(self.spark, [], self.schema)


class MergedTable:
    """A keyed merge-on-read table that is updated incrementally, one batch at a time.

    ``merge`` reduces its input to one row per key, and must give the same result regardless of how
    rows are batched. Each batch stores only its own changes, so its cost does not grow with the
    table; reads merge the latest snapshot with subsequent changes. Every ``compact_every`` batches
    the changes are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ) -> None:
        self._changes = VersionedFolder(spark, f"{location}/changes", schema)
        self._snapshots = VersionedFolder(spark, f"{location}/snapshots", schema)
        self._merge = merge
        self._compact_every = compact_every

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or ``None``."""
        latest_versions = filter(
            None, [self._snapshots.latest(), self._changes.latest()]
        )
        return max((version.number for version in latest_versions), default=None)

    def apply(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Merge a batch idempotently and return its stored changes."""
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id <= last_batch_id:
            if applied_version := self._changes.find(batch_id):
                return self._changes.read([applied_version])
            raise StargaugeError(
                f"batch {batch_id} cannot be applied after batch {last_batch_id}"
            )
        changes_df = self._changes.write(batch_id, self._merge(batch_df))
        if len(self._live_versions()) > self._compact_every:
            self._snapshots.write(batch_id, self.read())
        return changes_df

    def read(self) -> DataFrame:
        """Read the table with all applied batches merged."""
        return self._merge(self.unmerged())

    def unmerged(self, before: float = math.inf) -> DataFrame:
        """Read the rows stored prior to batch ``before`` without merging; keys may be duplicated."""
        return self._changes.read(self._live_versions(before))

    def _live_versions(self, before: float = math.inf) -> list[Version]:
        snapshot = self._snapshots.latest(before)
        changes = self._changes.newest_first(before)
        if snapshot is None:
            return list(changes)
        return [
            snapshot,
            *takewhile(lambda change: change.number > snapshot.number, changes),
        ]


def _read(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None
) -> DataFrame:
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(*paths)
