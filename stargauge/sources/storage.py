"""Shared storage: work folders, materialized tables and file listings on any Hadoop file system."""

import logging
import re
import tempfile
import uuid
from collections.abc import Sequence
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stargauge.errors import StargaugeError
from stargauge.execution import quoted

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Track the work folders of the innermost active ``Scratch`` and the folder backing each materialized table.
_open_folders: ContextVar[set[str] | None] = ContextVar("open_folders", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class Scratch:
    """Context manager that deletes its work folders, including materialized tables, on exit or error.

    Only folders allocated by ``new_work_folder`` in this context are deleted. Those outside any context persist.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: set[str] = set()

    def __enter__(self) -> "Scratch":
        self._outer_folders = _open_folders.get()
        _open_folders.set(self._folders)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _open_folders.set(self._outer_folders)
        self.clear()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` materialized to outlive this context. The enclosing context, if any, takes ownership."""
        materialized_df = rows if rows in _table_folders else materialize(rows)
        retained_folders = self._folders & {_table_folders[materialized_df]}
        self._folders -= retained_folders
        if self._outer_folders is not None:
            self._outer_folders |= retained_folders
        return materialized_df

    def clear(self, but: DataFrame | None = None) -> None:
        """Delete this context's folders, except the one backing ``but``. Loops call this after each iteration."""
        folders_to_delete = self._folders - (
            set() if but is None else {_table_folders[but]}
        )
        self._folders -= folders_to_delete
        for folder in folders_to_delete:
            try:
                file_system, path = _resolve(self._spark, folder)
                file_system.delete(path, True)
            except Py4JError as error:
                log.warning("could not remove %s: %s", folder, error)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique work folder path under the session's shared checkpoint directory."""
    folder = (
        f"{_checkpoint_root(spark).rstrip('/')}/stargauge/{prefix}-{uuid.uuid4().hex}"
    )
    if (folders := _open_folders.get()) is not None:
        folders.add(folder)
    return folder


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows`` once, write the result to Parquet on shared storage, and read it back.

    This truncates the lineage in a way that survives executor loss, and later reads benefit from
    column and partition pruning.
    """
    path = new_work_folder(rows.sparkSession, "stage")
    rows.write.partitionBy(*partition_by).parquet(path)
    materialized_df = (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )
    _table_folders[materialized_df] = path
    return materialized_df


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that accepts files of any age. By default, Spark skips those over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _resolve(spark, location)
    file_system.createNewFile(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def is_local(spark: SparkSession, location: str) -> bool:
    """Return whether a location is on a local or mounted disk."""
    file_system, _ = _resolve(spark, location)
    return file_system.getUri().getScheme() == "file"


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise StargaugeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stargauge-"))
    return sc.getCheckpointDir()
