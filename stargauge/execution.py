"""Spark execution helpers for caching, bounded collects and concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stargauge.settings import MAX_LIST_ITEMS

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_FITS = 5


def evaluate_once(expr: Column) -> Column:
    """Force Spark to evaluate an expensive expression only once per row.

    Predicate pushdown copies a derived column's whole expression into any filter on that column.
    Wrapping it in a generator blocks this, while filters on other columns are still pushed to the scan.
    """
    return F.explode(F.array(expr))


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return f"`{name.replace('`', '``')}`"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, unless it is already cached.

    Lost partitions are recomputed from lineage.
    """
    if rows.is_cached:
        yield rows
        return
    # Spill to disk: by default, an RDD drops partitions that do not fit in memory and recomputes them each pass.
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, description: str) -> list[Row]:
    """Collect model-sized state to the driver, or raise if it exceeds the session's row limit."""
    collected_rows = rows.limit(MAX_LIST_ITEMS.of(rows.sparkSession) + 1).collect()
    MAX_LIST_ITEMS.check(rows.sparkSession, len(collected_rows), description)
    return collected_rows


def broadcast_if_small(rows: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Add a broadcast hint if there are at most ``max_rows`` rows. Larger inputs are left to a shuffle join."""
    return F.broadcast(rows) if n_rows <= max_rows else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, which is assumed to be tuned for the data."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid launching Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = CONCURRENT_FITS,
) -> list[Result]:
    """Apply ``func`` to the items in a thread pool and return the results in input order.

    Iterative training leaves executors idle between iterations, so concurrent fits improve utilization.
    """
    pool = ThreadPoolExecutor(max_workers=parallelism)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
