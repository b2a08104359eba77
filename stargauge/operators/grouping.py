"""Per-group operations that stay parallel under data skew."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.execution import get_shuffle_partitions
from stargauge.settings import PRE_DEDUPLICATE_STREAMS

Aggregate = Callable[[str], Column]

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 4096


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, with nulls sorting lowest.

    Columns named in ``aggregates`` are aggregated over all the key's rows instead. This uses an
    aggregation rather than a window, so each task shuffles at most one row per key.
    """
    aggregates = aggregates or {}
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest"),
            *(aggregate(name).alias(name) for name, aggregate in aggregates.items()),
        )
        .select(
            *(f"latest.{name}" if name in value_cols else name for name in df.columns)
        )
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on ``key``, which must not be null.

    In batch mode, Spark deduplicates map-side before the shuffle. In streaming mode it would send all
    duplicates of a row to one task, so each Arrow batch is deduplicated first unless the session disables it.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    if df.isStreaming and PRE_DEDUPLICATE_STREAMS.of(df.sparkSession):
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([key])


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def with_quantile_blocks(df: DataFrame, order_col: str) -> DataFrame:
    """Add a ``block`` column that bins a numeric column into ascending, roughly equal-sized quantile ranges."""
    n_blocks = min(_BLOCKS_PER_PARTITION * get_shuffle_partitions(df), _MAX_BLOCKS)
    quantiles = df.approxQuantile(
        order_col, [k / n_blocks for k in range(1, n_blocks)], 0.25 / n_blocks
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol="block").transform(
        df
    )


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Replace columns with their running sum, minimum or maximum per key, ordered by ``order_col``.

    Partitioning the window by the keys alone would put a whole group into one task, so it is also
    partitioned by ``block``, and each block starts with a seed row aggregating all preceding blocks.
    ``block`` must be non-decreasing in ``order_col``, which must be unique per key and not null.
    """
    block_aggregates = df.groupBy(*keys, "block").agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = block_aggregates.withColumns(
        {
            name: aggregate(name).over(preceding_window)
            for name, aggregate in aggregates.items()
        }
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(F.asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate(name).over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(F.col(order_col).isNotNull())
    )
