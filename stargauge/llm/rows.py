"""Helpers to number, drop and replicate rows of any schema without moving them to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.execution import create_local_df
from stargauge.sources.storage import materialize

# Maximum size of a broadcast hash table, and the estimated size of an entry with a few numeric columns.
BROADCAST_BYTES = 128 << 20
_ROW_BYTES = 128

# Number of low bits that monotonically_increasing_id uses for the row position within a partition.
_POSITION_BITS = 33


def fits_broadcast(n_rows: int, extra_bytes: int = 0) -> bool:
    """Return whether rows with a few numeric columns plus up to ``extra_bytes`` each can be broadcast."""
    return n_rows * (_ROW_BYTES + extra_bytes) <= BROADCAST_BYTES


def with_join_hint(df: DataFrame, n_rows: int, extra_bytes: int = 0) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, otherwise a shuffle hash join.

    Broadcasting avoids shuffling the text side of the join; a shuffle hash join at least avoids sorting it.
    """
    return (
        F.broadcast(df)
        if fits_broadcast(n_rows, extra_bytes)
        else df.hint("shuffle_hash")
    )


def field(df: DataFrame, name: str) -> str:
    """Return a column's name and type as DDL, for the output schema of a task that passes it through."""
    return f"{name} {df.schema[name].dataType.simpleString()}"


def packed(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all columns into the ``row`` struct so their names cannot collide with the added ``temp_cols``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_rows(
    df: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, which replace fields with the same name."""
    extra_cols = extra_cols or {}
    replaced_names = {name.lower() for name in extra_cols}
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    columns = {name: F.col("row")[name] for name in fields} | dict(extra_cols)
    return df.select(*(value.alias(name) for name, value in columns.items()))


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times and unpack its ``row`` struct into columns."""
    return unpack_rows(
        df.select("row", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in ``order_by`` order and also return the row count.

    Ties are broken arbitrarily. Range partitions are sorted in parallel and written to shared storage, so
    the numbering survives executor loss. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(packed(sorted_df, place=F.monotonically_increasing_id()))
    materialized = materialized.withColumn(
        "part", F.shiftright("place", _POSITION_BITS)
    )
    partition_sizes = dict(sorted(materialized.groupBy("part").count().collect()))
    offsets = [
        {
            "part": partition_id,
            "shift": first_row_number - (partition_id << _POSITION_BITS),
        }
        for partition_id, first_row_number in zip(
            partition_sizes, accumulate(partition_sizes.values(), initial=0)
        )
    ]
    offsets = create_local_df(df.sparkSession, offsets, "part long, shift long")
    joined = materialized.join(F.broadcast(offsets), "part")
    return unpack_rows(joined, {output_col: F.col("place") + F.col("shift")}), sum(
        partition_sizes.values()
    )


def replicate_documents(
    docs: DataFrame, doc_id: Column, content_hash: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate each document according to ``copy_counts``, dropping those with zero copies.

    ``copy_counts`` has one row per (``doc_id``, ``content``) key, where ``content`` is the content hash.
    It gives the number of input rows with that key (``n_rows``) and the number to output (``copies``).
    """
    changes = materialize(copy_counts.filter("n_rows != 1 OR copies != 1"))
    n_changes, n_duplicate_keys = changes.agg(
        F.count("*"), F.count_if(F.col("n_rows") > 1)
    ).first()
    join_condition = F.col("own_id").eqNullSafe(F.col("doc_id")) & (
        F.col("own_content") == F.col("content")
    )
    df = packed(docs, own_id=doc_id, own_content=content_hash)
    df = df.join(with_join_hint(changes, n_changes), join_condition, "left").fillna(
        {"n_rows": 1, "copies": 1}
    )
    if n_duplicate_keys:
        deduplicated = df.filter("n_rows > 1").dropDuplicates(["own_id", "own_content"])
        df = df.filter("n_rows = 1").unionByName(deduplicated)
    return repeat_rows(df, F.col("copies"))
