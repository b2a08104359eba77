import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from stargauge.execution import create_local_df
from stargauge.operators.grouping import (
    latest_per_key,
    running_aggregates,
    with_quantile_blocks,
)
from stargauge.operators.splits import split_into_batches, draw_sample


def test_latest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    values = [
        (1, None, 9, "unknown time"),
        (1, 5, 1, "older"),
        (1, 5, 2, None),
        (None, None, 0, "alone"),
    ]
    rows = [dict(zip(("key", "time", "id", "value"), row)) for row in values]
    df = create_local_df(spark, rows * 2, "key int, time int, id int, value string")
    assert set(latest_per_key(df, ["key"], ["time", "id"]).collect()) == set(values[2:])


def test_running_aggregates_split_hot_key_with_nearly_equal_sort_values(spark):
    rng = random.Random(2)
    hot_key_rows = [
        {"key": "hot", "at": 0.3 + k * 1e-12, "total": rng.randrange(9)}
        for k in range(3000)
    ]
    rows = [*hot_key_rows, {"key": None, "at": 0.9, "total": 4}]
    df = create_local_df(
        spark, rows, "key string, at double, total bigint"
    ).repartition(5)
    blocks_df = with_quantile_blocks(df.withColumn("peak", F.col("total")), "at")
    actual = (
        running_aggregates(blocks_df, ["key"], "at", {"total": F.sum, "peak": F.max})
        .orderBy("at")
        .collect()
    )
    values = [row["total"] for row in hot_key_rows]
    assert [row.total for row in actual] == [*accumulate(values), 4]
    assert [row.peak for row in actual] == [*accumulate(values, max), 4]
    assert max(Counter(row.block for row in actual).values()) < len(rows) / 10


def test_batches_cover_every_row_once_and_stay_balanced_with_outlier(spark):
    def collect_batches(df):
        return [
            sorted(row.id for row in batch_df.collect())
            for batch_df in split_into_batches(df, "id", 3)
        ]

    df = spark.range(9000).union(spark.range(-(10**15), 1 - 10**15))
    batches = collect_batches(df)
    assert sum(batches, []) == [
        -(10**15),
        *range(9000),
    ] and batches == collect_batches(df.repartition(7))
    assert len(batches) == 3 and all(2700 < len(batch) < 3300 for batch in batches)
    assert (
        collect_batches(spark.range(1)) == [[0]]
        and collect_batches(spark.range(0)) == []
    )


def test_sample_has_exact_size_and_is_uniform_and_order_independent(spark):
    def collect_sample_ids(df, size):
        return [row.id for row in draw_sample(df, "id", size, 50_000).collect()]

    df = spark.range(50_000)
    sampled_ids = collect_sample_ids(df, 2000)
    assert len(set(sampled_ids)) == 2000
    assert sampled_ids == collect_sample_ids(df.repartition(7), 2000)
    assert all(
        140 < count < 260
        for count in Counter(row_id // 5000 for row_id in sampled_ids).values()
    )
