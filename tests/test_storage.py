from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stargauge.errors import StargaugeError
from stargauge.execution import run_concurrently, create_local_df
from stargauge.jobs.ingest import clean_with_cache
from stargauge.operators.cleaning import TextCleaner
from stargauge.sources.storage import (
    CHECKPOINT_SETTING,
    Scratch,
    materialize,
    new_work_folder,
)
from stargauge.sources.versioned import MergedTable, VersionedFolder
from tests import made_up

TOTALS_SCHEMA = "key int, total bigint"


def make_fake_cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_dirs_are_unique_and_under_shared_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    first = new_work_folder(session, "x")
    second = new_work_folder(session, "x")
    assert first.startswith("hdfs:///shared/stargauge/x-") and first != second


def test_cluster_session_never_falls_back_to_local_dir():
    with pytest.raises(StargaugeError, match=CHECKPOINT_SETTING):
        new_work_folder(make_fake_cluster_session({}), "x")


def test_local_session_creates_checkpoint_dir_if_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        Path(new_work_folder(session, "x")).parent
        == Path(new_work_folder(session, "y")).parent
    )
    assert Path(checkpoint_dirs[-1]).is_dir()


def test_scratch_deletes_only_its_own_unretained_tables(spark, new_work_folders):
    existing_df = materialize(spark.range(4))
    with Scratch(spark) as scratch:
        staged_dfs = run_concurrently(
            spark,
            materialize,
            [existing_df.filter("id < 2"), existing_df.filter("id = 3")],
        )
        retained_df = scratch.keep(staged_dfs[0].union(staged_dfs[1]))
        assert len(new_work_folders()) == 4
    assert (len(new_work_folders()), existing_df.count(), retained_df.count()) == (
        2,
        4,
        3,
    )


def test_outer_scratch_owns_retained_table_only_if_created_in_inner_scope(
    spark, new_work_folders
):
    existing_df = materialize(spark.range(4))
    with Scratch(spark):
        with Scratch(spark) as inner:
            inner_df = materialize(spark.range(2))
            assert (
                inner.keep(inner_df) is inner_df
                and inner.keep(existing_df) is existing_df
            )
        assert inner_df.count() == 2
    assert (len(new_work_folders()), existing_df.count()) == (1, 4)


def test_scratch_retains_only_latest_iteration_and_cleans_up_on_failure(
    spark, new_work_folders
):
    df = spark.range(3)
    with pytest.raises(PySparkException, match="lost"), Scratch(spark) as scratch:
        for _ in range(3):
            df = materialize(df.withColumn("id", F.col("id") + 1))
            scratch.clear(but=df)
            assert len(new_work_folders()) == 1
        materialize(df.filter(F.assert_true(F.col("id") < 5, "lost").isNull()))
    assert not new_work_folders()


def test_failed_write_preserves_current_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    folder.publish(spark.range(3))
    with pytest.raises(PySparkException, match="lost"):
        folder.publish(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "lost").isNull())
        )
    assert folder.current().count() == 3
    folder.publish(spark.range(5))
    assert (folder.current().count(), folder.history().count()) == (5, 8)


def test_version_listing_deduplicates_and_ignores_unrelated_dirs(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version_number in (2, 2, 1_000_000):
        folder.write(version_number, spark.range(1))
    spark.range(1).write.parquet(str(tmp_path / "various_notes"))
    assert [version.number for version in folder.newest_first()] == [1_000_000, 2]
    assert folder.find(2) and not folder.find(3)


def test_merged_table_applies_batches_idempotently_across_compactions(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = MergedTable(
        spark, str(tmp_path), TOTALS_SCHEMA, sum_by_key, compact_every=2
    )
    assert table.read().collect() == [] and table.last_batch() is None
    for batch_id in (-5, 1, 1, 2, 4, 2):
        rows = [{"key": 0, "total": 1}, {"key": batch_id, "total": 1}]
        table.apply(batch_id, create_local_df(spark, rows, TOTALS_SCHEMA))
    assert dict(table.read().collect()) == {0: 4, -5: 1, 1: 1, 2: 1, 4: 1}
    assert dict(sum_by_key(table.unmerged(before=2)).collect()) == {0: 2, -5: 1, 1: 1}
    assert len({Path(name).parent for name in table.unmerged().inputFiles()}) == 2
    with pytest.raises(ValueError, match="batch 3"):
        table.apply(3, create_local_df(spark, [], TOTALS_SCHEMA))


def test_cache_is_read_only_when_requested_and_complete(spark, tmp_path):
    source_reads = []

    def read_pool():
        source_reads.append(1)
        return (
            made_up.table(
                spark, "reviews_train", [made_up.make_review(1, "Very good!")] * 2
            ),
            TextCleaner(),
        )

    def run_cleaning(read_cache: bool):
        rows = clean_with_cache(spark, read_pool, str(tmp_path), read_cache).collect()
        assert [row.feat_review_body for row in rows] == ["good", "good"]
        return rows[0].from_cache, len(source_reads)

    # Simulate partial output from a job that stopped before writing its success marker.
    made_up.write_rows(
        tmp_path / "v000000_stopped" / "part.parquet", "reviews_train", []
    )
    assert [run_cleaning(True), run_cleaning(True), run_cleaning(False)] == [
        (False, 1),
        (True, 1),
        (False, 2),
    ]
