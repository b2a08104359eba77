"""Test recovery by restarting each streaming job after a batch is written but before it is committed."""

import os
from pathlib import Path

import numpy as np
import pytest

from stargauge.errors import StargaugeError
from stargauge.operators import feed
from stargauge.plans import streams, streams_sql
from stargauge.plans.dataset import Dataset
from stargauge.session import default_settings
from stargauge.sources.tables import SCHEMAS
from stargauge.streaming.ingest import CleanedFiles, CleanedLines, IncrementalIdf
from stargauge.streaming.learning import OnlineTraining
from stargauge.streaming.runner import StreamJob, replay, read_parquet_stream
from stargauge.streaming.scoring import (
    DailyAccuracy,
    LateRatingMatches,
    ProductRatings,
    ScoredMessages,
)
from tests import brute_force, made_up
from tests.comparison import assert_same_table, run_sql
from tests.made_up import make_message, make_rating

pytestmark = pytest.mark.slow

# The model, reviews and malformed line are synthetic test data.
MODEL = made_up.classifier()
LINES = made_up.lines(
    ['{"review_body": "Good!", "language": "en"}', "{cut", '{"language": "en"}'] * 2
)

# Input batches per source: (before restart, after restart).
INPUT_BATCHES = {
    "review_feed": (
        [
            make_message(1, 1, "good solid handy", 10, stars="4"),
            make_message(2, 2, "awful junk", 11, stars="1", product_id=2),
            make_message(3, 3, "", 12, product_id=3),
            make_message(4, 4, "superb", None, 13, product_id=4),
        ],
        [
            make_message(1, 1, "good solid handy", 10, stars="4"),
            make_message(5, 2, "lovely after all", 3000, product_id=1),
            make_message(
                6, 3, "older than the blank edit", 1, 3001, stars=None, product_id=3
            ),
            make_message(7, 4, "sehr gut", 3002, language="de", product_id=4),
        ],
    ),
    "late_ratings": (
        [make_rating(1, 1, 4, 20), make_rating(2, 3, 2, 30)],
        [make_rating(1, 1, 4, 20), make_rating(3, 2, 1, 40, arrived=3003)],
    ),
    "review_lines": (LINES[:3], LINES[3:]),
}


def delete_last_commit(job_dir: str) -> None:
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class BatchReplayHarness:
    """Run a job over two input batches, forcing it to replay the first on restart."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.location = str(folder / "job")
        tables = {
            name: before + after for name, (before, after) in INPUT_BATCHES.items()
        }
        self.data_dir = made_up.write_tables(
            folder / "tables",
            **tables,
            reviews_train=[made_up.make_review(k, "good value") for k in range(6)],
            stop_words=[
                {"word": word, "language": "en"} for word in MODEL.cleaner.stop_words
            ],
            saved_models=[made_up.make_model_row("production", MODEL)],
        )

    def stream(self, name: str):
        return read_parquet_stream(self.spark, str(self.folder / name), SCHEMAS[name])

    def run(self, start_query) -> None:
        for batch_id in (0, 1):
            for name, batches in INPUT_BATCHES.items():
                made_up.write_rows(
                    self.folder / name / f"{batch_id}.parquet", name, batches[batch_id]
                )
            query = start_query()
            query.awaitTermination()
            if batch_id == 0:
                delete_last_commit(self.location)
        assert [progress.batchId for progress in query.recentProgress] == [0, 1]

    def assert_result(self, result_df, sql: str) -> None:
        actual = result_df.toArrow()
        assert actual.num_rows
        assert_same_table(actual, run_sql(sql, self.data_dir))


@pytest.fixture
def setup(spark, tmp_path):
    return BatchReplayHarness(spark, tmp_path)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        pytest.param(ScoredMessages, streams_sql.SCORED_MESSAGES, id="messages"),
        pytest.param(DailyAccuracy, streams_sql.DAILY_ACCURACY, id="days"),
        pytest.param(ProductRatings, streams_sql.LIVE_PRODUCT_RATINGS, id="products"),
    ],
)
def test_scoring_jobs_recover_after_restart(spark, setup, kind, sql):
    job = kind(spark, setup.location)
    setup.run(lambda: job.start(setup.stream("review_feed"), MODEL))
    setup.assert_result(job.read(), sql)


def test_rating_join_matches_late_data_on_either_side_after_restart(spark, setup):
    job = LateRatingMatches(spark, setup.location)
    setup.run(
        lambda: job.start(
            setup.stream("review_feed"), setup.stream("late_ratings"), MODEL
        )
    )
    setup.assert_result(job.read(), streams_sql.LATE_RATING_MATCHES)
    assert job.read().count() == 3


def test_idf_recovers_after_restart(spark, setup):
    job = IncrementalIdf(spark, setup.location)
    base_df = Dataset(spark, setup.data_dir).examples("train")
    setup.run(
        lambda: job.start(setup.stream("review_feed"), base_df, MODEL.cleaner, 4096)
    )
    setup.assert_result(job.read(), streams_sql.REFRESHED_IDF)
    with pytest.raises(StargaugeError, match="width 64"):
        job.start(setup.stream("review_feed"), base_df, MODEL.cleaner, 64)


def test_cleaning_and_quarantine_recover_after_restart(spark, setup):
    job = CleanedLines(spark, setup.location)
    setup.run(lambda: job.start(setup.stream("review_lines"), MODEL.cleaner))
    setup.assert_result(job.read().accepted, streams_sql.CLEANED_RECORDS)
    assert sorted(row.line_no for row in job.read().quarantined.collect()) == [2, 5]


def test_landed_files_get_line_numbers_and_are_cleaned_exactly_once(
    spark, tmp_path, new_work_folders
):
    job = CleanedFiles(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing" / "train"
    landing_dir.mkdir(parents=True)
    # The second file arrives later, but its modification time is years earlier.
    for name, mtime in (("first.json", 1.7e9), ("second.json", 1.0e9)):
        (landing_dir / name).write_text("\n".join(row["line"] for row in LINES))
        os.utime(landing_dir / name, (mtime, mtime))
        with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
            job.start(str(landing_dir.parent), MODEL.cleaner).awaitTermination()
        delete_last_commit(job.location)
    accepted = job.read().accepted.collect()
    quarantined = job.read().quarantined.collect()
    assert [(row.folder, row.feat_review_body) for row in accepted] == [
        ("train", "good")
    ] * 4
    assert len({row.line_id for row in accepted + quarantined}) == 8
    source_locations = sorted(
        (Path(row.file_name).stem, row.line_no) for row in quarantined
    )
    assert source_locations == [
        ("first", 2),
        ("first", 5),
        ("second", 2),
        ("second", 5),
    ]
    assert not new_work_folders()


def test_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    messages = [make_message(1, 1, "good")] * 5000 + [make_message(2, 2, "bad")]
    made_up.write_rows(tmp_path / "feed" / "0.parquet", "review_feed", messages)
    job = ScoredMessages(spark, str(tmp_path / "job"))
    query = job.start(
        read_parquet_stream(spark, str(tmp_path / "feed"), SCHEMAS["review_feed"]),
        MODEL,
    )
    query.awaitTermination()
    assert job.read().count() == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_online_training_evaluates_before_updating_and_trains_on_each_message_once(
    spark, setup
):
    job = OnlineTraining(spark, setup.location)
    setup.run(lambda: job.start(setup.stream("review_feed"), MODEL, steps_per_batch=1))
    before, after = INPUT_BATCHES["review_feed"]
    model = MODEL
    for row, batch in zip(
        sorted(job.read().collect()), (before, after[1:]), strict=True
    ):
        examples = brute_force.examples(batch)
        assert row.n_examples == len(examples)
        assert row.log_loss == pytest.approx(brute_force.loss(model, examples))
        assert row.frozen_log_loss == pytest.approx(brute_force.loss(MODEL, examples))
        model = model.with_weights(
            model.network.weights - 0.2 * brute_force.gradient(model, examples)
        )
    assert np.allclose(
        job.current_model(MODEL).network.weights, model.network.weights, atol=1e-6
    )


def test_online_training_outperforms_frozen_model_on_sample_feed(spark, data_root):
    first, *_, last = sorted(
        streams.stream_online_training(spark, str(data_root / "sf0.01")).collect()
    )
    assert first.log_loss == first.frozen_log_loss
    assert last.log_loss < last.frozen_log_loss


def test_single_row_batch_updates_one_state_row_regardless_of_state_size(
    spark, tmp_path
):
    job = ProductRatings(spark, str(tmp_path / "job"))
    history = [make_message(n, n, "good") for n in range(500)]
    for batch_id, messages in enumerate(
        [history, [make_message(500, 7, "good", 1, product_id=2**62 + 1)]]
    ):
        made_up.write_rows(
            tmp_path / "feed" / f"{batch_id}.parquet", "review_feed", messages
        )
        query = job.start(
            read_parquet_stream(spark, str(tmp_path / "feed"), SCHEMAS["review_feed"]),
            MODEL,
        )
        query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (500, 1)
    assert dict(job.read().select("product_id", "n_reviews").collect()) == {
        1: 499,
        2**62 + 1: 1,
    }


def test_edits_retract_previous_versions_without_python_state_operator(spark, tmp_path):
    batches = [
        [
            make_message(1, 1, "good", 10, product_id=1),
            make_message(2, 2, "good", 10, product_id=1),
        ],
        [
            make_message(3, 1, "good", 20, product_id=2),
            make_message(4, 1, "good", 30, product_id=3),
        ],
        [
            make_message(4, 1, "good", 30, product_id=3),
            make_message(5, 2, "good", 5, product_id=4),
        ],
    ]
    for batch_id, messages in enumerate(batches):
        path = tmp_path / "feed" / f"{batch_id}.parquet"
        made_up.write_rows(path, "review_feed", messages)
        os.utime(path, (1.7e9 + batch_id, 1.7e9 + batch_id))
    job = ProductRatings(spark, str(tmp_path / "job"))
    query = job.start(
        read_parquet_stream(spark, str(tmp_path / "feed"), SCHEMAS["review_feed"], 1),
        MODEL,
    )
    query.awaitTermination()
    assert [
        progress.stateOperators[0].operatorName for progress in query.recentProgress
    ] == ["stateStoreSave"] * 3
    assert dict(job.read().select("product_id", "n_reviews").collect()) == {1: 1, 3: 1}


def test_salting_applies_only_to_hot_keys_and_preserves_join_result(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    messages_df = data.feed()
    ratings_df = data.table("late_ratings")
    hot_keys = feed.find_hot_reviews(messages_df, ratings_df, min_rows=80)
    assert hot_keys == [9]
    joined_df = feed.match_late_ratings(
        messages_df, ratings_df, data.model(), [*hot_keys, 4], salts=3
    )
    assert_same_table(
        joined_df.toArrow(), run_sql(streams_sql.LATE_RATING_MATCHES, odd_dir)
    )


@pytest.mark.parametrize("n_partitions", [1, 5, 40])
def test_replay_emits_one_range_per_batch_regardless_of_partitioning(
    spark, tmp_path, n_partitions
):
    batches = []
    writer = replay(spark.range(0, 90, 1, n_partitions), "id").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(sorted(row.id for row in batch_df.collect()))
    )
    StreamJob(spark, str(tmp_path))._start(writer).awaitTermination()
    assert batches == [list(range(start, start + 30)) for start in (0, 30, 60)]
