import pytest

from stargauge.cli import main, get_builtin_queries
from stargauge.sources.models import load_model
from stargauge.sources.versioned import VersionedFolder
from tests import made_up

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def files(learnable, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    for split in ("train", "test"):
        lines = [
            row["line"] for row in learnable["review_lines"] if row["folder"] == split
        ]
        (input_dir / f"{split}.json").write_text("\n".join(lines))
    return input_dir


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("stargauge.cli.build_session", lambda master: spark)
    return lambda *args: main([str(arg) for arg in args])


def split_args(input_dir):
    return "--train", input_dir / "train.json", "--test", input_dir / "test.json"


def test_train_then_score_from_files(
    spark, run, files, tmp_path, caplog, new_work_folders
):
    options = [
        "--network",
        "linear",
        "--width",
        64,
        "--keep",
        "not",
        "--shared-features",
    ]
    assert run("train", *split_args(files), "--output", tmp_path, *options) == 0
    assert "feature width 64" in caplog.text and "test accuracy" in caplog.text
    assert "label orders differ" not in caplog.text
    assert "not" not in load_model(spark, f"{tmp_path}/model").cleaner.stop_words
    model_path = tmp_path / "model"
    scored_path = tmp_path / "scored"
    assert (
        run(
            "score",
            "--model",
            model_path,
            "--input",
            files / "test.json",
            "--output",
            scored_path,
        )
        == 0
    )
    predictions_df = (
        VersionedFolder(spark, str(scored_path))
        .current()
        .filter("outcome = 'accepted'")
    )
    assert (
        predictions_df.filter("predicted_stars = stars").count()
        > 0.9 * predictions_df.count()
    )
    assert not new_work_folders()


def test_tune_applies_head_limit_and_resumes(spark, run, files, tmp_path, caplog):
    options = [
        "--history",
        tmp_path / "trials",
        "--trials",
        2,
        "--head",
        425,
        "--width",
        30,
    ]
    assert run("tune", *split_args(files), "--output", tmp_path, *options) == 0
    assert "425 training records" in caplog.text and "best layer sizes" in caplog.text
    [run_dir] = (tmp_path / "trials" / "model_run").iterdir()
    assert (
        run(
            "tune",
            *split_args(files),
            "--output",
            tmp_path,
            *options,
            "--resume",
            run_dir.name,
        )
        == 0
    )
    history_df = VersionedFolder(spark, str(run_dir)).history()
    assert history_df.select("attempt", "feature_width").collect() == [(1, 30)] * 2


def test_pool_applies_head_limit_to_both_splits(spark, run, files, tmp_path, caplog):
    assert run("pool", *split_args(files), "--output", tmp_path, "--head", 40) == 0
    assert (
        "40 training records, 40 test records" in caplog.text
        and "smoke check" in caplog.text
    )
    assert (
        VersionedFolder(spark, f"{tmp_path}/cleaned")
        .current()
        .select("line_id")
        .distinct()
        .count()
        == 80
    )


def test_ingest_and_watch_report_same_bad_line_count(run, files, tmp_path, caplog):
    for command in ("ingest", "watch"):
        assert run(command, "--input", files, "--output", tmp_path / command) == 0
    assert caplog.text.count(", 3 bad lines") == 2


def test_ingest_accepts_schema_and_output_is_readable_as_parquet(
    spark, run, files, tmp_path, capsys
):
    assert (
        run(
            "ingest",
            "--input",
            files,
            "--output",
            tmp_path,
            "--schema",
            "review_id string",
        )
        == 0
    )
    assert run("path", tmp_path) == 0
    assert (
        spark.read.parquet(capsys.readouterr().out.strip())
        .filter("review_id = '1000'")
        .count()
        == 1
    )


def test_invalid_input_fails_before_writing_output(run, files, tmp_path, caplog):
    input_args = ["--input", files / "test.json"]
    output_args = ["--output", tmp_path / "out"]
    assert run("score", "--model", tmp_path / "none", *input_args, *output_args) == 1
    made_up.write_rows(
        tmp_path / "m.parquet",
        "saved_models",
        [made_up.make_model_row("model", labels=["1"])],
    )
    assert (
        run("score", "--model", tmp_path / "m.parquet", *input_args, *output_args) == 1
    )
    assert run("ingest", "--strict", *input_args, *output_args) == 1
    assert (
        run("train", "--strict", *split_args(files), *output_args)
        == run("path", tmp_path / "out")
        == 1
    )
    assert all(
        reason in caplog.text
        for reason in ("is missing", "bad_labels", "malformed line")
    )
    assert not (tmp_path / "out").exists()


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        query.__doc__.splitlines()[0] in stdout
        for query in get_builtin_queries().values()
    )


def test_check_and_query_commands_print_results(run, files, learnable_dir, capsys):
    assert (
        run("check", "--input", files)
        == run("query", "label_index_fit", "--data", learnable_dir)
        == 0
    )
    stdout = capsys.readouterr().out
    assert "train.json" in stdout and "n_examples" in stdout
