"""Train, tune and apply classifiers that predict star ratings from review text."""

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stargauge.errors import StargaugeError
from stargauge.functions.ratings import RATINGS
from stargauge.jobs import ingest, score, train, tune
from stargauge.operators.architectures import PRESETS
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.features import AUTO_WIDTH
from stargauge.operators.lines import validate_files, first_records
from stargauge.plans import (
    features,
    raw_files,
    results,
    scoring,
    searches,
    streams,
    text,
    training,
    vocabulary,
)
from stargauge.session import build_session
from stargauge.sources.jsonl import infer_schema, read_lines, read_splits
from stargauge.sources.models import DEFAULT_NAME, load_model
from stargauge.sources.storage import Scratch
from stargauge.sources.versioned import VersionedFolder
from stargauge.streaming.ingest import CleanedFiles

log = logging.getLogger(__name__)

_PLANS = (
    raw_files,
    text,
    features,
    vocabulary,
    scoring,
    results,
    searches,
    training,
    streams,
)
_ROWS_SHOWN = 50

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clean up its staged data, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stargauge").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with Scratch(spark):
            args.command(spark, args)
    except StargaugeError as error:
        log.error("%s", error)
        return 1
    return 0


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLANS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="stargauge", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit sets"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        *parents: argparse.ArgumentParser,
        epilog: str | None = None,
    ):
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        return subparser

    input_opts = argparse.ArgumentParser(add_help=False)
    input_opts.add_argument(
        "--input", required=True, help="JSON Lines file, folder or pattern"
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument("--output", required=True, help="folder to publish into")
    split_opts = _build_split_parser()
    cleaning_opts = _build_cleaning_parser()
    feature_opts = argparse.ArgumentParser(add_help=False)
    feature_opts.add_argument(
        "--shared-features",
        action="store_true",
        help="encode the test split with the training split's label order and idf",
    )
    strict_opts = argparse.ArgumentParser(add_help=False)
    strict_opts.add_argument(
        "--strict", action="store_true", help="fail on a blank or malformed line"
    )

    add_command("check", _check, input_opts)
    command = add_command("ingest", _ingest, input_opts, output_opts, strict_opts)
    command.add_argument(
        "--schema", help="such as 'id string, tags array<string>', or 'infer'"
    )
    command = add_command("watch", _watch, input_opts, output_opts, cleaning_opts)
    command.add_argument(
        "--interval", help="such as '1 minute'; by default, stop when caught up"
    )
    command = add_command(
        "train",
        _train,
        split_opts,
        output_opts,
        cleaning_opts,
        feature_opts,
        strict_opts,
    )
    command.add_argument("--network", choices=PRESETS, default="deep")
    command = add_command(
        "tune", _tune, split_opts, output_opts, cleaning_opts, feature_opts, strict_opts
    )
    command.add_argument(
        "--history", help="folder of the trial history; default OUTPUT/history"
    )
    command.add_argument("--trials", type=int, default=tune.N_TRIALS)
    command.add_argument("--run-name", default=tune.RUN_NAME)
    command.add_argument(
        "--resume", type=int, metavar="RUN_ID", help="finish a stopped search"
    )
    command = add_command(
        "pool", _pool, split_opts, output_opts, cleaning_opts, strict_opts
    )
    command.add_argument(
        "--read-cache", action="store_true", help="reuse the cleaned pool"
    )
    command = add_command("score", _score, input_opts, output_opts)
    command.add_argument(
        "--model", required=True, help="model folder, or Parquet table of models"
    )
    command.add_argument("--model-name", default=DEFAULT_NAME)
    command.add_argument(
        "--any-classes", action="store_true", help="do not require the five ratings"
    )
    add_command("path", _path).add_argument(
        "folder", help="folder that a command has published into"
    )
    command = add_command("query", _query, epilog=_format_query_help())
    command.add_argument("name", choices=sorted(get_builtin_queries()), metavar="NAME")
    command.add_argument("--data", required=True, help="folder with the Parquet tables")
    command.add_argument(
        "--output", help="folder to publish into; by default, show the first rows"
    )
    return parser


def _format_query_help() -> str:
    entries = (
        f"{name}\n{textwrap.indent(inspect.getdoc(query), '    ')}"
        for name, query in get_builtin_queries().items()
    )
    return "\n\n".join(["queries:", *entries])


def _build_split_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--train", required=True, help="JSON Lines of the training split"
    )
    parser.add_argument("--test", required=True, help="JSON Lines of the test split")
    parser.add_argument(
        "--width", type=int, default=AUTO_WIDTH, help="hash buckets; 0: automatic"
    )
    parser.add_argument(
        "--head", type=int, help="trial run on this many records per file"
    )
    return parser


def _build_cleaning_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--stop-words", help="Parquet table of (word, language)")
    parser.add_argument(
        "--keep", nargs="+", default=[], metavar="WORD", help="stop words to keep"
    )
    parser.add_argument(
        "--with-title", action="store_true", help="classify title and body"
    )
    parser.add_argument(
        "--contractions", action="store_true", help="expand all contractions"
    )
    return parser


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate raw files and show the results, failures first."""
    validation_df = validate_files(read_lines(spark, args.input))
    validation_df.orderBy("loadable", "file_name").show(_ROWS_SHOWN, truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw files into a typed Parquet table and quarantine bad lines."""
    lines_df = read_lines(spark, args.input)
    schema = None
    if args.schema:
        schema = (
            infer_schema(lines_df)
            if args.schema == "infer"
            else StructType.fromDDL(args.schema)
        )
    result = ingest.ingest_lines(lines_df, args.output, args.strict, schema)
    log.info(
        "%d records, %d bad lines", result.accepted.count(), result.quarantined.count()
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the raw files that have landed in a folder since the last start."""
    job = CleanedFiles(spark, args.output, args.interval)
    job.start(args.input, _build_cleaner(spark, args)).awaitTermination()
    result = job.read()
    log.info(
        "%d kept reviews, %d bad lines",
        result.accepted.count(),
        result.quarantined.count(),
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a classifier, report its test accuracy, and export it with its predictions."""
    train.train_and_export(
        _read_split_lines(spark, args),
        _build_cleaner(spark, args),
        args.output,
        preset=PRESETS[args.network],
        width=args.width,
        refit_on_test=not args.shared_features,
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a hyperparameter search over the sizes of two hidden layers."""
    search = tune.tune_from_lines(
        _read_split_lines(spark, args),
        _build_cleaner(spark, args),
        args.output,
        history=args.history,
        n_trials=args.trials,
        run_name=args.run_name,
        run_id=args.resume,
        width=args.width,
        refit_on_test=not args.shared_features,
    )
    trials_df = search.trials().select(
        "trial_no", "layer_left", "layer_right", "loss", "is_best"
    )
    trials_df.orderBy("loss", "trial_no").show(_ROWS_SHOWN)


def _pool(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the compact classifier on both splits together."""
    lines_df = _read_split_lines(spark, args)
    cleaner = _build_cleaner(spark, args)
    report = train.fit_on_pool(
        lines_df, cleaner, args.output, args.read_cache, args.width
    )
    report.fit.orderBy("model_set", "stars").show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score raw files with a saved model."""
    model = load_model(
        spark, args.model, args.model_name, None if args.any_classes else RATINGS
    )
    result = score.score_lines(read_lines(spark, args.input), model, args.output)
    log.info(
        "%d predictions, %d bad lines",
        result.accepted.count(),
        result.quarantined.count(),
    )


def _path(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the path of an output's current version, for use with any Parquet reader."""
    print(VersionedFolder(spark, args.folder).current_path())


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of review tables."""
    result_df = get_builtin_queries()[args.name](spark, args.data)
    if args.output:
        VersionedFolder(spark, args.output).publish(result_df)
    else:
        result_df.show(_ROWS_SHOWN, truncate=60)


def _read_split_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines_df = read_splits(spark, train=args.train, test=args.test)
    if args.strict:
        ingest.validate_lines(lines_df)
    return (
        lines_df
        if args.head is None
        else first_records(lines_df, args.head, fields=()).drop("record_no")
    )


def _build_cleaner(spark: SparkSession, args: argparse.Namespace) -> TextCleaner:
    cleaner = TextCleaner()
    if args.stop_words:
        cleaner = TextCleaner.from_table(spark.read.parquet(args.stop_words))
    if args.with_title:
        cleaner = cleaner.with_title()
    return replace(cleaner.keeping(*args.keep), full_contractions=args.contractions)
