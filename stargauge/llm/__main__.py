"""Apply one corpus operator to a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from stargauge.llm import queries
from stargauge.session import build_session
from stargauge.sources.storage import Scratch
from stargauge.sources.versioned import VersionedFolder

_QUERIES = (
    queries.near_duplicates,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.nearest_neighbours,
    queries.source_mixture,
    queries.quality_verdicts,
    queries.secret_findings,
    queries.token_round_trip,
    queries.shard_assignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Publish the result of the selected query and print its output path."""
    parser = argparse.ArgumentParser(prog="stargauge.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit sets"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the Parquet tables"
        )
        subparser.add_argument("--output", required=True, help="folder to publish into")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    output = VersionedFolder(spark, args.output)
    with Scratch(spark):
        output.publish(args.query(spark, args.data))
    print(output.current_path())


if __name__ == "__main__":
    main()
