"""Jobs that convert raw input to typed Parquet tables and quarantine invalid rows.

Accepted and quarantined rows are written together, partitioned by ``outcome``, so the input is
parsed once and neither partition can be published without the other.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.errors import BadLineError, StargaugeError
from stargauge.operators.cleaning import TextCleaner, has_words
from stargauge.operators.results import OK, parse_results
from stargauge.sources.jsonl import RECORD, RECORD_FIELDS, parse_lines
from stargauge.sources.versioned import VersionedFolder

ACCEPTED, QUARANTINED = "accepted", "quarantined"
QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "reason", "line")

_LINE_COLUMNS = {*QUARANTINE_COLUMNS, "folder", "kind", "outcome", "split"}


@dataclass(frozen=True)
class IngestResult:
    """Accepted and quarantined rows read back from storage, and the output ``path`` for batch jobs."""

    accepted: DataFrame
    quarantined: DataFrame
    path: str | None = None


def with_outcome(df: DataFrame, reason: Column, raw_col: str = "line") -> DataFrame:
    """Mark rows with a non-null ``reason`` as quarantined. Only these rows keep their raw text."""
    is_invalid = F.col("reason").isNotNull()
    return df.withColumn("reason", reason).withColumns(
        {
            "outcome": F.when(is_invalid, QUARANTINED).otherwise(ACCEPTED),
            raw_col: F.when(is_invalid, F.col(raw_col)),
        }
    )


def bad_line_reason() -> Column:
    """Return the quarantine reason for a parsed line, or null if it is a record."""
    return F.nullif("kind", F.lit(RECORD))


def accepted(table: DataFrame) -> DataFrame:
    """Return the accepted rows of a table."""
    return table.filter(F.col("outcome") == ACCEPTED)


def quarantined(table: DataFrame) -> DataFrame:
    """Return the quarantined rows of a table."""
    return table.filter(F.col("outcome") == QUARANTINED)


def get_quarantined_lines(table: DataFrame) -> DataFrame:
    """Return the quarantined lines with their source location, quarantine reason and raw text."""
    return quarantined(table).select(*QUARANTINE_COLUMNS)


def parse_and_route_lines(lines: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Parse and tokenise lines, tag each with its outcome, and drop accepted records without words."""
    parsed = parse_lines(lines, ["review_id", "stars", *cleaner.input_columns])
    routed = cleaner.with_words(with_outcome(parsed, bad_line_reason()))
    return routed.filter(has_words() | (F.col("outcome") == QUARANTINED))


def validate_lines(lines: DataFrame) -> None:
    """Fail on the first blank or malformed line."""
    bad_lines = parse_lines(lines, fields=()).filter(F.col("kind") != RECORD)
    if (
        first := bad_lines.select("file_name", "line_no", "kind")
        .orderBy("file_name", "line_no")
        .first()
    ):
        raise BadLineError(
            f"{first.file_name}, line {first.line_no}: {first.kind} line"
        )


def ingest_lines(
    lines: DataFrame,
    location: str,
    strict: bool = False,
    schema: StructType | None = None,
) -> IngestResult:
    """Parse a line table and publish its typed records, partitioned by split, and quarantined lines.

    Records are parsed with ``schema``, which defaults to the review fields. With ``strict``, a blank or
    malformed line fails the job before anything is written.
    """
    if conflicts := _LINE_COLUMNS & {field.name.lower() for field in schema or ()}:
        raise StargaugeError(
            f"the keys {sorted(conflicts)} are needed to trace lines; leave them out"
        )
    if strict:
        validate_lines(lines)
    parsed = parse_lines(lines, RECORD_FIELDS if schema is None else schema)
    routed = with_outcome(parsed, bad_line_reason()).drop("kind")
    folder = VersionedFolder(lines.sparkSession, location)
    # Partition by a copy of the column to preserve values a directory name cannot hold, such as "".
    table = folder.publish(
        routed.withColumn("split", F.col("folder")), partition_by=["outcome", "split"]
    )
    records = accepted(table).drop(*_LINE_COLUMNS - {"line_id", "folder"})
    return IngestResult(records, get_quarantined_lines(table), folder.current_path())


def convert_results(results: DataFrame, location: str) -> IngestResult:
    """Publish result rows with typed probabilities, partitioned by run, and quarantine invalid rows."""
    routed = with_outcome(
        parse_results(results), F.nullif("verdict", F.lit(OK)), "probability"
    )
    folder = VersionedFolder(results.sparkSession, location)
    table = folder.publish(
        routed.drop("reason").withColumn("run", F.col("run_tag")), ["outcome", "run"]
    )
    columns = ["run_tag", "prediction", "label", "probabilities", "verdict"]
    invalid_rows = quarantined(table).select(*columns, "probability")
    return IngestResult(
        accepted(table).select(*columns), invalid_rows, folder.current_path()
    )


def clean_with_cache(
    spark: SparkSession,
    read_pool: Callable[[], tuple[DataFrame, TextCleaner]],
    location: str,
    read_cache: bool = True,
) -> DataFrame:
    """Return the cleaned, pooled splits with a ``from_cache`` column that flags a cache hit.

    ``read_pool`` returns the raw rows and their cleaner, and is called only if cleaning is needed:
    when ``read_cache`` is false or no complete cache exists. The cache is then replaced.
    """
    cache = VersionedFolder(spark, location)
    cache_hit = read_cache and cache.latest() is not None
    if cache_hit:
        cleaned = cache.current()
    else:
        pool, cleaner = read_pool()
        cleaned = cache.publish(cleaner.clean(pool))
    return cleaned.withColumn("from_cache", F.lit(cache_hit))
