"""Queries on the raw JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.jobs.ingest import ingest_lines
from stargauge.operators.lines import validate_files, first_records, profile_schema
from stargauge.plans.dataset import Dataset
from stargauge.sources.storage import new_work_folder

HEAD_RECORDS = 1000


def jsonl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all records into a typed Parquet table, quarantine invalid lines and read the table back.

    One row per line that is exactly one standard JSON object. Missing keys are null, and numeric
    ratings are converted to strings.
    """
    return ingest_lines(
        Dataset(spark, data_dir).lines(), new_work_folder(spark, "records")
    ).accepted


def jsonl_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file passes strict parsing and count the records unusable for training.

    One row per file. ``n_incomplete`` counts records missing a body, language or rating, and
    ``n_bad_stars`` counts those with a non-null but invalid rating.
    """
    return validate_files(Dataset(spark, data_dir).lines())


def jsonl_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and JSON types that occur in each split.

    One row per folder, top-level key and type. ``n_missing`` counts the folder's records that lack the
    key, which reveals schema drift in the export.
    """
    return profile_schema(Dataset(spark, data_dir).lines())


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 records of each file for a quick smoke test.

    Invalid lines are skipped and do not count toward the limit; nothing else is filtered.
    ``record_no`` is the record's position in its file.
    """
    fields = ["review_id", "stars", "language", "review_body"]
    head = first_records(
        Dataset(spark, data_dir).table("review_lines"), HEAD_RECORDS, fields
    )
    return head.select("line_id", "file_name", "record_no", *fields)
