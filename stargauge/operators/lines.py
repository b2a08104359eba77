"""Validation and profiling of raw JSON Lines files, loaded as a DataFrame with one row per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.execution import evaluate_once
from stargauge.functions import json_objects
from stargauge.functions.ratings import is_valid_rating
from stargauge.operators.grouping import top_per_group
from stargauge.sources.jsonl import BLANK, MALFORMED, RECORD, parse_lines, parse_records
from stargauge.sources.storage import materialize

_TRAINING_FIELDS = ("review_body", "language", "stars")
_SALTS = 256


def validate_files(lines: DataFrame) -> DataFrame:
    """Report per file whether a strict load would succeed and how many records are unusable for training."""
    kind = F.col("kind")
    has_missing_field = F.expr(
        " OR ".join(f"{name} IS NULL" for name in _TRAINING_FIELDS)
    )
    first_bad_line = F.min(F.when(kind != RECORD, F.col("line_no")))
    return (
        parse_lines(lines, _TRAINING_FIELDS)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(kind == RECORD).alias("n_records"),
            F.count_if(kind == BLANK).alias("n_blank"),
            F.count_if(kind == MALFORMED).alias("n_malformed"),
            first_bad_line.alias("first_bad_line"),
            first_bad_line.isNull().alias("loadable"),
            F.count_if((kind == RECORD) & has_missing_field).alias("n_incomplete"),
            F.count_if(~is_valid_rating()).alias("n_bad_stars"),
        )
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Count records per folder, top-level key and JSON type, along with the records missing each key."""
    envelope = F.col("envelope")
    # Append a null-key sentinel member to each record to count total records in the same pass.
    sentinel = F.lit(None).cast("struct<key: string, value: string>")
    field = json_objects.get_member_name(F.col("key")).alias("field")
    json_type = json_objects.get_member_type(F.col("value")).alias("json_type")
    counts = materialize(
        lines.select(
            "folder",
            evaluate_once(json_objects.parse_members("line")).alias("envelope"),
        )
        .filter(json_objects.is_object(envelope))
        .select(
            "folder",
            F.inline(F.array_append(json_objects.get_members(envelope), sentinel)),
        )
        .groupBy("folder", field, json_type)
        .agg(F.count("*").alias("n_records"))
    )
    folder_totals = counts.filter("field IS NULL").select(
        "folder", F.col("n_records").alias("n_in_folder")
    )
    n_with_field = F.sum("n_records").over(Window.partitionBy("folder", "field"))
    return (
        counts.filter("field IS NOT NULL")
        .join(folder_totals, "folder")
        .select(
            *counts.columns, (F.col("n_in_folder") - n_with_field).alias("n_missing")
        )
    )


def first_records(lines: DataFrame, limit: int, fields: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` records of each file in line order, numbered in ``record_no``.

    Nearly every file has enough records in its first ``2 * limit`` lines, so its remaining lines are
    never parsed. Other files are parsed in full and first ranked within salted groups to avoid skew.
    """
    in_head = F.col("line_no") <= 2 * limit
    order_by = ["line_no", "line_id"]
    candidates = materialize(parse_records(lines.filter(in_head), fields))
    files_at_limit = (
        candidates.groupBy("file_name").count().filter(F.col("count") >= limit)
    )
    tail_lines = lines.filter(~in_head)
    files_below_limit = (
        tail_lines.select("file_name")
        .distinct()
        .join(files_at_limit, "file_name", "left_anti")
    )
    if not files_below_limit.isEmpty():
        tail_records = parse_records(
            tail_lines.join(materialize(files_below_limit), "file_name", "left_semi"),
            fields,
        )
        salted_keys = ["file_name", F.pmod(F.xxhash64("line_id"), _SALTS)]
        candidates = candidates.unionByName(
            top_per_group(tail_records, salted_keys, order_by, limit).drop("rank_no")
        )
    return top_per_group(candidates, ["file_name"], order_by, limit, "record_no")
