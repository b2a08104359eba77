"""JSON Lines input.

Jobs work on a *line table*, ``(line_id, file_name, folder, line_no, line)``, so that every record
and bad line can be traced to its source file and line number. :func:`read_lines` builds one from files.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType

from stargauge.execution import broadcast_if_small, evaluate_once
from stargauge.functions import json_objects
from stargauge.sources.storage import file_stream_reader, materialize, new_work_folder

# The declared schema of a review record. Ratings are read as strings, so that 4 and "4" are equal.
RECORD_TYPES = {
    "review_id": "bigint",
    "product_id": "bigint",
    "reviewer_id": "bigint",
    "stars": "string",
    "review_title": "string",
    "review_body": "string",
    "language": "string",
    "product_category": "string",
}
RECORD_FIELDS = tuple(RECORD_TYPES)

RECORD = "record"
BLANK = "blank"
MALFORMED = "malformed"

_MAX_BROADCAST_SPLITS = 1_000_000


def read_json(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read arbitrary JSON Lines files, inferring the schema unless one is given.

    A malformed line fails the read. Blank lines are skipped.
    """
    return spark.read.json(
        location, schema=schema, mode="FAILFAST", allowSingleQuotes=False
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as a line table; ``folder`` is the name of each file's parent folder."""
    text_df = spark.read.text(location, recursiveFileLookup=True)
    return number_lines(_with_file_metadata(text_df), n_files=len(text_df.inputFiles()))


def read_splits(spark: SparkSession, **locations: str) -> DataFrame:
    """Read several dataset splits into one line table, with ``folder`` set to each split's name."""
    split_dfs = (
        read_lines(spark, location).withColumns(
            {
                "folder": F.lit(name),
                "line_id": F.col("line_id") * len(locations) + split_index,
            }
        )
        for split_index, (name, location) in enumerate(locations.items())
    )
    return reduce(DataFrame.unionByName, split_dfs)


def read_text_stream(
    spark: SparkSession, location: str, files_per_batch: int
) -> DataFrame:
    """Stream text files from a landing folder. Pass each micro-batch to :func:`number_lines`."""
    return _with_file_metadata(
        file_stream_reader(spark, files_per_batch).text(
            location, recursiveFileLookup=True
        )
    )


def number_lines(text_df: DataFrame, n_files: int) -> DataFrame:
    """Build a line table directly from a scan of at most ``n_files`` complete files.

    Large files are read in parallel splits. Each split numbers its own lines, offset by the line
    counts of the preceding splits, so only the counts are shuffled, not the text. The files are read
    once and materialized, so the numbering is stable even if the files or executors change afterwards.
    """
    lines_df = materialize(
        text_df.withColumn("position", F.monotonically_increasing_id())
    )
    split_stats_df = lines_df.groupBy("file_name", "split_start").agg(
        F.max("position").alias("last_position"), F.count("*").alias("n_lines")
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    global_window = Window.orderBy("file_name", "split_start")
    offsets_df = split_stats_df.select(
        "*",
        (F.sum("n_lines").over(file_window) - F.col("last_position")).alias(
            "to_line_no"
        ),
        (F.sum("n_lines").over(global_window) - F.col("last_position")).alias(
            "to_line_id"
        ),
    )
    max_splits = n_files + text_df.rdd.getNumPartitions()
    offsets_df = broadcast_if_small(offsets_df, max_splits, _MAX_BROADCAST_SPLITS)
    position = F.col("position")
    return lines_df.join(offsets_df, ["file_name", "split_start"], "left").select(
        (position + F.col("to_line_id")).alias("line_id"),
        "file_name",
        F.element_at(F.split("file_name", "/"), -2).alias("folder"),
        (position + F.col("to_line_no")).alias("line_no"),
        "line",
    )


def infer_schema(lines_df: DataFrame) -> StructType:
    """Infer the schema of all records in a line table, widening each type to fit all its values."""
    records_path = new_work_folder(lines_df.sparkSession, "records")
    parse_records(lines_df, fields=()).select("line").write.text(records_path)
    return read_json(lines_df.sparkSession, records_path).schema


def parse_lines(
    lines_df: DataFrame, fields: Sequence[str] | StructType = RECORD_FIELDS
) -> DataFrame:
    """Add each line's ``kind`` (record, blank or malformed) and the requested typed fields.

    ``fields`` is a schema, or field names typed by the review schema; unknown names are read as
    strings. Fields are null for lines that are not records and for values that cannot be cast.
    """
    envelope = F.col("envelope")
    is_record = json_objects.is_object(envelope)
    kind = (
        F.when(is_record, RECORD)
        .when(json_objects.is_blank("line"), BLANK)
        .otherwise(MALFORMED)
    )
    record = F.col("record")
    if isinstance(fields, StructType):
        typed_cols = {
            field.name: _cast_or_parse(record[field.name], field.dataType)
            for field in fields
        }
    else:
        typed_cols = {
            name: record[name].try_cast(RECORD_TYPES.get(name, "string"))
            for name in fields
        }
    return (
        lines_df.withColumn(
            "envelope",
            evaluate_once(json_objects.parse_fields("line", list(typed_cols))),
        )
        .withColumns(
            {
                "kind": kind,
                "record": F.when(is_record, json_objects.get_parsed_object(envelope)),
            }
        )
        .select(
            *lines_df.columns,
            "kind",
            *(value.alias(name) for name, value in typed_cols.items()),
        )
    )


def parse_records(
    lines_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Parse the requested typed fields, dropping blank and malformed lines."""
    return parse_lines(lines_df, fields).filter(F.col("kind") == RECORD).drop("kind")


def _cast_or_parse(text: Column, data_type: DataType) -> Column:
    return (
        text.try_cast(data_type)
        if isinstance(data_type, AtomicType)
        else F.from_json(text, data_type)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
