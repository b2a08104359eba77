"""Schemas and readers for the Parquet tables of a review dataset."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.sources.storage import size_in_bytes

SCHEMAS = {
    "reviews_train": """review_id bigint, product_id bigint, reviewer_id bigint, stars string,
        review_title string, review_body string, language string, product_category string""",
    "reviews_test": """review_id bigint, product_id bigint, reviewer_id bigint, stars bigint,
        review_body string, review_title string, language string, product_category string""",
    "review_lines": "line_id bigint, file_name string, folder string, line_no bigint, line string",
    "review_feed": """message_id bigint, review_id bigint, product_id bigint, reviewer_id bigint,
        stars string, review_title string, review_body string, language string,
        product_category string, written_at timestamp, arrived_at timestamp""",
    "late_ratings": """rating_id bigint, review_id bigint, stars bigint, rated_at timestamp,
        arrived_at timestamp""",
    "stop_words": "word string, language string",
    "saved_models": """model_name string, labels array<string>, idf array<double>,
        layers array<int>, weights array<double>, saved_at timestamp""",
    "past_results": "run_tag string, prediction double, label double, probability string",
    "search_runs": """run_id bigint, run_name string, feature_width int, max_evals int,
        started_at timestamp""",
    "trial_log": """entry_id bigint, run_id bigint, trial_no int, layer_left int, layer_right int,
        loss double, status string, logged_at timestamp""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# The amount of compressed text that justifies a separate task, and Spark's minimum scan split size.
_BYTES_PER_TEXT_TASK = 256 << 10
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_text_table(
    spark: SparkSession, data_dir: str, name: str, split_bytes: int = _MIN_SPLIT_BYTES
) -> DataFrame:
    """Read a table, repartitioning it if needed so that text parsing or cleaning uses all cores.

    The table is repartitioned only if that at least doubles the task count compared with splits of
    ``split_bytes``. Larger tables are processed without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    size_bytes = size_in_bytes(spark, _table_path(data_dir, name))
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TEXT_TASK
    )
    return (
        df.repartition(n_partitions)
        if n_partitions >= 2 * (size_bytes // split_bytes + 1)
        else df
    )


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
