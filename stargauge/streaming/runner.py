"""Shared utilities for starting streaming jobs and replaying stored tables as streams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stargauge.operators.splits import split_into_batches
from stargauge.session import default_settings
from stargauge.sources.storage import (
    create_empty_file,
    file_stream_reader,
    is_local,
    list_paths,
    new_work_folder,
)

_STREAMING = "org.apache.spark.sql.execution.streaming"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint file manager spawns several shell processes per file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamJob:
    """Base class for streaming jobs that checkpoint to ``<location>/checkpoint``.

    Attributes:
        interval: processing-time trigger interval, such as ``"1 minute"``. If omitted, the job
            processes all available input and then stops.
    """

    spark: SparkSession
    location: str
    interval: str | None = None

    @property
    def table_path(self) -> str:
        return f"{self.location}/table"

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        disk_settings = (
            _LOCAL_DISK_SETTINGS if is_local(self.spark, self.location) else {}
        )
        with default_settings(self.spark, _STATE_SETTINGS | disk_settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.location}/checkpoint"
            )

    def _start_appending(self, df: DataFrame, *partition_by: str) -> StreamingQuery:
        """Append to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", self.table_path)
        return self._start(writer.partitionBy(*partition_by))

    def _read_appended(self, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.table_path)


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a landing folder, oldest first."""
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(location)


def replay(df: DataFrame, order_col: str, n_batches: int = 3) -> DataFrame:
    """Stream all rows of a stored table, unchanged, in up to ``n_batches`` batches split by ``order_col`` range.

    Use this to backfill a streaming job from historical data. The file source batches by file count, so
    the ranges are written to a work folder sequentially, each padded with empty files to the same count.
    """
    spark = df.sparkSession
    landing_dir = new_work_folder(spark, "replay")
    files_per_batch = spark.sparkContext.defaultParallelism
    for batch_no, batch_df in enumerate(
        split_into_batches(df, order_col, n_batches) or [df], start=1
    ):
        batch_df.coalesce(files_per_batch).write.mode("append").option(
            "maxRecordsPerFile", 0
        ).parquet(landing_dir)
        for file_no in range(
            len(list_paths(spark, f"{landing_dir}/*.parquet")),
            batch_no * files_per_batch,
        ):
            create_empty_file(spark, f"{landing_dir}/filler-{file_no}.parquet")
    return read_parquet_stream(spark, landing_dir, df.schema, files_per_batch)
