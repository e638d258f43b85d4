"""Helpers for reading input tables as streams and processing all available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.types import StructType

from lendscope.session import configured
from lendscope.sources.folders import SUCCESS_MARKER_OPTIONS
from lendscope.sources.outputs import JobOutput
from lendscope.sources.tables import SCHEMAS, table_path

# Streaming state grows with the number of keys, so keep it on disk instead of the heap, regardless of session config.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class BatchLog:
    """An append-only table that stores each micro-batch exactly once, even if the batch is replayed."""

    def __init__(self, out: JobOutput, name: str, schema: StructType):
        self.spark = out.spark
        self.versions = out.versions(name)
        self.schema = schema

    def record(self, batch_id: int, batch: DataFrame) -> DataFrame:
        """Write the batch unless it is already committed, and return the stored rows."""
        batch_dir = self._folders().get(batch_id)
        if batch_dir is None:
            batch_dir = self.versions.next(f"batch-{batch_id}")
            batch.select(*self.schema.names).write.options(
                **SUCCESS_MARKER_OPTIONS
            ).parquet(batch_dir)
        return self.spark.read.schema(self.schema).parquet(batch_dir)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than `before`."""
        paths = (
            path
            for batch_id, path in self._folders().items()
            if before is None or batch_id < before
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _folders(self) -> dict[int, str]:
        return {
            int(name.rpartition("-")[2]): f"{self.versions.path}/{name}"
            for name in self.versions.finished()
        }


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream. The table must be a directory of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(data_dir, name))


def batch_range_filters(
    batch: DataFrame, *columns: str, margin: int = 0
) -> list[Column]:
    """Build a range predicate for each integer column from the batch's min and max, widened by `margin`.

    History is stored in arrival order, so predicate pushdown on Parquet statistics skips nearly all of it.
    """
    ranges = batch.agg(
        *(array(F.min(name) - margin, F.max(name) + margin) for name in columns)
    ).first()
    return [
        col(name).between(low, high)
        for name, (low, high) in zip(columns, ranges, strict=True)
    ]


def apply_changes(
    stream: DataFrame, out: JobOutput, process_batch: Callable[[DataFrame], None]
) -> None:
    """Run `for_each_batch` with an idempotent callback that does not need the batch ID."""
    for_each_batch(stream, out, lambda batch, _: process_batch(batch))


def for_each_batch(
    stream: DataFrame, out: JobOutput, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all files not yet recorded in the job's checkpoint, then stop.

    `process_batch` receives each batch's new or updated rows and its ID. A restart may replay the last batch.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with configured(out.spark, ROCKSDB_STATE_SETTINGS):
        query = writer.option("checkpointLocation", out.path("checkpoint")).start()
    query.awaitTermination()
