"""Read and decode binary files from directories with one file per response or document."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_replace,
    replace,
    timestamp_micros,
    try_validate_utf8,
    unix_micros,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_type

from lendscope.functions.text import as_column
from lendscope.session import configured, estimated_bytes, register_pickle_by_value

register_pickle_by_value(__name__)

Decoder = Callable[[bytes], str]

_TASK_BYTES = 64 << 20
# Size threshold for sending a batch of files to a Python worker.
_INPUT_BYTES = 1 << 20
# Size threshold for flushing decoded results back to Spark.
_RESULT_BYTES = 1 << 20


def read_files(
    spark: SparkSession, folder: str, pattern: str = "*", known: DataFrame | None = None
) -> DataFrame:
    """Recursively read the `path` and binary `content` of every file in a directory, including empty files.

    For incremental reads, pass the already ingested `path`s as `known`: files older than the oldest new file
    are not opened. Known files modified at or after that watermark are still returned.
    """
    scan = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    # Spark packs only a few dozen files into a partition, however small they are, so coalesce by total size instead.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimated_bytes(scan) / _TASK_BYTES),
    )
    non_empty_files = scan.coalesce(num_partitions)
    # The scan skips empty files, so recover them by anti-joining the file listing against it.
    empty_files = (
        _listed_paths(scan)
        .join(non_empty_files, "path", "left_anti")
        .withColumn("content", lit(b""))
    )
    if known is not None:
        watermark = (
            non_empty_files.join(known, "path", "left_anti")
            .agg(unix_micros(F.min("modificationTime")))
            .first()[0]
        )
        non_empty_files = non_empty_files.where(
            col("modificationTime") >= timestamp_micros(lit(watermark).cast("bigint"))
        )
    return non_empty_files.select("path", "content").union(empty_files)


def read_pages(
    spark: SparkSession, folder: str, known: DataFrame | None = None
) -> DataFrame:
    """Read the `path` and unmodified `body` of every UTF-8 response in a directory; see `read_files` for `known`."""
    return read_files(spark, folder, known=known).select(
        "path", col("content").cast("string").alias("body")
    )


def decode_content(content: Column | str, decoder: Decoder | None = None) -> Column:
    """Decode binary content to text with `decoder`, or as strict UTF-8 by default. Returns null on failure."""
    if decoder is None:
        return try_validate_utf8(as_column(content).cast("string"))
    return decode_with(content, lambda data: decoder(data).encode(), pa.string())


def decode_with(
    content: Column | str, decoder: Callable[[bytes], Any], result_type: pa.DataType
) -> Column:
    """Apply `decoder` to each file's bytes, e.g. to parse workbook rows. Returns null if it raises.

    A file can take many times its size in memory as Python objects, so only one is materialized at a time.
    Run the action inside `small_file_batches` to also limit the size of the buffered input batches.
    """

    def try_decode(data: bytes | None) -> Any:
        try:
            return None if data is None else decoder(data)
        except Exception as error:
            logging.getLogger(__name__).info("a file could not be decoded: %r", error)
            return None

    @arrow_udf(from_arrow_type(result_type))
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for count, file in enumerate(batch, start=1):
                results.append(pa.array([try_decode(file.as_py())], result_type))
                buffered_bytes += results[-1].nbytes
                if buffered_bytes >= _RESULT_BYTES or count == len(batch):
                    yield pa.concat_arrays(results)
                    results, buffered_bytes = [], 0

    return decode(content)


def small_file_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to decoders to about 1 MB within the block. Larger files are not split.

    Default batches can reach thousands of files as the input grows, and a worker buffers two or three at once.
    """
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_INPUT_BYTES)}
    )


def _listed_paths(scan: DataFrame) -> DataFrame:
    """Return the scan's input files, with each URI normalized to match its `path` column."""
    input_files = scan.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(scan.inputFiles(), pa.string())})
    )
    decoded_uri = url_decode(replace("uri", lit("+"), lit("%2B")))
    return input_files.select(
        regexp_replace(decoded_uri, r"\A(\w+):///", "$1:/").alias("path")
    )
