"""Directory utilities for any Hadoop-compatible file system the session is configured to use."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

# Writer options that force a `_SUCCESS` marker on commit, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: `spark.checkpoint.dir`. Only a local session may do without."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            "set spark.checkpoint.dir to a shared folder, or give the job an output folder"
        )
    return _create_temp_folder()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a directory for intermediate data under the shared directory, and delete it on exit."""
    folder = new_run_folder(spark, name)
    path = _hadoop_path(spark, folder)
    _file_system(spark, path).mkdirs(path)
    try:
        yield folder
    finally:
        _file_system(spark, path).delete(path, True)


def list_names(
    spark: SparkSession, folder: str, holding: str | None = None
) -> list[str]:
    """List a directory's entry names, sorted; if `holding` is set, only subdirectories containing that file."""
    pattern = _hadoop_path(spark, f"{folder}/*/{holding}" if holding else f"{folder}/*")
    paths = [
        status.getPath()
        for status in _file_system(spark, pattern).globStatus(pattern) or ()
    ]
    return sorted((path.getParent() if holding else path).getName() for path in paths)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single small file to `target`, overwriting any existing file."""
    source_path = _hadoop_path(spark, source)
    target_path = _hadoop_path(spark, target)
    reader = _file_system(spark, source_path).open(source_path)
    writer = _file_system(spark, target_path).create(target_path, True)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        reader, writer, spark._jsc.hadoopConfiguration(), True
    )


@cache
def _create_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="lendscope-")


def _hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path):
    return path.getFileSystem(spark._jsc.hadoopConfiguration())
