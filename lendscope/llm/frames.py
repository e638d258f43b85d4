"""DataFrame utilities shared by the corpus operators: checkpoints, salted lookups and unique column names."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    xxhash64,
)

from lendscope.session import configured, estimated_bytes, shuffle_partitions
from lendscope.sources.folders import new_run_folder, scratch_folder

# On the JVM, `\s` matches only the space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

CheckpointFn = Callable[[DataFrame], DataFrame]


def split_words(text: Column | str) -> Column:
    """Split text on whitespace, preserving word order. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def checkpoint_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new run folder in shared storage and read it back, for results that are reused later."""
    return _parquet_round_trip(df, new_run_folder(df.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[CheckpointFn]:
    """Yield a function like `checkpoint_to_parquet` whose checkpoints are deleted when the `with` block exits."""
    checkpoint_ids = itertools.count()
    with scratch_folder(spark, name) as folder:
        yield lambda df: _parquet_round_trip(df, f"{folder}/{next(checkpoint_ids)}")


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` to use all cores, but only if the input is too small to yield one file split per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if estimated_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def hash_salt(spark: SparkSession, *columns: Column | str) -> Column:
    """Return a salt in the range [0, shuffle partitions). Hashing keeps it deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(shuffle_partitions(spark)))


def salt_lookup(lookup: DataFrame, salted_keys: DataFrame, key: str) -> DataFrame:
    """Replicate lookup rows for each distinct key and salt in `salted_keys`. Joining on both reduces hot-key skew."""
    return salted_keys.distinct().join(lookup, key)


def repeat_rows(df: DataFrame, count_col: str, batch_rows: int) -> DataFrame:
    """Repeat each row `count_col` times, generating the copies in batches distributed across all tasks."""
    offset_col = unique_column_name(df, "made")
    batches = df.withColumn(
        offset_col, explode(sequence(lit(0), col(count_col) - 1, lit(batch_rows)))
    )
    batches = batches.repartition(shuffle_partitions(df.sparkSession), *batches.columns)
    copies = sequence(lit(1), least(col(count_col) - col(offset_col), lit(batch_rows)))
    return batches.withColumn(offset_col, explode(copies)).drop(offset_col, count_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with one or more underscores so that it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        candidate
        for n in itertools.count(1)
        if (candidate := "_" * n + name) not in existing_names
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of downstream projections or filters."""
    name = unique_column_name(df, "fields")
    # The generator is an optimization barrier: unlike a plain column, it can't be inlined into filters or projections.
    exploded = df.select("*", explode(array(struct)).alias(name))
    return exploded.withColumns(
        {field: col(name)[field] for field in exploded.schema[name].dataType.names}
    ).drop(name)


def _parquet_round_trip(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # The checkpoint truncates lineage, so upstream shuffle files can be removed without waiting for garbage collection.
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
