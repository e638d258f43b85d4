"""Skew-tolerant lookup joins, deduplication and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lendscope.functions.text import as_column, trim_whitespace
from lendscope.operators.hot_keys import fits_broadcast, salted_join


def attach_details(
    df: DataFrame, details: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `df` to `details`, which has one row per join key. Null keys never match.

    Spark broadcasts `details` if it is small enough, and otherwise splits the skewed partitions.
    Skew join optimization requires both sides to come directly from a shuffle, which an aggregate on the
    same key prevents. The null-safe comparison hashes differently, so each side gets its own shuffle.
    """
    lookup = details.filter(col(key).isNotNull()).withColumnRenamed(key, "_lookup_key")
    return df.join(lookup, col(key).eqNullSafe(col("_lookup_key")), how).drop(
        "_lookup_key"
    )


def delete_matching(df: DataFrame, to_delete: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key is not in `to_delete` (a left anti join)."""
    return salted_join(df, to_delete.select(key).distinct(), key, "left_anti")


def dedupe_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`. Aggregates map-side before the shuffle."""
    return _one_row_per_key(df, keys, order_by, max_by)


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Aggregates map-side before the shuffle."""
    return _one_row_per_key(df, keys, order_by, min_by)


def join_first_match(
    queries: DataFrame, matches: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Left join each query to its first match by `order_by`, keeping unmatched queries."""
    return salted_join(
        queries, dedupe_keep_first(matches, [key], order_by), key, "left"
    )


def map_lookup(df: DataFrame, column: str, lookup: DataFrame, into: str) -> DataFrame:
    """Add the column `into` by mapping `column` through `lookup`, falling back to the original value.

    `lookup` has three columns, in order: line number, key and value. Keys and values are trimmed,
    rows containing a null are dropped, and duplicate keys resolve to the highest line number.
    """
    line_column, key_column, value_column = lookup.columns
    entries = lookup.select(
        line_column,
        trim_whitespace(key_column).alias(column),
        trim_whitespace(value_column).alias("_translation"),
    )
    latest_entries = dedupe_keep_last(entries.dropna(), [column], [line_column]).drop(
        line_column
    )
    joined = attach_details(
        df,
        broadcast(latest_entries) if fits_broadcast(lookup) else latest_entries,
        column,
    )
    return joined.withColumn(into, coalesce("_translation", column)).drop(
        "_translation"
    )


def patch_failed_rows(
    base: DataFrame, retries: DataFrame, key: str, is_failed: Column
) -> DataFrame:
    """Update the failed rows of `base` from their matching row in `retries`, leaving all other rows unchanged."""
    columns = [name for name in retries.columns if name != key]
    joined = attach_details(
        base, retries.select(key, struct(*columns).alias("_retry")), key
    )
    should_update = is_failed & col("_retry").isNotNull()
    updates = {
        name: when(should_update, col("_retry")[name]).otherwise(col(name))
        for name in columns
    }
    return joined.withColumns(updates).drop("_retry")


def conform_to_schema(
    df: DataFrame, schema: str, mapping: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Select, rename and cast columns to match a DDL schema. Missing columns and failed casts become null."""
    sources = {**{name: name for name in df.columns}, **(mapping or {})}
    return df.select(
        *(
            as_column(sources.get(field.name, lit(None)))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def union_platforms(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _one_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    """Deduplicate on `keys` using `agg_func` (`min_by` or `max_by`).

    Columns are aggregated independently to allow hash aggregation, so rows that tie on `order_by` must be identical.
    """
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    aggregates = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)
