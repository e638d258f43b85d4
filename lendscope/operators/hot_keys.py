"""Mitigate data skew by distributing the rows of hot keys across tasks.

Hot keys are detected from a small sample of rows. The sample only affects load balancing:
every row is processed, and any sample gives the same, exact result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendscope.functions.text import as_column
from lendscope.session import estimated_bytes, shuffle_partitions

# Splits are hash-partitioned, so it takes several per partition to balance the load.
SPLITS_PER_PARTITION = 8
SAMPLES_PER_SPLIT = 16

# Broadcast threshold on a table's estimated size.
BROADCAST_BYTES = 8 << 20
# Broadcast threshold on the row count of a narrow table (a few numeric columns).
BROADCAST_ROWS = 200_000

# Assumed upper bound on a row's size on disk. A wrong estimate only changes the sample size.
_STORED_ROW_BYTES = 128
_UNKNOWN_SIZE = 2**62


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, based on the size of its source files."""
    return estimated_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has few rows. `df` should be cheap to count."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], cell_rows: int = 10_000
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on the join keys. Both should be cheap to scan.

    Each hot key is salted on both sides, forming a grid whose cells get about `cell_rows` rows from each side.
    """
    sides = {
        "_left": left.withColumn("_key", xxhash64(*keys)),
        "_right": right.withColumn("_key", xxhash64(*keys)),
    }
    left_keys, right_keys = (
        rows.select("_key", lit(side).alias("_side")) for side, rows in sides.items()
    )
    salt_counts = (
        ceil(count_if(col("_side") == side) / cell_rows).alias(f"{side}_bands")
        for side in sides
    )
    grid_sizes = left_keys.union(right_keys).groupBy("_key").agg(*salt_counts)
    hot_keys = _broadcast_largest(
        grid_sizes,
        greatest("_left_bands", "_right_bands") - 1,
        "_key",
        _max_splits(left),
    )

    def salt_and_replicate(this_side: str, other_side: str) -> DataFrame:
        n_salts, n_replicas = (
            greatest(f"{side}_bands", lit(1)) for side in (this_side, other_side)
        )
        salted = (
            sides[this_side]
            .join(hot_keys, "_key", "left")
            .withColumn(this_side, pmod(xxhash64(*sides[this_side].columns), n_salts))
        )
        return salted.withColumn(
            other_side, explode(sequence(lit(0), n_replicas - 1))
        ).drop(*hot_keys.columns)

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which should be cheap to scan, to a lookup table with one row per key.

    A small lookup is broadcast. Otherwise the rows of each hot key are salted by a hash of their
    values, and only the lookup rows for those keys are replicated, once per salt.
    """
    joined = (
        rows.join(broadcast(lookup), key, how)
        if fits_broadcast(lookup)
        else _join_with_salt(rows, lookup, key, how)
    )
    return joined.select(
        *rows.columns, *(name for name in joined.columns if name not in rows.columns)
    )


def split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    like: DataFrame,
) -> DataFrame:
    """Split the groups that are large in `like` into contiguous ranges of `order_by`.

    Adds `_is_cut`, whether the row's group was split, and `_piece`, the index of its split within the group.
    """
    max_splits = _max_splits(df)
    helper_columns = {
        # Without keys this is always zero, but Spark can't constant-fold it out of the join condition.
        "_group": xxhash64(*keys) if keys else xxhash64(order_by[0]).bitwiseAND(0),
        "_place": struct(
            *(as_column(column).alias(f"by_{i}") for i, column in enumerate(order_by))
        ),
    }
    sample = _sample_by_hash(
        like.withColumns(helper_columns).select(*helper_columns), max_splits
    )
    boundaries = F.filter(
        sort_array(collect_set("_place")), lambda _, i: (i + 1) % SAMPLES_PER_SPLIT == 0
    )
    group_boundaries = sample.groupBy("_group").agg(
        F.slice(boundaries, 1, max_splits - 1).alias("_cuts")
    )

    rows = df.withColumns({**helper_columns, "_piece": lit(0)})
    rows = rows.join(
        _broadcast_largest(group_boundaries, F.size("_cuts"), "_group", max_splits),
        "_group",
        "left",
    )
    # Binary search for the number of range boundaries at or before the row, one projection per bit.
    for bit in reversed(range((max_splits - 1).bit_length())):
        step = 1 << bit
        rows = rows.withColumn(
            "_piece",
            expr(f"_piece + if(get(_cuts, _piece + {step - 1}) <= _place, {step}, 0)"),
        )
    # The generator keeps the optimizer from inlining the search, which would double the expression at every step.
    split_index = explode(array("_piece")).alias("_piece")
    return rows.select(
        *df.columns, col("_cuts").isNotNull().alias("_is_cut"), split_index
    )


def _join_with_salt(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    max_splits = _max_splits(rows)
    sample_counts = (
        _sample_by_hash(rows, max_splits).groupBy(key).agg(count("*").alias("_salts"))
    )
    hot_keys = _broadcast_largest(
        sample_counts, col("_salts") - SAMPLES_PER_SPLIT, key, max_splits
    )
    # Null keys never match, so their rows can be spread across all salts.
    n_salts = when(col(key).isNull(), max_splits).otherwise(
        least(coalesce("_salts", lit(1)), lit(max_splits))
    )
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(F.hash(*rows.columns), n_salts)
    )
    non_null_lookup = lookup.filter(col(key).isNotNull()).join(hot_keys, key, "left")
    replicated_lookup = non_null_lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def _max_splits(df: DataFrame) -> int:
    """Return the maximum number of splits per key, reached when one key holds all rows."""
    return SPLITS_PER_PARTITION * shuffle_partitions(df.sparkSession)


def _sample_by_hash(df: DataFrame, n_splits: int) -> DataFrame:
    """Sample the rows with the smallest hashes, so the sample is deterministic across task retries.

    The hash cutoff is estimated from the size of the source files, which avoids a pass to count the rows.
    """
    sample_size = n_splits * SAMPLES_PER_SPLIT
    source = df._jdf.queryExecution().analyzed().collectLeaves().head()
    size_bytes = int(source.stats().sizeInBytes())
    estimated_rows = size_bytes / _STORED_ROW_BYTES if size_bytes < _UNKNOWN_SIZE else 0
    normalized_hash = shiftrightunsigned(xxhash64(*df.columns), 1) / 2.0**63
    return (
        df.filter(normalized_hash * estimated_rows < sample_size)
        .distinct()
        .orderBy(normalized_hash)
        .limit(sample_size)
    )


def _broadcast_largest(
    groups: DataFrame, size: Column, key: str, limit: int
) -> DataFrame:
    """Broadcast the `limit` largest groups with a positive `size`.

    The limit bounds the broadcast size for any input. Groups beyond it are simply not split.
    """
    return broadcast(groups.filter(size > 0).orderBy(size.desc(), key).limit(limit))
