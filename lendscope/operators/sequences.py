"""Number, reorder, merge and search ordered groups of rows.

These operators avoid processing a whole group in a single task: they either aggregate before the
shuffle or use the running sums and maxima, which split large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    inline,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from lendscope.operators.running import RowOrder, running_maxima, running_sums


def number_rows(
    df: DataFrame, order: RowOrder, into: str = "pos", start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers within each ordered group, beginning at `start`."""
    counts_df = running_sums(df, order, {"rows": lit(1)})
    return counts_df.select(*df.columns, (col("rows_before") + start).alias(into))


def resequence(df: DataFrame, order: RowOrder, shift: int) -> DataFrame:
    """Add each row's `pos` and its positions after reversing the group or rotating it right or left by `shift`."""
    counts_df = running_sums(df, order, {"rows": lit(1)})
    pos = col("rows_before")
    length = col("rows_overall")
    return counts_df.select(
        *df.columns,
        pos.alias("pos"),
        (length - 1 - pos).alias("reversed_pos"),
        pmod(pos + shift, length).alias("right_pos"),
        pmod(pos - shift, length).alias("left_pos"),
    )


def stable_partition(df: DataFrame, order: RowOrder, predicate: Column) -> DataFrame:
    """Add each row's `pos` and its `new_pos` after a stable partition that puts rows matching `predicate` first."""
    counts_df = running_sums(
        df, order, {"rows": lit(1), "moved": _indicator(predicate)}
    )
    unmatched_pos = col("moved_overall") + col("rows_before") - col("moved_before")
    new_pos = when(predicate, col("moved_before")).otherwise(unmatched_pos)
    return counts_df.select(
        *df.columns, col("rows_before").alias("pos"), new_pos.alias("new_pos")
    )


def merge_ordered(df: DataFrame, order: RowOrder, is_left: Column) -> DataFrame:
    """Merge two feeds, where `is_left` identifies the rows of the left feed.

    `merged_pos` follows `order`. `alternating_pos` interleaves the feeds, starting with the left,
    and appends the remaining rows of the longer feed.
    """
    counts_df = running_sums(df, order, {"rows": lit(1), "left": _indicator(is_left)})
    left_pos = col("left_before")
    n_left = col("left_overall")
    right_pos = col("rows_before") - left_pos
    n_right = col("rows_overall") - n_left
    alternating_pos = when(is_left, left_pos + least(left_pos, n_right)).otherwise(
        right_pos + least(right_pos + 1, n_left)
    )
    return counts_df.select(
        *df.columns,
        col("rows_before").alias("merged_pos"),
        alternating_pos.alias("alternating_pos"),
    )


def value_positions(
    df: DataFrame, order: RowOrder, column: str, search_values: Sequence
) -> DataFrame:
    """Return the first and last position of each search value per group (-1 if absent), and the group's length."""
    literals = [lit(value).cast(df.schema[column].dataType) for value in search_values]
    position_structs = []
    for literal in literals:
        pos = when(col(column) == literal, col("pos"))
        first_pos, last_pos = (
            coalesce(agg_fn(pos), lit(-1)) for agg_fn in (F.min, F.max)
        )
        position_structs.append(
            struct(
                literal.alias("probe"),
                first_pos.alias("first_pos"),
                last_pos.alias("last_pos"),
            )
        )
    positions_df = (
        number_rows(df, order)
        .groupBy(*order.keys)
        .agg(array(*position_structs).alias("spans"), count("*").alias("n"))
    )
    return positions_df.select(*order.keys, inline("spans"), col("n").alias("length"))


def paginate(df: DataFrame, order: RowOrder, page: int, size: int) -> DataFrame:
    """Return the requested page of each group, with each row's `pos`. Page numbers start at 1."""
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    end = page * size
    if order.keys and end < _window_group_limit_threshold(df):
        numbered_df = _top_n_per_group(df, order, order.by, end)
    else:
        numbered_df = number_rows(df, order)
    return numbered_df.filter(col("pos").between(end - size, end - 1))


def nth_from_last(df: DataFrame, order: RowOrder, n: int) -> DataFrame:
    """Return the n-th row from the end of each group with at least `n` rows; `n=1` selects the last row."""
    if order.keys and n < _window_group_limit_threshold(df):
        result_df = _top_n_per_group(
            df, order, [desc(column) for column in order.by], n
        ).filter(col("pos") == n - 1)
    else:
        result_df = running_sums(df, order, {"rows": lit(1)}).filter(
            col("rows_overall") - col("rows_before") == n
        )
    return result_df.select(*df.columns)


def has_pair_sum(
    df: DataFrame, keys: Sequence[str], row_id_col: str, column: str, target
) -> DataFrame:
    """Check whether each group has two distinct rows that sum to `target`; duplicate rows count once.

    A value and its complement have the same `least(value, target - value)`, so grouping by it avoids a self-join.
    """
    value = col(column)
    has_distinct_pair = F.min(value) < F.max(value)
    has_equal_pair = (F.min(value) * 2 == target) & (
        F.min(row_id_col) < F.max(row_id_col)
    )
    grouped = df.groupBy(*keys, least(value, lit(target) - value).alias("_lesser"))
    matches_df = grouped.agg((has_distinct_pair | has_equal_pair).alias("_match"))
    return matches_df.groupBy(*keys).agg(
        coalesce(bool_or("_match"), lit(False)).alias("has_pair")
    )


def find_smallest_common_value(
    df: DataFrame, keys: Sequence[str], column: str, feed_predicates: Sequence[Column]
) -> DataFrame:
    """Return each group's smallest value common to all feeds, or null. Each predicate selects one feed's rows."""
    feed_flags = array(*(F.max(_indicator(predicate)) for predicate in feed_predicates))
    values_df = df.groupBy(*keys, column).agg(
        (array_min(feed_flags) == 1).alias("_common")
    )
    return values_df.groupBy(*keys).agg(
        F.min(when(col("_common"), col(column))).alias(column)
    )


def find_first_shared_item(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    position_col: str,
    in_path_a: Column,
    in_path_b: Column,
) -> DataFrame:
    """For each group with a path A, return its first item that is also in path B, or nulls if there is none."""
    grouped = df.filter(in_path_a | in_path_b).groupBy(*keys, item_col)
    items_df = grouped.agg(
        F.min(when(in_path_a, col(position_col))).alias("_first"),
        bool_or(in_path_b).alias("_shared"),
    )
    shared_pos = when(col("_shared"), col("_first"))
    path_a_groups = items_df.filter(col("_first").isNotNull()).groupBy(*keys)
    return path_a_groups.agg(
        F.min(shared_pos).alias(position_col),
        min_by(item_col, shared_pos).alias(item_col),
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each group's overlapping date intervals (inclusive bounds); `n_intervals` counts the inputs per result.

    Intervals are pre-aggregated by start date, so a window partition has at most one row per calendar day.
    """
    starts_df = df.groupBy(*keys, start_col).agg(
        F.max(end_col).alias(end_col), count("*").alias("_n")
    )
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries_df = starts_df.withColumn(
        "_opens",
        when(coalesce(col(start_col) > prev_max_end, lit(True)), col(start_col)),
    )
    periods_df = boundaries_df.withColumn(
        start_col,
        F.max("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return periods_df.groupBy(*keys, start_col).agg(
        F.max(end_col).alias(end_col), F.sum("_n").alias("n_intervals")
    )


def find_missing_id_ranges(
    df: DataFrame, keys: Sequence[str], id_col: str, predicate: Column
) -> DataFrame:
    """Return the ID ranges, from 1 to each group's maximum ID, that have no row matching `predicate`."""
    ids_df = (
        df.filter(col(id_col) >= 1)
        .groupBy(*keys, id_col)
        .agg((F.max(_indicator(predicate)) == 1).alias("_here"))
    )
    current_id = col(id_col)
    is_present = col("_here")
    running_max_df = running_maxima(
        ids_df,
        RowOrder(keys, [id_col]),
        {"held": when(is_present, current_id), "any": current_id},
    )
    # A gap ends just before an ID that is present, or at the group's maximum ID.
    gaps_df = running_max_df.filter(
        is_present | (current_id == col("any_overall"))
    ).select(
        *keys,
        (coalesce("held_before", lit(0)) + 1).alias("first_missing"),
        (current_id - is_present.cast("int")).alias("last_missing"),
    )
    gap_sizes_df = gaps_df.withColumn(
        "n_missing", col("last_missing") - col("first_missing") + 1
    )
    return gap_sizes_df.filter(col("n_missing") > 0)


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _window_group_limit_threshold(df: DataFrame) -> int:
    """Return the rank threshold up to which Spark applies a per-group limit before a ranking window's shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _top_n_per_group(
    df: DataFrame, order: RowOrder, sort_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group. Duplicates share a dense rank, so only the result needs deduplicating."""
    ranked_df = df.withColumn(
        "_rank", dense_rank().over(Window.partitionBy(*order.keys).orderBy(*sort_cols))
    )
    top_df = ranked_df.filter(col("_rank") <= n).select(
        *df.columns, (col("_rank") - 1).cast("bigint").alias("pos")
    )
    return top_df.distinct() if order.drop_copies else top_df
