"""Skew-tolerant running sums and maxima over groups of any size.

A window function processes each group in a single task, so large groups are first divided into
contiguous splits. The window runs within each split, and its results are merged with a small table of
per-split aggregates. The result is exact regardless of the split boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, lit, when

from lendscope.operators.hot_keys import split_large_groups


@dataclass(frozen=True)
class RowOrder:
    """An ordering specification: rows are partitioned by `keys` and sorted ascending on `by`.

    With no keys, the whole table is one group. `by` must uniquely identify rows within a group; set
    `drop_copies` to deduplicate input that may contain identical rows. If the input is expensive to
    compute, set `like` to a cheaper DataFrame with roughly the same rows, used to detect large groups.
    """

    keys: Sequence[str]
    by: Sequence[Column | str]
    drop_copies: bool = False
    like: DataFrame | None = None


def running_sums(
    df: DataFrame, order: RowOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add each value's sum over the preceding rows (`<name>_before`) and the whole group (`<name>_overall`)."""
    return _running_aggregate(
        df, order, values, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def running_maxima(
    df: DataFrame, order: RowOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add each value's maximum over the preceding rows (`<name>_before`) and the whole group (`<name>_overall`)."""
    return _running_aggregate(df, order, values, F.max, greatest)


def _running_aggregate(
    df: DataFrame,
    order: RowOrder,
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    split_df = split_large_groups(df, order.keys, order.by, order.like or df)
    split_keys = [*order.keys, "_is_cut", "_piece"]
    split_df = (
        split_df.distinct() if order.drop_copies else split_df.repartition(*split_keys)
    )

    def build_window_aggs(
        window: WindowSpec, inputs: Mapping[str, Column | str], prefix: str
    ) -> dict[str, Column]:
        frame_ends = {"before": -1, "overall": Window.unboundedFollowing}
        return {
            f"{prefix}_{name}_{suffix}": agg_fn(value).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, value in inputs.items()
            for suffix, end in frame_ends.items()
        }

    local_df = split_df.withColumns(
        build_window_aggs(
            Window.partitionBy(*split_keys).orderBy(*order.by), values, "_local"
        )
    )
    split_aggs_df = _aggregate_splits(
        split_df,
        split_keys,
        {f"_{name}": agg_fn(value) for name, value in values.items()},
    )
    cross_split_aggs = build_window_aggs(
        Window.partitionBy(*split_keys[:-1]).orderBy("_piece"),
        {name: f"_{name}" for name in values},
        "_carried",
    )
    cross_split_df = split_aggs_df.withColumns(cross_split_aggs).select(
        *(col(name).alias(f"_of_{name}") for name in split_keys), *cross_split_aggs
    )

    join_conditions = [col(name).eqNullSafe(col(f"_of_{name}")) for name in split_keys]
    # The broadcast table has one row per split of a large group, so the number of splits bounds its size.
    joined_df = local_df.join(broadcast(cross_split_df), join_conditions, "left")
    result_cols = []
    for name in values:
        before = merge_fn(col(f"_local_{name}_before"), col(f"_carried_{name}_before"))
        overall = coalesce(f"_carried_{name}_overall", f"_local_{name}_overall")
        result_cols += [
            before.alias(f"{name}_before"),
            overall.alias(f"{name}_overall"),
        ]
    return joined_df.select(*df.columns, *result_cols)


def _aggregate_splits(
    df: DataFrame, split_keys: Sequence[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute per-split aggregates for the groups that were split.

    The aggregation deliberately reads every row and column, as the window does, so Spark reuses one exchange
    for both. Filtering rows or pruning columns would cause a second table scan.
    """
    is_split = col("_is_cut")
    n_split_rows = count(when(is_split, F.hash(*df.columns))).alias("_n_cut_rows")
    grouped = df.groupBy(
        *(when(is_split, col(name)).alias(name) for name in split_keys)
    )
    return grouped.agg(
        n_split_rows, *(expr.alias(name) for name, expr in agg_exprs.items())
    ).filter("_n_cut_rows > 0")
