"""Preprocess daily time series for analysis and compute their correlograms.

Smoothing uses window functions. Statistical tests and models then consume each series *packed* into one
row, with a `values` array and its length `n`. A series has at most one value per calendar day, so
each row stays small and the work is parallelized across series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    try_divide,
)

from lendscope.functions.statistics import centered, partial_autocorrelations, power_sum
from lendscope.operators.records import explode_values, with_computed
from lendscope.operators.windows import Panel, centered_mean, log_return
from lendscope.session import shuffle_partitions

SMOOTHING_WINDOW = 7
MIN_RETURNS_TO_MODEL = 100

# Per-row overhead far exceeds the cost of a multiplication, so `acf` sums this many products in each row.
_PRODUCTS_PER_ROW = 16


def filter_positive_series(df: DataFrame, panel: Panel, column: str) -> DataFrame:
    """Keep distinct rows with a positive value and repartition them by series for downstream steps."""
    positive_df = (
        df.filter(col(column) > 0).select(*panel.keys, panel.day, column).distinct()
    )
    # Downstream steps are compute-heavy on little data, so set the partition count to prevent AQE coalescing.
    return positive_df.repartition(shuffle_partitions(df.sparkSession), *panel.keys)


def smooth(
    series_df: DataFrame, panel: Panel, column: str, window_size: int = SMOOTHING_WINDOW
) -> DataFrame:
    """Compute the centered moving average `level` and its `log_return`, dropping rows with an incomplete window."""
    levels_df = series_df.select(
        *panel.keys, panel.day, centered_mean(column, panel, window_size).alias("level")
    ).dropna(subset=["level"])
    return levels_df.withColumn("log_return", log_return("level", panel))


def pack_levels_and_returns(smoothed_df: DataFrame, panel: Panel) -> DataFrame:
    """Pack each series into two rows: its levels (`form` = 'level') and its returns (`form` = 'return')."""
    packed_df = smoothed_df.groupBy(*panel.keys).agg(
        panel.in_order(struct("level", "log_return")).alias("rows")
    )
    values_by_form = {
        "level": col("rows.level"),
        "return": array_compact("rows.log_return"),
    }
    form_structs = array(
        *(
            struct(lit(form).alias("form"), values.alias("values"))
            for form, values in values_by_form.items()
        )
    )
    return packed_df.select(*panel.keys, inline(form_structs)).withColumn(
        "n", size("values").cast("bigint")
    )


def pack_returns(
    smoothed_df: DataFrame, panel: Panel, min_returns: int = MIN_RETURNS_TO_MODEL
) -> DataFrame:
    """Pack each non-constant return series with at least `min_returns` values, adding `days` and `last_level`."""
    grouped = smoothed_df.dropna(subset=["log_return"]).groupBy(*panel.keys)
    packed_df = grouped.agg(
        count("*").alias("n"),
        max_by("level", panel.day).alias("last_level"),
        panel.in_order(struct(panel.day, "log_return")).alias("rows"),
    )
    returns_df = packed_df.withColumns(
        {"values": col("rows.log_return"), "days": col("rows")[panel.day]}
    ).drop("rows")
    return returns_df.filter(
        (col("n") >= min_returns) & (array_min("values") < array_max("values"))
    )


def acf(packed_df: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """Compute the autocorrelation `acf` at each `lag` from 0 to min(max_lag, n - 1); null for a constant series."""
    centered_df = with_computed(
        packed_df.filter(col("n") > 0), {"d": centered("values")}
    ).select(*keys, "n", "d")
    lags = sequence(lit(0), least(lit(max_lag), size("d") - 1))
    lags_df = centered_df.withColumn("squares", power_sum("d", 2)).withColumn(
        "lag", explode(lags)
    )
    batches_df = lags_df.withColumn(
        "t", explode(sequence("lag", size("d") - 1, lit(_PRODUCTS_PER_ROW)))
    )
    product_sum_sql = " + ".join(
        f"coalesce(get(d, t + {i}) * get(d, t + {i} - lag), 0)"
        for i in range(_PRODUCTS_PER_ROW)
    )
    return batches_df.groupBy(*keys, "lag", "n").agg(
        try_divide(F.sum(expr(product_sum_sql)), F.max("squares")).alias("acf")
    )


def pacf(acf_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the partial autocorrelation `pacf` at each `lag` >= 1 from the output of `acf`."""
    acf_by_lag = Panel(keys, "lag").in_order("acf").alias("acf")
    packed_df = acf_df.filter(col("lag") > 0).groupBy(*keys, "n").agg(acf_by_lag)
    pacf_df = explode_values(
        packed_df, partial_autocorrelations("acf"), [*keys, "n"], "pacf"
    )
    return pacf_df.select(*keys, (col("pos") + 1).alias("lag"), "n", "pacf")
