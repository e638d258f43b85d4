"""Moving statistics over many daily series. Frames and lags count rows, not calendar days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    log,
    posexplode,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from lendscope.functions.arrays import array_sum
from lendscope.functions.text import as_column

# Values that differ by less than this share of their size are equal but for floating-point error.
_NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Panel:
    """The layout of a table of daily series: `keys` name a series, which has at most one row per `day`.

    That bounds the length of a series by the calendar, however large the table is. Windows over a
    series, and arrays of its values, rely on this bound: aggregate or de-duplicate raw rows first.
    """

    keys: Sequence[str]
    day: str

    def window(self, first: int | None = None, last: int = 0) -> WindowSpec:
        """A series in date order; with `first`, the frame of rows from `first` to `last`."""
        ordered = Window.partitionBy(*self.keys).orderBy(self.day)
        return ordered if first is None else ordered.rowsBetween(first, last)

    def so_far(self, last: int = 0) -> WindowSpec:
        """The frame from the start of the series to the row `last` rows from the current one."""
        return self.window(Window.unboundedPreceding, last)

    def whole(self) -> WindowSpec:
        """The frame of the whole series."""
        return self.so_far(Window.unboundedFollowing)

    def in_order(self, value: Column | str) -> Column:
        """An aggregate: the series' values as an array in date order."""
        return sort_array(
            collect_list(struct(self.day, as_column(value).alias("value")))
        )["value"]


def moving_average(column: str, panel: Panel, size: int) -> Column:
    """The mean of the last `size` rows; null unless all of them have a value."""
    return _aggregate_full_window(avg, column, panel.window(1 - size), size)


def centered_mean(column: str, panel: Panel, size: int) -> Column:
    """The mean of the `size` rows around the current one; null unless all of them have a value.

    They are added in rising order. The same values then always give the same mean, and no later test or model
    can take rounding noise for movement.
    """
    values = collect_list(column).over(panel.window(-((size - 1) // 2), size // 2))
    return when(F.size(values) == size, array_sum(sort_array(values)) / size)


def sliding_max(column: str, panel: Panel, size: int) -> Column:
    """The greatest of the last `size` rows; null unless all of them have a value."""
    return _aggregate_full_window(F.max, column, panel.window(1 - size), size)


def lag_diff(column: str, panel: Panel, lag: int) -> Column:
    """The change since `lag` rows earlier."""
    return col(column) - F.lag(column, lag).over(panel.window())


def log_return(column: str, panel: Panel) -> Column:
    """The logarithm of the value's ratio to the one before it."""
    return log(try_divide(column, F.lag(column).over(panel.window())))


def lagged_values(column: str, panel: Panel, max_lag: int) -> Column:
    """An array whose k-th element is the value k rows earlier, for k from 0 to `max_lag`."""
    ordered = panel.window()
    return array(
        column, *(F.lag(column, lag).over(ordered) for lag in range(1, max_lag + 1))
    )


def cross_correlation(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    recent_y: str,
    same_days: str | None = None,
) -> DataFrame:
    """Pearson's correlation of `x` with each lag in `recent_y` (see `recent_values`), over complete pairs.

    Gives `lag`, `n_pairs` and `correlation`, which is null with under two pairs or a constant side.
    To compare a few series, name their day column as `same_days`: a day then counts only if all have a pair.
    """
    pairs = df.select("*", col(x).alias("_x"), posexplode(recent_y).alias("lag", "_y"))
    if same_days is not None:
        n_series = df.select(count_distinct(struct(*keys))).scalar()
        n_complete = count(col("_x") + col("_y")).over(
            Window.partitionBy(same_days, "lag")
        )
        pairs = pairs.withColumn("_y", when(n_complete == n_series, col("_y")))
    n_pairs = regr_count("_y", "_x")
    sxx = regr_sxx("_y", "_x")
    syy = regr_syy("_y", "_x")
    x_varies = sxx > n_pairs * F.pow(regr_avgx("_y", "_x") * _NOISE_TOLERANCE, 2)
    y_varies = syy > n_pairs * F.pow(regr_avgy("_y", "_x") * _NOISE_TOLERANCE, 2)
    correlation = when(
        x_varies & y_varies, try_divide(regr_sxy("_y", "_x"), sqrt(sxx * syy))
    )
    return pairs.groupBy(*keys, "lag").agg(
        n_pairs.alias("n_pairs"), correlation.alias("correlation")
    )


def best_trade(df: DataFrame, panel: Panel, price: str) -> DataFrame:
    """Each series' purchase and later sale with the greatest gain or least loss; earlier dates win ties."""
    quote = struct(col(price).alias("price"), col(panel.day).alias("day"))
    sales = df.withColumn("_buy", F.min(quote).over(panel.so_far(-1))).filter(
        col("_buy").isNotNull()
    )
    trade = struct(
        (col("_buy.price") - col(price)).alias("loss"),
        col(panel.day).alias("sell_date"),
        col("_buy.day").alias("buy_date"),
        col("_buy.price").alias(f"buy_{price}"),
        col(price).alias(f"sell_{price}"),
    )
    best = (
        sales.groupBy(*panel.keys)
        .agg(F.min(trade).alias("_trade"))
        .select(*panel.keys, "_trade.*")
    )
    gain = col(f"sell_{price}") - col(f"buy_{price}")
    return best.select(
        *panel.keys,
        "buy_date",
        "sell_date",
        f"buy_{price}",
        f"sell_{price}",
        gain.alias("gain"),
    )


def max_run_sum(df: DataFrame, panel: Panel, column: str) -> DataFrame:
    """Each series' run of consecutive rows with the greatest sum: `n`, `run_sum`, `from_date`, `to_date`."""
    summed = df.withColumns(
        {
            "_through": F.sum(column).over(panel.so_far()),
            "_before": coalesce(F.sum(column).over(panel.so_far(-1)), lit(0)),
        }
    )
    # The best run that ends at a row starts where the sum of the rows before it is least.
    runs = summed.withColumn(
        "_start", F.min(struct("_before", panel.day)).over(panel.so_far())
    )
    run = struct(
        (col("_through") - col("_start._before")).alias("run_sum"),
        col("_start")[panel.day].alias("from_date"),
        col(panel.day).alias("to_date"),
    )
    best = runs.groupBy(*panel.keys).agg(
        count("*").alias("n"), F.max(run).alias("_run")
    )
    return best.select(*panel.keys, "n", "_run.*")


def deviation_from_mean(column: str, panel: Panel) -> Column:
    """The value less the mean of its series; exactly zero throughout a constant series."""
    whole = panel.whole()
    varies = F.min(column).over(whole) < F.max(column).over(whole)
    return when(varies, col(column) - avg(column).over(whole)).otherwise(0.0)


def _aggregate_full_window(
    aggregate, column: str, frame: WindowSpec, size: int
) -> Column:
    return when(count(column).over(frame) == size, aggregate(column).over(frame))
