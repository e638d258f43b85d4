"""Compare daily lending rates with the interbank curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct

from lendscope.operators.windows import (
    Panel,
    cross_correlation,
    moving_average,
    lagged_values,
)

TENORS = ("m1", "m3", "m6", "y1")


def unpivot_tenors(tenors: Sequence[str] = TENORS) -> Column:
    """Return a generator column that unpivots the curve's tenor columns into rows of `tenor` and `quote`."""
    return inline(
        array(
            *(
                struct(lit(name).alias("tenor"), col(name).alias("quote"))
                for name in tenors
            )
        )
    )


def join_benchmark(
    rates: DataFrame, panel: Panel, curve: DataFrame, window_size: int
) -> DataFrame:
    """Inner join each series to the curve's quotes, then add `smoothed`, the moving average of `rate`.

    The join comes first so that the average only covers market days.
    """
    # The curve is safe to broadcast: it has at most one row per calendar day.
    market_day_rates = rates.join(
        broadcast(curve.withColumnRenamed("rate_date", panel.day)), panel.day
    )
    return market_day_rates.withColumn(
        "smoothed", moving_average("rate", panel, window_size)
    )


def benchmark_lead_lag(
    rates_with_quotes: DataFrame,
    panel: Panel,
    max_lag: int,
    tenor: Column | None = None,
    common_days_only: bool = False,
) -> DataFrame:
    """Correlate the quotes from `join_benchmark` with the smoothed rate lagged by 0 to `max_lag` market days.

    All tenors are used unless `tenor` selects one for each series. With `common_days_only`, each
    lag uses only the days on which all series have a complete pair.
    """
    with_lags = rates_with_quotes.withColumn(
        "_recent", lagged_values("smoothed", panel, max_lag)
    )
    by_tenor = with_lags.select(*panel.keys, panel.day, "_recent", unpivot_tenors())
    if tenor is not None:
        by_tenor = by_tenor.filter(col("tenor") == tenor)
    return cross_correlation(
        by_tenor,
        [*panel.keys, "tenor"],
        "quote",
        "_recent",
        panel.day if common_days_only else None,
    )
