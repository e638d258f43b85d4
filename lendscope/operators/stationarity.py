"""Stationarity tests for time series packed into array columns.

Each test adds two columns, `<test>_lags` and the statistic `<test>`, so tests can be chained in a
single pass over the data. Undefined statistics (e.g. for a constant series) are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    col,
    concat,
    expr,
    floor,
    get,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from lendscope.functions.regression import (
    constant,
    lagged,
    least_squares,
    predecessors,
    trend,
)
from lendscope.functions.statistics import centered, interpolate, long_run_variance
from lendscope.operators.records import with_computed

MIN_OBSERVATIONS = 20

# Quantiles of the unit-root statistics with constant and trend, by sample size (Fuller, 1976).
SAMPLE_SIZES = (25, 50, 100, 250, 500, 100_000)
ADF_QUANTILES = {
    0.01: (-4.38, -4.15, -4.04, -3.99, -3.98, -3.96),
    0.025: (-3.95, -3.80, -3.73, -3.69, -3.68, -3.66),
    0.05: (-3.60, -3.50, -3.45, -3.43, -3.42, -3.41),
    0.10: (-3.24, -3.18, -3.15, -3.13, -3.13, -3.12),
    0.90: (-1.14, -1.19, -1.22, -1.23, -1.24, -1.25),
    0.95: (-0.80, -0.87, -0.90, -0.92, -0.93, -0.94),
    0.975: (-0.50, -0.58, -0.62, -0.64, -0.65, -0.66),
    0.99: (-0.15, -0.24, -0.28, -0.31, -0.32, -0.33),
}
PP_QUANTILES = {
    0.01: (-22.5, -25.7, -27.4, -28.4, -28.9, -29.5),
    0.025: (-19.9, -22.4, -23.6, -24.4, -24.8, -25.1),
    0.05: (-17.9, -19.8, -20.7, -21.3, -21.5, -21.8),
    0.10: (-15.6, -16.8, -17.5, -18.0, -18.1, -18.3),
    0.90: (-3.66, -3.71, -3.74, -3.75, -3.76, -3.77),
    0.95: (-2.51, -2.60, -2.62, -2.64, -2.65, -2.66),
    0.975: (-1.53, -1.66, -1.73, -1.78, -1.78, -1.79),
    0.99: (-0.43, -0.65, -0.75, -0.82, -0.84, -0.87),
}
# Upper-tail critical values for level stationarity (Kwiatkowski, Phillips, Schmidt and Shin, 1992).
KPSS_CRITICAL = {0.10: 0.347, 0.05: 0.463, 0.025: 0.574, 0.01: 0.739}


def adf_test(series_df: DataFrame, lags: int | None = None) -> DataFrame:
    """Compute the augmented Dickey-Fuller statistic with constant and trend. Defaults to cbrt(n - 1) lags."""
    lag_order = floor(cbrt(col("n") - 0.5)) if lags is None else lit(lags)
    diffs = zip_with(
        lagged("values", 0, 1), lagged("values", 1, 1), lambda curr, prev: curr - prev
    )
    prepared_df = with_computed(
        series_df, {"adf_lags": lag_order.cast("int"), "_changes": diffs}
    )
    n_lags = col("adf_lags")
    target = lagged("_changes", 0, n_lags)
    base_regressors = array(
        constant(target), trend(target), lagged("values", 1, n_lags + 1)
    )
    fit = least_squares(
        target, concat(base_regressors, predecessors("_changes", n_lags))
    )
    return prepared_df.withColumn("adf", get(fit["t_values"], 2)).drop("_changes")


def kpss_test(series_df: DataFrame, lags: int | None = None) -> DataFrame:
    """Compute the KPSS statistic. Unlike ADF and PP, the null hypothesis is level stationarity."""

    def accumulate(acc: Column, deviation: Column) -> Column:
        cumsum = acc["running"] + deviation
        return struct(
            cumsum.alias("running"), (acc["squares"] + cumsum * cumsum).alias("squares")
        )

    prepared_df = with_computed(
        series_df,
        {"kpss_lags": _bandwidth(col("n"), lags), "_deviations": centered("values")},
    )
    sums = aggregate(
        "_deviations",
        struct(lit(0.0).alias("running"), lit(0.0).alias("squares")),
        accumulate,
    )
    statistic = try_divide(
        sums["squares"],
        F.pow("n", 2) * long_run_variance("_deviations", col("kpss_lags")),
    )
    return prepared_df.withColumn("kpss", statistic).drop("_deviations")


def pp_test(series_df: DataFrame, lags: int | None = None) -> DataFrame:
    """Compute the Phillips-Perron Z(alpha) statistic with constant and trend."""
    target, m = lagged("values", 0, 1), col("n") - 1
    fit = least_squares(
        target, array(constant(target), trend(target), lagged("values", 1, 1))
    )
    fitted_df = with_computed(series_df, {"pp_lags": _bandwidth(m, lags), "_fit": fit})
    var_diff = long_run_variance("_fit.residuals", col("pp_lags")) - try_divide(
        "_fit.rss", m
    )
    statistic = m * (get("_fit.coefficients", 2) - 1) - try_divide(
        F.pow(m, 6) * var_diff, 24 * col("_fit.det")
    )
    return fitted_df.withColumn("pp", statistic).drop("_fit")


def run_all_tests(series_df: DataFrame) -> DataFrame:
    """Run the ADF, PP and KPSS tests with their default lags."""
    return kpss_test(pp_test(adf_test(series_df)))


def evaluate_stationarity(
    stats_df: DataFrame, keys: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Evaluate the output of `run_all_tests` at significance level `alpha`.

    Returns one row per series and `test`, with `statistic`, `critical`, `stationary` and `p_value`.
    Critical values and p-values are interpolated from the published tables and clipped to their range.
    """
    if alpha not in KPSS_CRITICAL:
        raise ValueError(f"alpha must be one of {sorted(KPSS_CRITICAL)}")
    kpss_quantiles = {
        probability: (value,) * len(SAMPLE_SIZES)
        for probability, value in KPSS_CRITICAL.items()
    }
    test_structs = (
        struct(
            lit(name).alias("test"),
            col(name).alias("statistic"),
            _double_array(table).alias("chances"),
            array(*map(_double_array, table.values())).alias("quantiles"),
            lit(list(table).index(alpha)).alias("level"),
        )
        for name, table in {
            "adf": ADF_QUANTILES,
            "kpss": kpss_quantiles,
            "pp": PP_QUANTILES,
        }.items()
    )
    quantiles = transform(
        "quantiles",
        lambda row: interpolate(col("n") - 1, _double_array(SAMPLE_SIZES), row),
    )
    tests_df = stats_df.select(*keys, "n", inline(array(*test_structs))).withColumn(
        "quantiles", quantiles
    )
    statistic = col("statistic")
    critical_value = get("quantiles", "level")
    return tests_df.select(
        *keys,
        "test",
        statistic,
        critical_value.alias("critical"),
        (statistic < critical_value).alias("stationary"),
        interpolate(statistic, col("quantiles"), col("chances")).alias("p_value"),
    )


def _bandwidth(n: Column, lags: int | None) -> Column:
    return floor(4 * sqrt(sqrt(n / 100))).cast("int") if lags is None else lit(lags)


def _double_array(values) -> Column:
    return expr(f"array({', '.join(f'{value}D' for value in values)})")
