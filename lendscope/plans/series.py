"""Descriptive statistics and stationarity tests for a panel of daily rate series.

A series consists of the deduplicated rows of one series_id with a positive rate, ordered by date. Its levels
are its seven-row moving averages, and its returns are the log returns between consecutive levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendscope.operators import stationarity, windows
from lendscope.operators.interbank import benchmark_lead_lag, join_benchmark
from lendscope.operators.series import (
    SMOOTHING_WINDOW,
    acf,
    pacf,
    pack_levels_and_returns,
    filter_positive_series,
    smooth,
)
from lendscope.operators.windows import Panel
from lendscope.sources.outputs import JobOutput
from lendscope.sources.tables import load

SERIES = Panel(["series_id"], "rate_date")
FORM_KEYS = ("series_id", "form")


def series_smoothed_returns(
    spark: SparkSession, data_dir: str, *, lag: int = 7
) -> DataFrame:
    """Compute each series' levels, their differences over `lag` rows and their log returns."""
    level_diff = windows.lag_diff("level", SERIES, lag).alias(f"diff_{lag}")
    return _load_smoothed_rates(spark, data_dir).select(
        "series_id", "rate_date", "level", level_diff, "log_return"
    )


def series_acf(spark: SparkSession, data_dir: str, *, max_lag: int = 100) -> DataFrame:
    """Compute the autocorrelations of each series' levels and returns."""
    return acf(
        pack_levels_and_returns(_load_smoothed_rates(spark, data_dir), SERIES),
        FORM_KEYS,
        max_lag,
    )


def series_pacf(spark: SparkSession, data_dir: str, *, max_lag: int = 100) -> DataFrame:
    """Compute the partial autocorrelations of each series' levels and returns."""
    return pacf(series_acf(spark, data_dir, max_lag=max_lag), FORM_KEYS)


def series_adf_test(
    spark: SparkSession, data_dir: str, *, lags: int | None = None
) -> DataFrame:
    """Compute the augmented Dickey-Fuller unit-root statistic for each series' levels and returns."""
    return _select_test_result(
        stationarity.adf_test(_load_testable_series(spark, data_dir), lags), "adf"
    )


def series_kpss_test(
    spark: SparkSession, data_dir: str, *, lags: int | None = None
) -> DataFrame:
    """Compute the KPSS level-stationarity statistic for each series' levels and returns."""
    return _select_test_result(
        stationarity.kpss_test(_load_testable_series(spark, data_dir), lags), "kpss"
    )


def series_pp_test(
    spark: SparkSession, data_dir: str, *, lags: int | None = None
) -> DataFrame:
    """Compute the Phillips-Perron unit-root statistic for each series' levels and returns."""
    return _select_test_result(
        stationarity.pp_test(_load_testable_series(spark, data_dir), lags), "pp"
    )


def stationarity_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = 0.05,
) -> DataFrame:
    """Report whether each series' levels and returns are stationary under the ADF, KPSS and Phillips-Perron tests.

    Writes the `tests` table.
    """
    test_results = stationarity.evaluate_stationarity(
        stationarity.run_all_tests(_load_testable_series(spark, data_dir)),
        FORM_KEYS,
        alpha,
    )
    return JobOutput(spark, "stationarity_report", out_dir).publish(
        "tests", test_results
    )


def series_sliding_max(
    spark: SparkSession, data_dir: str, *, size: int = 21
) -> DataFrame:
    """Compute each series' maximum rate over a sliding window of `size` rows, dropping incomplete windows."""
    max_rate = windows.sliding_max("rate", SERIES, size).alias("max_rate")
    return (
        _load_rates(spark, data_dir)
        .select("series_id", "rate_date", max_rate)
        .dropna(subset=["max_rate"])
    )


def series_best_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' maximum gain from one date to a later one, or its smallest loss if the rate only falls."""
    return windows.best_trade(_load_rates(spark, data_dir), SERIES, "rate")


def series_max_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' run of consecutive rows with the largest total excess over its mean (maximum subarray)."""
    excess_rates = _load_rates(spark, data_dir).withColumn(
        "excess", windows.deviation_from_mean("rate", SERIES)
    )
    return windows.max_run_sum(excess_rates, SERIES, "excess")


def series_interbank_lead_lag(
    spark: SparkSession, data_dir: str, *, max_lag: int = 9
) -> DataFrame:
    """Correlate lags of each series, smoothed over trading days, with every tenor of the interbank rate."""
    rates_with_benchmark = join_benchmark(
        _load_rates(spark, data_dir),
        SERIES,
        load(spark, data_dir, "interbank_rates"),
        SMOOTHING_WINDOW,
    )
    return benchmark_lead_lag(rates_with_benchmark, SERIES, max_lag)


def _load_smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return smooth(_load_rates(spark, data_dir), SERIES, "rate")


def _load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_positive_series(load(spark, data_dir, "rate_series"), SERIES, "rate")


def _load_testable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_levels_and_returns(
        _load_smoothed_rates(spark, data_dir), SERIES
    ).filter(col("n") >= stationarity.MIN_OBSERVATIONS)


def _select_test_result(test_results: DataFrame, test_name: str) -> DataFrame:
    return test_results.select(
        *FORM_KEYS,
        "n",
        col(f"{test_name}_lags").alias("lags"),
        col(test_name).alias("statistic"),
    )
