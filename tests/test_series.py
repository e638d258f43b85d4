from datetime import date, timedelta

import numpy as np
import pytest

from lendscope.plans import series, series_sql
from tests.brute_force import series as expected
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_output_table,
    read_table_rows,
    write_table,
)

STATIONARITY_TESTS = {"adf": expected.adf, "kpss": expected.kpss, "pp": expected.pp}
TOLERANCES = {"rel_tol": 1e-6, "abs_tol": 1e-8}


@pytest.fixture(scope="module")
def folder(dirty_dir, tmp_path_factory):
    """Return a directory with the sample series plus very short, constant, minimum-length and lag-boundary series."""
    data_dir = str(tmp_path_factory.mktemp("series"))
    noise = np.random.default_rng(3).normal
    edge_cases = [
        [5.1],
        [5.1] * 7,
        [0.1] * 40,
        *(8 + noise(size=n) / 9 for n in (8, 25, 26, 27, 34, 71, 106, 107, 132)),
    ]
    start = date(2017, 1, 1)
    rows = [
        (key, start + timedelta(t), float(x))
        for key, rates in enumerate(edge_cases)
        for t, x in enumerate(rates)
    ]
    write_table(
        data_dir, "rate_series", read_table_rows(dirty_dir, "rate_series") + rows
    )
    write_table(
        data_dir, "interbank_rates", read_table_rows(dirty_dir, "interbank_rates")
    )
    return data_dir


@pytest.fixture(scope="module")
def forms(folder):
    all_series = expected.read_series(folder).items()
    return [
        (key, form, x)
        for key, (_, rates) in all_series
        for form, x in expected.levels_and_returns(rates).items()
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (series.series_smoothed_returns, series_sql.SERIES_SMOOTHED_RETURNS),
        (series.series_acf, series_sql.SERIES_ACF),
        (series.series_kpss_test, series_sql.SERIES_KPSS_TEST),
        (series.series_sliding_max, series_sql.SERIES_SLIDING_MAX),
        (series.series_best_trade, series_sql.SERIES_BEST_TRADE),
        (series.series_interbank_lead_lag, series_sql.SERIES_INTERBANK_LEAD_LAG),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), folder, sql, abs_tol=1e-10)


def test_pacf_matches_yule_walker_solution(spark, folder, forms):
    expected_rows = [
        (key, form, lag, len(x), value)
        for key, form, x in forms
        for lag, value in enumerate(
            expected.partial_autocorrelations(x, min(100, len(x) - 1)), 1
        )
    ]
    assert_same_rows(
        series.series_pacf(spark, folder).collect(), expected_rows, **TOLERANCES
    )


@pytest.mark.parametrize("lags", [None, 0])
def test_dickey_fuller(spark, folder, forms, lags):
    expected_rows = [
        (key, form, len(x), *expected.adf(x, lags))
        for key, form, x in forms
        if len(x) >= 20
    ]
    assert_same_rows(
        series.series_adf_test(spark, folder, lags=lags).collect(),
        expected_rows,
        **TOLERANCES,
    )


def test_phillips_perron(spark, folder, forms):
    expected_rows = [
        (key, form, len(x), *expected.pp(x)) for key, form, x in forms if len(x) >= 20
    ]
    assert_same_rows(
        series.series_pp_test(spark, folder).collect(), expected_rows, **TOLERANCES
    )


def test_adf_statistic_is_null_for_collinear_regressors_and_perfect_fits(
    spark, data_dir
):
    rate_fns = {1: lambda t: 5 + t / 8, 2: lambda t: 5 + 0.9**t}
    rows = [
        (key, date(2017, 1, 1) + timedelta(t), rate_fn(t))
        for key, rate_fn in rate_fns.items()
        for t in range(40)
    ]
    write_table(data_dir, "rate_series", rows)
    levels_df = series.series_adf_test(spark, data_dir, lags=0).filter("form = 'level'")
    assert [row.statistic for row in levels_df.collect()] == [None, None]


def test_stationarity_report(spark, folder, forms, out_dir):
    sample_sizes = [25, 50, 100, 250, 500, 100_000]
    critical_values = {
        "adf": [-3.6, -3.5, -3.45, -3.43, -3.42, -3.41],
        "pp": [-17.9, -19.8, -20.7, -21.3, -21.5, -21.8],
    }
    expected_rows = []
    for key, form, x in forms:
        for name, test in STATIONARITY_TESTS.items() if len(x) >= 20 else ():
            statistic = test(x)[1]
            critical = np.interp(
                len(x) - 1, sample_sizes, critical_values.get(name, [0.463] * 6)
            )
            expected_rows.append(
                (
                    key,
                    form,
                    name,
                    statistic,
                    critical,
                    None if statistic is None else statistic < critical,
                )
            )
    report = series.stationarity_report(spark, folder, out_dir).collect()
    assert_same_rows([row[:-1] for row in report], expected_rows, **TOLERANCES)
    assert read_output_table(spark, out_dir, "tests").count() == len(expected_rows)
    for row in report:
        if row.statistic is None:
            assert row.p_value is None
        elif row.test == "kpss":
            p_value_table = [0.347, 0.463, 0.574, 0.739], [0.1, 0.05, 0.025, 0.01]
            assert row.p_value == pytest.approx(
                np.interp(row.statistic, *p_value_table)
            )
        else:
            assert (
                0.01 <= row.p_value <= 0.99 and (row.p_value < 0.05) == row.stationary
            )


def test_max_run_matches_brute_force_maximum_subarray(spark, folder):
    all_series = expected.read_series(folder)
    runs = series.series_max_run(spark, folder).collect()
    assert sorted(row.series_id for row in runs) == sorted(all_series)
    for row in runs:
        days, rates = all_series[row.series_id]
        excess = rates - rates.mean()
        max_sum = pytest.approx(
            max(excess[start:].cumsum().max() for start in range(len(rates))), abs=1e-9
        )
        assert (row.n, row.run_sum) == (len(rates), max_sum)
        assert row.from_date <= row.to_date
        assert (
            excess[days.index(row.from_date) : days.index(row.to_date) + 1].sum()
            == max_sum
        )
