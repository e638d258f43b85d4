from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from lendscope.plans import market, market_sql, rate_index, rate_index_sql
from lendscope.session import configured
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    read_output_table,
    write_table,
)

DAY, NEXT_DAY = date(2017, 6, 1), date(2017, 6, 2)
EARLY = datetime(2017, 12, 31, 23, 59)
LATE = datetime(2018, 1, 1)


def write_loans(data_dir, loans):
    """Write the loans table from (date, amount, rate, months, arrival time) tuples."""
    rows = [
        (
            i,
            "p",
            day,
            Decimal(amount),
            None,
            rate and Decimal(rate),
            months,
            None,
            None,
            arrival_time,
        )
        for i, (day, amount, rate, months, arrival_time) in enumerate(loans)
    ]
    write_table(data_dir, "loans", rows)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (rate_index.rate_index_report, rate_index_sql.RATE_INDEX_REPORT),
        (rate_index.rate_index_by_maturity, rate_index_sql.RATE_INDEX_BY_MATURITY),
        (rate_index.rate_index_for_period, rate_index_sql.RATE_INDEX_FOR_PERIOD),
        (rate_index.rate_index_late_refresh, rate_index_sql.RATE_INDEX_LATE_REFRESH),
        (rate_index.term_structure, rate_index_sql.TERM_STRUCTURE),
        (rate_index.interbank_overlay, rate_index_sql.INTERBANK_OVERLAY),
        (rate_index.interbank_lead_lag, rate_index_sql.INTERBANK_LEAD_LAG),
        (rate_index.platform_rate_premium, rate_index_sql.PLATFORM_RATE_PREMIUM),
        (
            rate_index.investor_weighted_rate_index,
            rate_index_sql.INVESTOR_WEIGHTED_RATE_INDEX,
        ),
        (rate_index.approx_rate_quantiles, rate_index_sql.MONTHLY_RATE_QUANTILES),
        (
            rate_index.interbank_lead_lag_on_shared_days,
            rate_index_sql.INTERBANK_LEAD_LAG_ON_SHARED_DAYS,
        ),
        (market.screened_rate_index, market_sql.SCREENED_RATE_INDEX),
        (market.outstanding_loan_book, market_sql.OUTSTANDING_LOAN_BOOK),
        (market.platform_concentration, market_sql.PLATFORM_CONCENTRATION),
        (market.rate_by_purpose, market_sql.RATE_BY_PURPOSE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql_in_any_time_zone(spark, dirty_dir, job, sql):
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Shanghai"}):
        assert_matches_sql(job(spark, dirty_dir), dirty_dir, sql)


def test_index_handles_incomplete_loans_and_zero_volume(spark, data_dir):
    loans = [
        (DAY, 100, 10, 0),
        (DAY, 300, 20, None),
        (DAY, 900, None, 1),
        (NEXT_DAY, 0, 10, 13),
        (None, 5, 5, 1),
    ]
    write_loans(data_dir, [(*loan, EARLY) for loan in loans])
    assert_same_rows(
        rate_index.rate_index_for_period(spark, data_dir).collect(),
        [
            ("1m", DAY, 10.0, 100, 1),
            ("all", DAY, 17.5, 400, 2),
            ("over_12m", NEXT_DAY, None, 0, 1),
            ("all", NEXT_DAY, None, 0, 1),
        ],
    )


def test_period_filter_excludes_lower_bound_and_is_pushed_down(spark, data_dir):
    write_loans(data_dir, [(DAY, 1, 1, 1, EARLY), (NEXT_DAY, 1, 1, 1, EARLY)])
    index_df = rate_index.rate_index_for_period(
        spark, data_dir, after=str(DAY), through=str(NEXT_DAY)
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThan(loan_date,2017-06-01)" in get_executed_plan(index_df)
    assert {row.loan_date for row in index_df.collect()} == {NEXT_DAY}


def test_rerun_overwrites_all_bucket_files(spark, data_dir, out_dir):
    write_loans(data_dir, [(DAY, 1, 5, 24, EARLY)])
    rate_index.rate_index_by_maturity(spark, data_dir, out_dir)
    write_loans(data_dir, [(NEXT_DAY, 1, 8, 1, EARLY), (DAY, 1, "7.5", 1, EARLY)])
    rate_index.rate_index_by_maturity(spark, data_dir, out_dir)
    files = {
        file.stem: file.read_text() for file in Path(out_dir, "index_tsv").glob("*.tsv")
    }
    header = "\tDate\tRate\n"
    populated_files = dict.fromkeys(
        ["1m", "all"], header + "0\t2017-06-01\t7.5\n1\t2017-06-02\t8.0\n"
    )
    assert files == populated_files | dict.fromkeys(
        ["3m", "6m", "12m", "over_12m"], header
    )


def test_late_refresh_upserts_only_affected_days_without_double_counting(
    spark, data_dir, out_dir
):
    loans = [
        (DAY, 100, 10, None, EARLY),
        (NEXT_DAY, 100, 10, None, EARLY),
        (NEXT_DAY, 100, 20, None, LATE),
    ]
    write_loans(data_dir, loans)
    rate_index.rate_index_late_refresh(spark, data_dir, out_dir)
    write_loans(data_dir, [*loans, (NEXT_DAY, 200, 30, None, LATE)])
    assert_same_rows(
        rate_index.rate_index_late_refresh(spark, data_dir, out_dir).collect(),
        [
            ("all", DAY, 10.0, 10.0, 1, "kept"),
            ("all", NEXT_DAY, 10.0, 22.5, 3, "revised"),
        ],
    )
    upserts_df = spark.read.parquet(*map(str, Path(out_dir, "index").glob("*-changes")))
    assert {row.loan_date for row in upserts_df.collect()} == {NEXT_DAY}


def test_screened_index_excludes_rates_with_misplaced_decimal_point(
    spark, data_dir, out_dir
):
    write_loans(
        data_dir, [(DAY, 100, rate, None, EARLY) for rate in (7, 8, 9, 80, "0.8")]
    )
    assert_same_rows(
        market.screened_rate_index(spark, data_dir, out_dir).collect(),
        [("all", DAY, 8.0, 20.96, 3, 2)],
    )
    assert sorted(
        row.rate
        for row in read_output_table(spark, out_dir, "excluded_loans").collect()
    ) == [Decimal("0.8"), 80]


def test_correlation_is_null_for_constant_rate(spark, data_dir):
    days = [date(2017, 6, day) for day in range(1, 29)]
    write_loans(
        data_dir, [(day, f"{day.day * 7}.13", "8.1", None, EARLY) for day in days]
    )
    write_table(
        data_dir, "interbank_rates", [(day, *[day.day / 10] * 4) for day in days]
    )
    lead_lag_df = rate_index.interbank_lead_lag(spark, data_dir).select(
        "lag", "n_pairs", "correlation"
    )
    assert_same_rows(
        lead_lag_df.collect(), [(lag, 22 - lag, None) for lag in range(10)]
    )


def test_shared_days_require_paired_observations_in_every_bucket(spark, data_dir):
    days = [DAY + timedelta(t) for t in range(6)]
    rates = {1: {0: 1, 1: 2, 2: 3, 4: 5, 5: 9}, 6: {1: 8, 2: 7, 3: 1, 4: 5, 5: 1}}
    write_loans(
        data_dir,
        [
            (days[t], 1, rates[months][t], months, EARLY)
            for months in rates
            for t in rates[months]
        ],
    )
    write_table(
        data_dir,
        "interbank_rates",
        [(day, 0, 0, t if t < 5 else None, 0) for t, day in enumerate(days)],
    )
    rows = rate_index.interbank_lead_lag_on_shared_days(
        spark, data_dir, smoothing=1, max_lag=1
    ).collect()
    # The shared days at lag 0 are 1, 2 and 4. Lag 1 excludes day 1 because the 6m bucket has no earlier observation.
    assert {(row.lag, row.n_pairs) for row in rows} == {(0, 3), (1, 2)}
    lag_zero_correlations = [
        (row.bucket, row.correlation) for row in rows if row.lag == 0
    ]
    assert_same_rows(lag_zero_correlations, [("1m", 1.0), ("6m", -1.0), ("all", None)])


def write_small_market(data_dir):
    loans = [
        (1, "a", DAY, 100, 10, 0, " car "),
        (1, "a", DAY, 100, 10, 0, " car "),
        (2, "b", NEXT_DAY, 300, 6, 1, "c ar"),
        (3, "c", NEXT_DAY, 500, 4, 3, "check later"),
    ]
    rows = [
        (*fields, Decimal(amount), None, Decimal(rate), term, None, purpose, EARLY)
        for *fields, amount, rate, term, purpose in loans
    ]
    write_table(data_dir, "loans", rows)


def test_loan_book_counts_each_loan_once_until_repaid(spark, data_dir):
    write_small_market(data_dir)
    loan_book_df = (
        market.outstanding_loan_book(spark, data_dir)
        .filter("bucket = 'all'")
        .drop("bucket")
    )
    expected = [
        (0, 100, 10.0, 1),
        (1, 900, 48 / 9, 3),
        (30, 800, 4.75, 2),
        (31, 500, 4.0, 1),
        (91, 0, None, 0),
    ]
    assert_same_rows(
        loan_book_df.collect(),
        [(DAY + timedelta(t), *metrics) for t, *metrics in expected],
    )


def test_concentration_uses_same_row_weights_as_index(spark, data_dir):
    write_small_market(data_dir)
    expected = [
        ("1m", 2, "b", 0.6, 0.52),
        ("3m", 1, "c", 1.0, 1.0),
        ("all", 3, "c", 0.5, 0.38),
    ]
    assert_same_rows(
        market.platform_concentration(spark, data_dir).drop("month").collect(), expected
    )


def test_rate_by_purpose_ignores_whitespace_and_excludes_placeholders(spark, data_dir):
    write_small_market(data_dir)
    rates = market.rate_by_purpose(spark, data_dir).collect()
    assert_same_rows(rates, [("car", "1m", 7.0, 400, 2), ("car", "all", 7.0, 400, 2)])
