from decimal import Decimal

import pytest

from lendscope.plans import tenders, tenders_sql
from lendscope.session import configured
from tests.helpers import assert_matches_sql, get_executed_plan, run_sql, write_table


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (tenders.loan_funded_totals, tenders_sql.LOAN_FUNDED_TOTALS),
        (tenders.tender_pair_sum, tenders_sql.TENDER_PAIR_SUM),
        (
            tenders.purge_cancelled_loan_tenders,
            tenders_sql.PURGE_CANCELLED_LOAN_TENDERS,
        ),
        (tenders.first_shared_loan, tenders_sql.FIRST_SHARED_LOAN),
        (tenders.tender_amount_positions, tenders_sql.TENDER_AMOUNT_POSITIONS),
        (tenders.investor_holding_periods, tenders_sql.INVESTOR_HOLDING_PERIODS),
        (tenders.first_tender_per_investor, tenders_sql.FIRST_TENDER_PER_INVESTOR),
        (tenders.smallest_common_amount, tenders_sql.SMALLEST_COMMON_AMOUNT),
        (tenders.nth_latest_tender, tenders_sql.NTH_LATEST_TENDER),
        (tenders.withdrawn_tenders_first, tenders_sql.WITHDRAWN_TENDERS_FIRST),
        (tenders.tenders_resequenced, tenders_sql.TENDERS_RESEQUENCED),
        (tenders.merge_tender_feeds, tenders_sql.MERGE_TENDER_FEEDS),
        (tenders.loans_sorted_by_rate, tenders_sql.LOANS_SORTED_BY_RATE),
        (tenders.loan_list_page, tenders_sql.LOAN_LIST_PAGE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql_in_any_time_zone(spark, dirty_dir, job, sql):
    with configured(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        assert_matches_sql(job(spark, dirty_dir), dirty_dir, sql)


def test_approx_distinct_investors_is_within_tolerance(spark, dirty_dir):
    exact_counts = {
        row[:2]: row[2]
        for row in run_sql(dirty_dir, tenders_sql.EXACT_DISTINCT_INVESTORS)[1]
    }
    approx_counts = {
        row[:2]: row.investors
        for row in tenders.approx_distinct_investors(spark, dirty_dir).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert min(approx_counts.values()) >= 1


def test_pair_sum_requires_two_distinct_tenders(spark, data_dir):
    bids_by_loan = {
        1: [(1, 5000), (1, 5000)],
        2: [(2, 5000), (3, 5000)],
        3: [(4, -1), (5, 10001)],
        4: [(6, None), (7, None), (8, 10000)],
        5: [(9, 3000), (10, 3000)],
        6: [(11, None)],
    }
    rows = [
        (i, loan, 1, None, bid and Decimal(bid), "web")
        for loan, bids in bids_by_loan.items()
        for i, bid in bids
    ]
    write_table(data_dir, "tenders", rows)
    assert dict(tenders.tender_pair_sum(spark, data_dir).collect()) == {
        loan: loan in (2, 3) for loan in bids_by_loan
    }


@pytest.mark.parametrize(
    "job",
    [
        tenders.tenders_resequenced,
        tenders.withdrawn_tenders_first,
        tenders.merge_tender_feeds,
        tenders.tender_amount_positions,
        tenders.purge_cancelled_loan_tenders,
    ],
)
def test_row_numbering_scans_tenders_twice(spark, dirty_dir, job):
    assert (
        get_executed_plan(job(spark, dirty_dir)).count("FileScan parquet [tender_id")
        == 2
    )


def test_row_numbering_by_platform_uses_two_file_scans(spark, dirty_dir):
    assert (
        get_executed_plan(tenders.loans_sorted_by_rate(spark, dirty_dir)).count(
            "FileScan"
        )
        == 2
    )


@pytest.mark.parametrize("job", [tenders.nth_latest_tender, tenders.loan_list_page])
def test_small_top_n_filters_rows_before_single_shuffle(spark, dirty_dir, job):
    downstream_plan, upstream_plan = get_executed_plan(job(spark, dirty_dir)).split(
        ", Partial"
    )
    assert downstream_plan.count("Exchange") == 1 and "Exchange" not in upstream_plan
