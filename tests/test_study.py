from datetime import datetime

import pytest

from lendscope.plans import rate_index
from lendscope.plans.study import scrapes_to_market_study
from tests.helpers import read_output_table, write_table
from tests.test_site_loans import NOON, SITE, make_due_date_page, make_projects_json


def test_bucket_edges_month_length_and_tender_unit_are_configurable(
    spark, data_dir, out_dir
):
    # These pages are synthetic test data.
    tender_listing = "<a target=_blank id=bid_n></a><p class=fl>t<div class=contents><dd> 8%<dd> 3个月/等额<dd>￥1万元(可投)</div>"
    tender_page = '{"paginator": {"pages": 1}, "dataRows": [{"addtime": "2017-01-01", "account": "2"}]}'
    listings = enumerate([("F", tender_listing), ("G", make_projects_json("a"))])
    fetches = enumerate(
        [
            ("/tenders?nid=n&page=1", tender_page),
            ("/a", make_due_date_page("2017-02-01")),
        ]
    )
    write_table(
        data_dir,
        "listing_pages",
        [
            (i, 1, SITE, layout, 1, SITE, NOON, 200, body)
            for i, (layout, body) in listings
        ],
    )
    write_table(
        data_dir,
        "detail_pages",
        [(i, SITE + path, NOON, 200, body) for i, (path, body) in fetches],
    )
    export_csv = "Date, Value(Yuan), Rate, Maturity(day)\n2017-01-01, 7, 8, 62"
    write_table(
        data_dir, "loan_exports", [(1, "p", "a.csv", datetime(2017, 1, 1), export_csv)]
    )
    write_table(data_dir, "interbank_rates", [])

    study_df = scrapes_to_market_study(
        spark, data_dir, out_dir, bucket_edges=(2,), days_per_month=31, tender_unit="元"
    )
    counts = sorted(study_df.select("bucket", "n_loans", "correlations", "n").collect())
    assert counts == [
        ("2m", 2, None, None),
        ("all", 3, None, None),
        ("over_2m", 1, None, None),
    ]
    loans_df = read_output_table(spark, out_dir, "all_loans").select("months", "amount")
    assert sorted(loans_df.collect()) == [(1, 15_000), (2, 7), (3, 3)]


def test_reports_reject_missing_loans_and_non_increasing_bucket_edges(
    spark, sample_dir, out_dir
):
    with pytest.raises(FileNotFoundError):
        rate_index.rate_index_report(spark, sample_dir, loans_dir=out_dir)
    with pytest.raises(ValueError, match="must rise"):
        rate_index.term_structure(spark, sample_dir, bucket_edges=(3, 1))
