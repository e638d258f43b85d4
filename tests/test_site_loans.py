"""Tests for loan extraction. All pages built here are synthetic, including the deliberately malformed ones."""

import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, format_string, lit

from lendscope.operators import extraction, hot_keys, layouts
from lendscope.plans import site_loans
from lendscope.sources.outputs import JobOutput
from tests.brute_force.sites import SiteParser
from tests.helpers import (
    assert_same_rows,
    read_csv_output,
    read_output_table,
    read_table_rows,
    write_table,
)

SITE = "https://site.example"
NOON = datetime(2017, 5, 1, 12)

LAYOUT_JOBS = {
    "A": site_loans.loans_from_json_listings,
    "B": site_loans.loans_from_html_listings,
    "C": site_loans.loans_from_product_history,
    "D": site_loans.loans_from_table_cells,
    "E": site_loans.loans_from_plan_listings,
    "F": site_loans.loans_from_tender_pages,
    "G": site_loans.due_date_retry_patch,
}


@pytest.fixture(scope="module")
def sites(dirty_dir):
    return SiteParser(dirty_dir)


def write_site(data_dir, layout, listings, fetches):
    """Write the page tables from (status, body) listings and (path, status, body) fetches, given in ingestion order."""
    pages = [
        (i, 1, SITE, layout, i, f"{SITE}/list/{i}", NOON, *page)
        for i, page in enumerate(listings, 1)
    ]
    write_table(data_dir, "listing_pages", pages)
    write_table(
        data_dir,
        "detail_pages",
        [(i, SITE + path, NOON, *rest) for i, (path, *rest) in enumerate(fetches)],
    )


def make_projects_json(*names):
    entries = [
        {
            "name": f"<a href='/{name}'>x</a>",
            "amount": "1.5",
            "apr": "8",
            "period": "31天",
        }
        for name in names
    ]
    return json.dumps({"project": entries})


def make_due_date_page(due_date):
    return f"<title>due {due_date}</title><span class=option></span><span class=option>到期<span>{due_date}</span></span>"


@pytest.mark.parametrize("layout", LAYOUT_JOBS)
def test_layout_matches_brute_force(spark, dirty_dir, out_dir, sites, layout):
    loans_df = LAYOUT_JOBS[layout](spark, dirty_dir, out_dir)
    expected = sites.loans(layout)
    assert len(expected) > 100
    assert_same_rows(loans_df.collect(), expected)
    expected_csv_rows = [
        ["" if value is None else str(value) for value in row] for row in expected
    ]
    assert_same_rows(
        read_csv_output(spark, out_dir, "loans_csv", loans_df.columns),
        expected_csv_rows,
    )


@pytest.mark.parametrize("layout", "BCDEF")
def test_omitting_optional_end_tags_does_not_change_results(
    spark, dirty_dir, data_dir, sites, layout
):
    for table_name in ("listing_pages", "detail_pages"):
        rows = read_table_rows(dirty_dir, table_name)
        for row in rows:
            # Also strip a newline after the tag, since it would otherwise become part of the cell's text.
            row["body"] = row["body"] and re.sub(
                r"(?i)</(td|tr|li|p|dt|dd|body|html)>\n?", "", row["body"]
            )
        write_table(data_dir, table_name, rows)
    assert_same_rows(
        LAYOUT_JOBS[layout](spark, data_dir).collect(), sites.loans(layout)
    )


def test_loans_are_unchanged_when_sites_exceed_broadcast_threshold(
    spark, dirty_dir, sites, monkeypatch
):
    monkeypatch.setattr(hot_keys, "BROADCAST_ROWS", 0)
    assert_same_rows(
        site_loans.loans_from_html_listings(spark, dirty_dir).collect(),
        sites.loans("B"),
    )


def test_plan_is_independent_of_linked_site_count(spark):
    url = format_string("https://host%d.example/detail", "id").alias("url")
    response_cols = {"http_status": lit(200), "body": lit("{}")}
    fetches_df = (
        spark.range(1000)
        .select(col("id").alias("fetch_id"), url)
        .withColumns(response_cols)
    )

    def get_normalized_plan(n_sites):
        linked_sites = extraction.get_linked_sites(
            spark.range(n_sites).select(url, lit("A").alias("layout"))
        )
        details_df = extraction.parse_details(
            fetches_df, linked_sites, [layouts.JSON_LISTINGS]
        )
        assert details_df.count() == n_sites
        return re.sub(
            r"\d+", "", details_df._jdf.queryExecution().executedPlan().toString()
        )

    assert get_normalized_plan(5) == get_normalized_plan(500)


def test_duplicate_json_keys_are_accepted_and_trailing_text_is_quarantined(
    spark, data_dir, out_dir
):
    body = '{"code": 0, "code": 0, "data": {"data": [{"goodsNo": "1", "month": 1, "month": 6}, null]}}'
    valid_body = '{"data": {"data": [{"goodsNo": "2"}]}}'
    listings = [
        (200, body),
        (200, valid_body),
        *((200, valid_body + tail) for tail in (',"x":1', "}] junk", '},{"a":1')),
    ]
    large_body = json.dumps(
        {"image": "x" * 21_000_000, "data": {"userRiskInfoVO": {"borrowUse": "rent"}}}
    )
    write_site(
        data_dir,
        "A",
        listings,
        [
            ("/bid/detail?goodsNo=1", 200, large_body),
            ("/bid/detail?goodsNo=2", 200, "{}"),
        ],
    )
    loans_df = site_loans.loans_from_json_listings(spark, data_dir, out_dir).select(
        "page_id", "months", "purpose"
    )
    assert_same_rows(
        loans_df.collect(), [(1, 6, "rent"), (1, None, None), (2, None, None)]
    )
    assert sorted(
        row.page_id
        for row in read_output_table(spark, out_dir, "quarantined_pages").collect()
    ) == [3, 4, 5]
    # A well-formed detail page with no loan purpose does not need a retry.
    assert read_output_table(spark, out_dir, "retry_urls").collect() == []


def test_first_pass_writes_retry_urls(spark, dirty_dir, out_dir, sites):
    expected = sites.first_pass()
    assert_same_rows(
        site_loans.loans_from_due_date_listings(spark, dirty_dir, out_dir).collect(),
        expected,
    )
    retry_urls = {(row[2],) for row in expected if row[-1] == "retry" and row[2]}
    assert_same_rows(
        read_output_table(spark, out_dir, "retry_urls").collect(), retry_urls
    )


def test_investments_match_brute_force(spark, dirty_dir, out_dir, sites):
    investments_df = site_loans.investments_from_product_pages(
        spark, dirty_dir, out_dir
    )
    assert_same_rows(investments_df.collect(), sites.investments())
    assert (
        len(read_csv_output(spark, out_dir, "investments_csv", investments_df.columns))
        == investments_df.count()
    )


def test_malformed_json_does_not_affect_other_records(spark, data_dir, out_dir):
    body = """{"data": {"data": [
        {"goodsNo": "1", "goodsPrice": 1.5e3, "baseRate": "8,0.5", "month": 2.5, "openTime": 1522352813382},
        null, 7, {"goodsNo": "2", "goodsPrice": "1e3", "baseRate": 100000, "month": {}, "goodsTitle": " t "}]}}"""
    listings = [
        (200, body),
        (200, body[:-1]),
        (200, body + " x"),
        (503, body),
        (200, None),
        (200, '{"data": {"data": []}}'),
    ]
    detail_body = '{"data": {"userRiskInfoVO": {"borrowUse": "rent"}}}'
    fetches = [
        ("/bid/detail?goodsNo=1", 200, detail_body),
        ("/bid/detail?goodsNo=1", 404, "gone"),
    ]
    fetches += [
        ("/bid/detail?goodsNo=2", 200, detail_body),
        ("/bid/detail?goodsNo=2", 200, "<p>log in"),
    ]
    write_site(data_dir, "A", listings, fetches)
    url_prefix = f"{SITE}/bid/detail?goodsNo="
    assert_same_rows(
        site_loans.loans_from_json_listings(spark, data_dir, out_dir).collect(),
        [
            (
                1,
                0,
                url_prefix + "1",
                date(2018, 3, 29),
                1500,
                Decimal("80.5"),
                None,
                None,
                "rent",
            ),
            (1, 1, *[None] * 7),
            (1, 2, *[None] * 7),
            (1, 3, url_prefix + "2", None, None, None, None, " t ", None),
        ],
    )
    assert_same_rows(
        read_output_table(spark, out_dir, "quarantined_pages")
        .select("page_id", "problem")
        .collect(),
        [
            (2, "malformed list"),
            (3, "malformed list"),
            (4, "failed request"),
            (5, "empty body"),
        ],
    )
    assert read_output_table(spark, out_dir, "retry_urls").collect() == [
        (url_prefix + "2",)
    ]


def test_loan_amount_requires_all_tender_pages(spark, data_dir, out_dir):
    def make_fetch(nid, page_number, n_pages, *amounts):
        rows = [
            {"addtime": f"2017-01-0{page_number} 10:00:00", "account": amount}
            for amount in amounts
        ]
        return (
            f"/tenders?nid={nid}&page={page_number}",
            200,
            json.dumps({"paginator": {"pages": n_pages}, "dataRows": rows}),
        )

    entry_template = "<a target=_blank id=bid_{}></a><p class=fl>t<div class=contents><dd> 8%<dd> 3个月/等额<dd>￥1万元(可投)</div>"
    fetches = [
        make_fetch("a", 1, 2, "0.0000003", "--"),
        make_fetch("a", 2, 9, "0.0000003"),
        make_fetch("a", 3, 9, "5"),
    ]
    fetches += [make_fetch("b", 1, 0, "5"), make_fetch("c", 1, 2_000_000_000, "5")]
    write_site(
        data_dir, "F", [(200, "".join(map(entry_template.format, "abcd")))], fetches
    )
    loans_df = site_loans.loans_from_tender_pages(spark, data_dir, out_dir).select(
        "nid", "amount", "rate", "months"
    )
    expected = [
        ("a", Decimal("10000.01"), 8, 3),
        ("b", 10000, 8, 3),
        ("c", None, 8, 3),
        ("d", None, 8, 3),
    ]
    assert_same_rows(loans_df.collect(), expected)
    retry_urls = [(f"{SITE}/tenders?nid={nid}&page=1",) for nid in "cd"]
    assert_same_rows(
        read_output_table(spark, out_dir, "retry_urls").collect(), retry_urls
    )


def test_missing_and_misaligned_investment_pages_are_quarantined(
    spark, data_dir, out_dir
):
    amount = "<span class=sy_liqi_jine>5</span>"
    term = "<span class=sy_liqi_num>3</span>"
    listings = [
        (
            200,
            "<a class=sy_liqi_caozuo href=/p></a><a class=sy_liqi_caozuo href=/q></a>",
        )
    ] * 2
    fetches = [
        ("/p", 200, "<p class=page_all>总共有3页"),
        ("/p?page=1", 200, amount + 2 * term),
    ]
    write_site(data_dir, "C", listings, [*fetches, ("/p?page=3", 200, amount + term)])
    investments_df = site_loans.investments_from_product_pages(spark, data_dir, out_dir)
    assert investments_df.collect() == [(SITE + "/p", 1, 0, None, 5, 3, 3, None)]
    assert_same_rows(
        read_output_table(spark, out_dir, "quarantined_sheets")
        .select("sheet_url", "problem")
        .collect(),
        [
            (SITE + "/p?page=2", "missing sheet"),
            (SITE + "/p?page=3", "misaligned sheet"),
            (SITE + "/q", "missing sheet"),
        ],
    )


def test_retries_patch_stored_table_without_overwriting_valid_rows(
    spark, data_dir, out_dir
):
    def run_patch(listings, fetches):
        write_site(data_dir, "G", listings, fetches)
        loans = site_loans.due_date_retry_patch(spark, data_dir, out_dir).collect()
        return sorted((row.url[-1], row.title, row.status) for row in loans)

    listings = [(200, make_projects_json("a", "b", "c"))]
    fetches = [
        ("/a", 200, make_due_date_page("2018-01-01")),
        ("/b", 200, make_due_date_page("2018-02-30")),
    ]
    assert run_patch(listings, fetches) == [
        ("a", "due 2018-01-01", "ok"),
        ("b", None, "failed"),
        ("c", None, "failed"),
    ]
    fetches += [
        ("/a", 200, make_due_date_page("2019-09-09")),
        ("/b", 200, make_due_date_page("2018-02-02")),
    ]
    expected = [
        ("a", "due 2018-01-01", "ok"),
        ("b", "due 2018-02-02", "patched"),
        ("c", None, "failed"),
    ]
    assert run_patch(listings, fetches) == expected
    assert run_patch(listings, fetches) == expected
    assert read_output_table(spark, out_dir, "retry_urls").collect() == [(SITE + "/c",)]


def test_patch_rerun_parses_only_new_pages_and_pending_urls(
    spark, data_dir, out_dir, monkeypatch
):
    listings = [(200, make_projects_json("a", "b"))]
    fetches = [("/a", 200, make_due_date_page("2018-01-01")), ("/b", 503, None)]
    write_site(data_dir, "G", listings, fetches)
    site_loans.due_date_retry_patch(spark, data_dir, out_dir)

    parsed_paths = {}

    def spy_on(name):
        def spy(responses_df, *args, parse=getattr(extraction, name)):
            parsed_paths[name] = {
                row.url.removeprefix(SITE) for row in responses_df.collect()
            }
            return parse(responses_df, *args)

        monkeypatch.setattr(extraction, name, spy)

    spy_on("parse_listings")
    spy_on("parse_details")
    write_site(
        data_dir,
        "G",
        [*listings, (200, make_projects_json("c"))],
        [*fetches, ("/c", 200, make_due_date_page("2018-03-03"))],
    )
    loans = (
        site_loans.due_date_retry_patch(spark, data_dir, out_dir)
        .orderBy("url")
        .collect()
    )
    assert [row.status for row in loans] == ["ok", "failed", "ok"]
    assert parsed_paths == {
        "parse_listings": {"/list/2"},
        "parse_details": {"/b", "/c"},
    }


def test_pages_to_rate_index_resumes_without_repeating_extraction(
    spark, dirty_dir, out_dir, sites, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(site_loans, "index_by_maturity", interrupt)
        site_loans.pages_to_rate_index(spark, dirty_dir, out_dir)
    assert not JobOutput(spark, "test", out_dir).table("index").exists()

    monkeypatch.setattr(extraction, "parse_listings", interrupt)
    index_rows = site_loans.pages_to_rate_index(spark, dirty_dir, out_dir).collect()
    assert_same_rows(index_rows, sites.index())
    n_indexed_loans = sum(row.n_loans for row in index_rows if row.bucket == "all")
    assert (
        n_indexed_loans + read_output_table(spark, out_dir, "incomplete_loans").count()
        == read_output_table(spark, out_dir, "all_loans").count()
    )

    # A completed run is not resumed: the next run restarts from page extraction.
    with pytest.raises(InterruptedError):
        site_loans.pages_to_rate_index(spark, dirty_dir, out_dir)
