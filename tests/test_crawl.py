import hashlib
import json
from datetime import datetime

import pytest

from lendscope.plans import crawl, crawl_sql
from lendscope.sources.outputs import JobOutput
from lendscope.sources.tables import SCHEMAS
from tests.brute_force.sites import SiteParser
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_output_table,
    read_table_rows,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (crawl.subpage_fetch_plan, crawl_sql.SUBPAGE_FETCH_PLAN),
        (crawl.missing_listing_pages, crawl_sql.MISSING_LISTING_PAGES),
        (crawl.listing_upsert, crawl_sql.LISTING_UPSERT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql(spark, dirty_dir, job, sql):
    assert_matches_sql(job(spark, dirty_dir), dirty_dir, sql)


def test_frontier_matches_brute_force(spark, dirty_dir):
    assert_same_rows(
        crawl.detail_link_frontier(spark, dirty_dir).collect(),
        SiteParser(dirty_dir).frontier(),
    )


def test_retry_queue_preserves_all_responses(spark, dirty_dir, out_dir):
    assert_matches_sql(
        crawl.retry_queue(spark, dirty_dir, out_dir), dirty_dir, crawl_sql.RETRY_QUEUE
    )
    expected = [
        (
            row["url"],
            row["body"],
            "delivered" if row["http_status"] == 200 and row["body"] else "failed",
        )
        for table in ("listing_pages", "detail_pages")
        for row in read_table_rows(dirty_dir, table)
    ]
    assert_same_rows(
        read_output_table(spark, out_dir, "responses")
        .select("url", "body", "outcome")
        .collect(),
        expected,
    )


def test_upsert_keeps_latest_record_after_late_or_replayed_batches(spark, out_dir):
    table = crawl.listings_table(JobOutput(spark, "test", out_dir))
    for day, loan in [
        (2, {"goodsTitle": "new"}),
        (1, {"goodsTitle": "old", "month": 6}),
        (1, {"goodsTitle": "old"}),
    ]:
        body = json.dumps({"data": {"data": [{"goodsNo": "7", **loan}]}})
        page = (day, 1, "site", "A", 1, "url", datetime(2017, 1, day), 200, body)
        crawl.upsert_listings(
            table,
            crawl.extract_listing_observations(
                spark.createDataFrame([page], SCHEMAS["listing_pages"])
            ),
        )
    actual = table.read().select("title", "months", "first_seen", "last_seen").collect()
    assert actual == [("new", None, datetime(2017, 1, 1), datetime(2017, 1, 2))]


def test_folder_ingest_preserves_bytes_and_skips_already_loaded_files(
    spark, tmp_path, out_dir
):
    files = {
        ("A", 1): "借款\r\n🌱\n",
        ("B", 2): "借款\r\n🌱\n",
        ("B", 30): "\N{ZERO WIDTH NO-BREAK SPACE} ",
    }
    for n_files in (2, 3):
        for (layout, page_id), body in list(files.items())[:n_files]:
            (tmp_path / "responses" / layout).mkdir(parents=True, exist_ok=True)
            (tmp_path / "responses" / layout / f"{page_id}.html").write_bytes(
                body.encode()
            )
        ingested_df = crawl.page_folder_ingest(
            spark, str(tmp_path / "responses"), out_dir
        )
    expected = [
        (i, layout, len(body), hashlib.sha256(body.encode()).hexdigest())
        for (layout, i), body in files.items()
    ]
    assert_same_rows(ingested_df.collect(), expected)
    assert sorted(
        row.body for row in read_output_table(spark, out_dir, "pages").collect()
    ) == sorted(files.values())
