"""Jobs that track crawl state: missing pages, the crawl frontier, and the latest state of each listing."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    length,
    lit,
    max_by,
    regexp_extract,
    sha2,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lendscope.functions.text import build_url, slice_text
from lendscope.operators.extraction import (
    extract_links,
    is_http_ok,
    is_http_ok_with_body,
    extract_listed_loans,
    parse_listings,
)
from lendscope.operators.joins import dedupe_keep_last, union_platforms
from lendscope.operators.layouts import JSON_LISTINGS, LAYOUTS, TENDER_PAGES
from lendscope.operators.records import expand_pages
from lendscope.operators.sequences import find_missing_id_ranges
from lendscope.session import run_concurrently
from lendscope.sources.files import read_pages
from lendscope.sources.outputs import JobOutput, KeyedTable
from lendscope.sources.tables import load, load_repartitioned

LISTING_KEYS = ("site", "goods_no")
LISTING_VALUES = ("amount", "rate", "months", "title")


def detail_link_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find detail URLs linked from listing pages that have not yet been fetched successfully.

    Writes the `frontier` table for the next crawl.
    """
    links_df = extract_links(
        load_repartitioned(spark, data_dir, "listing_pages"), LAYOUTS
    )
    urls_df = links_df.groupBy("url").agg(
        count("*").alias("n_links"), F.min("page_id").alias("first_page_id")
    )
    fetches_by_url = load(spark, data_dir, "detail_pages").groupBy("url")
    attempts_df = fetches_by_url.agg(
        count("*").alias("n_failed"), bool_or(is_http_ok()).alias("answered")
    )
    frontier_df = urls_df.join(attempts_df, "url", "left").filter(
        ~col("answered").eqNullSafe(True)
    )
    out = JobOutput(spark, "detail_link_frontier", out_dir)
    return out.publish("frontier", frontier_df.drop("answered").fillna({"n_failed": 0}))


def subpage_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each loan's tender page URLs from the page count on its first page, and flag those already fetched."""
    pages = load(spark, data_dir, "detail_pages").filter(
        is_http_ok() & col("url").contains("/tenders?nid=")
    )
    first_pages_df = pages.filter(col("url").endswith("&page=1")).select(
        col("url").alias("parent_url"),
        "fetch_id",
        TENDER_PAGES.page_count(col("body")).alias("n_sheets"),
    )
    parents_df = dedupe_keep_last(first_pages_df, ["parent_url"], ["fetch_id"]).drop(
        "fetch_id"
    )
    planned_df = expand_pages(parents_df, "n_sheets").withColumn(
        "url", build_url("{}{}", slice_text("parent_url", 0, -1), "sheet")
    )
    fetched_df = pages.select("url").distinct().withColumn("fetched", lit(True))
    joined_df = planned_df.join(fetched_df, "url", "left")
    return joined_df.select(
        "parent_url", "sheet", "url", col("fetched").isNotNull().alias("fetched")
    )


def missing_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of listing pages that were not fetched successfully in each crawl."""
    return find_missing_id_ranges(
        load(spark, data_dir, "listing_pages"), ["crawl_id"], "page_no", is_http_ok()
    )


def retry_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find listing and detail page requests for which every attempt failed.

    Writes these requests to `retry_list`, and all responses to `responses`, partitioned by outcome.
    """
    listings_df = load(spark, data_dir, "listing_pages").withColumnRenamed(
        "page_id", "id"
    )
    details_df = load(spark, data_dir, "detail_pages").withColumnRenamed(
        "fetch_id", "id"
    )
    responses_df = union_platforms(
        [
            listings_df.withColumn("source", lit("listing")),
            details_df.withColumn("source", lit("detail")),
        ]
    )
    requests_df = responses_df.groupBy("source", "crawl_id", "url").agg(
        bool_or(is_http_ok_with_body()).alias("delivered"),
        F.max("id").alias("last_id"),
        count("*").alias("attempts"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        max_by("http_status", "id").alias("last_status"),
    )
    retries_df = requests_df.filter(~col("delivered")).select(
        "source",
        "last_id",
        "crawl_id",
        "url",
        "attempts",
        "first_at",
        "last_at",
        "last_status",
    )
    outcome = when(is_http_ok_with_body(), "delivered").otherwise("failed")
    out = JobOutput(spark, "retry_queue", out_dir)
    published_df, _ = run_concurrently(
        spark,
        partial(out.publish, "retry_list", retries_df),
        partial(
            out.publish,
            "responses",
            responses_df.withColumn("outcome", outcome),
            ["outcome"],
        ),
    )
    return published_df


def listing_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Return the latest record for each loan in the JSON listings, with first-seen and last-seen timestamps.

    Splits the fetch time range into `batches` equal intervals and upserts each into the `listings` table.
    """
    table = listings_table(JobOutput(spark, "listing_upsert", out_dir))
    pages = load(spark, data_dir, "listing_pages")
    min_ts, max_ts = (
        pages.agg(*(unix_micros(agg_func("fetched_at")) for agg_func in (F.min, F.max)))
        .fillna(0)
        .first()
    )
    batch_bounds = [
        timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * i // batches))
        for i in range(batches + 1)
    ]
    observations_df = extract_listing_observations(pages)
    for start, end in pairwise(batch_bounds):
        upsert_listings(
            table,
            observations_df.filter(
                (col("last_seen") >= start) & (col("last_seen") < end)
            ),
        )
    return table.read().select(
        *LISTING_KEYS, *LISTING_VALUES, "first_seen", "last_seen"
    )


def listings_table(out: JobOutput) -> KeyedTable:
    """Return the keyed table that holds the latest state of each listing."""
    return out.keyed_table("listings", LISTING_KEYS, _current_listings)


def extract_listing_observations(pages: DataFrame) -> DataFrame:
    """Extract one row per loan occurrence on a JSON listing page, using the `listings` table schema."""
    loans_df = extract_listed_loans(
        parse_listings(pages, [JSON_LISTINGS]), JSON_LISTINGS
    ).withColumnRenamed("link", "goods_no")
    timestamp_cols = (
        col("fetched_at").alias(name) for name in ("first_seen", "last_seen")
    )
    return loans_df.filter(col("goods_no").isNotNull()).select(
        *LISTING_KEYS, *timestamp_cols, "page_id", "pos", *LISTING_VALUES
    )


def upsert_listings(table: KeyedTable, sightings: DataFrame) -> None:
    """Upsert a batch, keeping the latest observation per key. Safe for replayed and out-of-order batches."""
    table.upsert(_current_listings(sightings))


def page_folder_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest responses from `<data_dir>/<layout>/<page_id>.<extension>` and return their sizes and digests.

    Appends files that have not been ingested yet, including their contents, to the `pages` table.
    """
    table = JobOutput(spark, "page_folder_ingest", out_dir).table("pages")
    path_pattern = r"([^/]+)/(-?[0-9]+)(?:\.[^/]*)?\z"
    ingested_paths_df = table.read().select("path") if table.exists() else None
    new_files_df = table.unseen(read_pages(spark, data_dir, ingested_paths_df), "path")
    table.append(
        new_files_df.select(
            regexp_extract("path", path_pattern, 2).try_cast("bigint").alias("page_id"),
            regexp_extract("path", path_pattern, 1).alias("layout"),
            length("body").alias("n_chars"),
            sha2("body", 256).alias("digest"),
            "path",
            "body",
        )
    )
    return table.read().drop("path", "body")


def _current_listings(sightings: DataFrame) -> DataFrame:
    latest_record = F.max(struct("last_seen", "page_id", "pos", *LISTING_VALUES))
    loans_df = sightings.groupBy(*LISTING_KEYS).agg(
        F.min("first_seen").alias("first_seen"), latest_record.alias("newest")
    )
    return loans_df.select(*LISTING_KEYS, "first_seen", "newest.*")
