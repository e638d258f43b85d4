"""Build loan tables and the rate index from the scraped pages of lending sites.

Each `loans_from_*` job returns one row per listing entry, without deduplication, and sets missing or
unparseable values to null. It writes the `loans` table, the same rows to `loans_csv`, invalid listing
pages to `quarantined_pages`, and the URLs of detail pages that must be refetched to `retry_urls`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from lendscope.operators import extraction, layouts
from lendscope.operators.index import index_by_maturity
from lendscope.operators.joins import (
    conform_to_schema,
    dedupe_keep_last,
    patch_failed_rows,
    union_platforms,
)
from lendscope.operators.layouts import Layout
from lendscope.operators.records import split_failures
from lendscope.plans.loan_table import publish_loans
from lendscope.session import cached, run_concurrently
from lendscope.sources.outputs import JobOutput, StoredTable
from lendscope.sources.tables import load_repartitioned

DUE_DATE_COLUMNS = (
    "page_id",
    "pos",
    "url",
    "due_date",
    "amount",
    "rate",
    "days",
    "title",
    "status",
)

ALL_LOANS_SCHEMA = (
    "page_id bigint, pos int, site string, url string, loan_date date, amount decimal(18,2), "
    "rate decimal(9,4), months int, title string, purpose string"
)


def loans_from_json_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract loans from a site's JSON listing and detail responses (layout A)."""
    return _run_layout_job(
        JobOutput(spark, "loans_from_json_listings", out_dir),
        data_dir,
        layouts.JSON_LISTINGS,
    )


def loans_from_html_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract loans from HTML listings, parsing each loan's purpose from its detail page text (layout B)."""
    return _run_layout_job(
        JobOutput(spark, "loans_from_html_listings", out_dir),
        data_dir,
        layouts.HTML_LISTINGS,
    )


def loans_from_product_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract loans from a site's product history, with maturity and rate from each product page (layout C)."""
    return _run_layout_job(
        JobOutput(spark, "loans_from_product_history", out_dir),
        data_dir,
        layouts.PRODUCT_HISTORY,
    )


def loans_from_table_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract loans from rate and maturity tables, with amount, date and purpose from detail pages (layout D)."""
    return _run_layout_job(
        JobOutput(spark, "loans_from_table_cells", out_dir),
        data_dir,
        layouts.TABLE_CELLS,
    )


def loans_from_plan_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract loans from investment plan listings, with dates from their detail pages (layout E)."""
    return _run_layout_job(
        JobOutput(spark, "loans_from_plan_listings", out_dir),
        data_dir,
        layouts.PLAN_LISTINGS,
    )


def loans_from_tender_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract loans, adding all tenders to the listed open amount and using the latest tender's date (layout F)."""
    return _run_layout_job(
        JobOutput(spark, "loans_from_tender_pages", out_dir),
        data_dir,
        layouts.TENDER_PAGES,
    )


def loans_from_due_date_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract first-pass due-date loans, with status `ok` if the first fetch succeeded, else `retry` (layout G)."""
    out = JobOutput(spark, "loans_from_due_date_listings", out_dir)
    with _parse_pages(spark, data_dir, [layouts.DUE_DATE_LISTINGS]) as (
        listings,
        details,
    ):
        return _publish_layout_outputs(
            out,
            listings,
            _extract_first_pass_loans(listings, details),
            DUE_DATE_COLUMNS,
            col("status") != "ok",
        )


def due_date_retry_patch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill failed due-date loans from retried fetches, marking each `patched` or `failed` (layout G).

    First-pass rows from new pages are written to `loans`. Then only rows with a null due date are
    upserted, so valid rows are never modified and the job can be rerun whenever retries arrive.
    Reruns are incremental: they parse only new listing pages and the fetches of new or unresolved URLs.
    """
    out = JobOutput(spark, "due_date_retry_patch", out_dir)
    table = out.keyed_table("loans", ["page_id", "pos"])
    is_due_date_null = col("due_date").isNull()
    target_layouts = [layouts.DUE_DATE_LISTINGS]
    pages = load_repartitioned(spark, data_dir, "listing_pages").filter(
        col("layout") == layouts.DUE_DATE_LISTINGS.code
    )
    with cached(
        extraction.parse_listings(table.unseen(pages, "page_id"), target_layouts)
    ) as listings:
        links, fetches = extraction.extract_listed_links(
            listings, target_layouts
        ), load_repartitioned(spark, data_dir, "detail_pages")
        if table.exists():
            urls = (
                links.select("url")
                .union(table.read().filter(is_due_date_null).select("url"))
                .distinct()
            )
            links = out.publish("open_urls", urls).withColumn(
                "layout", lit(layouts.DUE_DATE_LISTINGS.code)
            )
            fetches = fetches.join(links, "url", "left_semi")
        with (
            _parse_linked_details(fetches, links, target_layouts) as details,
            cached(details),
        ):
            run_concurrently(
                spark,
                partial(table.upsert, _extract_first_pass_loans(listings, details)),
                partial(
                    out.publish,
                    "quarantined_pages",
                    extraction.get_quarantined_pages(listings),
                ),
            )
            retries = extraction.select_layout_details(
                details, layouts.DUE_DATE_LISTINGS
            ).select(
                "url",
                "due_date",
                "title",
                when(col("at_first_try"), "ok").otherwise("patched").alias("status"),
            )
            failed_rows = (
                table.read()
                .filter(is_due_date_null)
                .withColumn("status", lit("failed"))
            )
            table.upsert(
                patch_failed_rows(failed_rows, retries, "url", is_due_date_null)
            )
    loans = table.read()
    _export_loans_and_retry_urls(out, loans, DUE_DATE_COLUMNS, is_due_date_null)
    return loans


def investments_from_product_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract one row per investor and product from all pages of each product's investor list (layout C).

    Writes the `investments` table, the same rows to `investments_csv`, and `quarantined_sheets`.
    """
    out = JobOutput(spark, "investments_from_product_pages", out_dir)
    target_layouts = [layouts.PRODUCT_HISTORY]
    with (
        cached(
            extraction.extract_links(
                load_repartitioned(spark, data_dir, "listing_pages"), target_layouts
            )
        ) as links,
        _parse_linked_details(
            load_repartitioned(spark, data_dir, "detail_pages"), links, target_layouts
        ) as details,
        cached(details),
        cached(extraction.extract_investor_pages(links, details)) as investor_pages,
    ):
        valid_pages, failed_pages = split_failures(investor_pages)
        investments = extraction.investments(valid_pages)
        published, *_ = run_concurrently(
            spark,
            partial(out.publish, "investments", investments),
            partial(out.export, "investments_csv", investments),
            partial(
                out.publish,
                "quarantined_sheets",
                failed_pages.select("url", "sheet", "sheet_url", "problem"),
            ),
        )
    return published


def pages_to_rate_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the daily rate index from the scraped pages of all layouts, using each loan's latest listing.

    Writes `quarantined_pages`, `details`, `all_loans` partitioned by bucket, `incomplete_loans`, and finally `index`.
    If a run is interrupted before that, the next run resumes it, reusing the completed layouts under `extracted`.
    """
    out = JobOutput(spark, "pages_to_rate_index", out_dir)
    loans = extract_loans_from_pages(
        out, data_dir, layouts.LAYOUTS, run=out.versions("index").last_finished() + 1
    )
    return out.publish("index", index_by_maturity(publish_loans(out, loans)))


def extract_loans_from_pages(
    out: JobOutput, data_dir: str, wanted: Sequence[Layout], run: int
) -> DataFrame:
    """Extract each loan's latest listing from the scraped pages, reusing layouts already completed for this `run`."""
    layout_tables = {
        layout: out.table(f"extracted/run-{run}/{layout.code}", ALL_LOANS_SCHEMA)
        for layout in wanted
    }
    missing_tables = {
        layout: table for layout, table in layout_tables.items() if not table.exists()
    }
    if missing_tables:
        _extract_layouts(
            out,
            data_dir,
            missing_tables,
            is_resumed=len(missing_tables) < len(layout_tables),
        )

    loans = union_platforms(table.read() for table in layout_tables.values())
    # Rows with a null URL can't be identified as duplicates, so each gets a unique surrogate key.
    keyed_loans = loans.withColumn(
        "own_key", when(col("url").isNull(), struct("page_id", "pos"))
    )
    return dedupe_keep_last(keyed_loans, ["url", "own_key"], ["page_id", "pos"]).drop(
        "own_key"
    )


def _extract_layouts(
    out: JobOutput, data_dir: str, tables: dict[Layout, StoredTable], is_resumed: bool
) -> None:
    with _parse_pages(out.spark, data_dir, list(tables)) as (listings, details):
        # The quarantine table is written before any layout table, so it is already complete on a resumed run.
        if not is_resumed:
            out.publish("quarantined_pages", extraction.get_quarantined_pages(listings))
        details = out.publish("details", details)

        def extract_layout(layout: Layout) -> None:
            tables[layout].replace(
                conform_to_schema(
                    extraction.extract_loans(listings, details, layout),
                    ALL_LOANS_SCHEMA,
                )
            )

        run_concurrently(
            out.spark, *(partial(extract_layout, layout) for layout in tables)
        )


@contextmanager
def _parse_pages(
    spark: SparkSession, data_dir: str, wanted: Sequence[Layout]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the parsed listing pages (cached) and the parsed detail pages they may link to."""
    pages, fetches = (
        load_repartitioned(spark, data_dir, name)
        for name in ("listing_pages", "detail_pages")
    )
    with (
        cached(extraction.parse_listings(pages, wanted)) as listings,
        _parse_linked_details(
            fetches, extraction.extract_listed_links(listings, wanted), wanted
        ) as details,
    ):
        yield listings, details


@contextmanager
def _parse_linked_details(
    fetches: DataFrame, links: DataFrame, wanted: Sequence[Layout]
) -> Iterator[DataFrame]:
    with cached(extraction.get_linked_sites(links)) as sites:
        yield extraction.parse_details(fetches, sites, wanted)


def _run_layout_job(out: JobOutput, data_dir: str, layout: Layout) -> DataFrame:
    # Only tender pages need caching, as they are read twice: for the page counts and for the sums.
    maybe_cached = cached if layout is layouts.TENDER_PAGES else nullcontext
    with (
        _parse_pages(out.spark, data_dir, [layout]) as (listings, details),
        maybe_cached(details),
    ):
        loans = extraction.extract_loans(listings, details, layout).select(
            *layout.columns, "has_detail"
        )
        return _publish_layout_outputs(
            out, listings, loans, layout.columns, ~col("has_detail")
        )


def _extract_first_pass_loans(listings: DataFrame, details: DataFrame) -> DataFrame:
    first_fetch_ok = col("at_first_try")
    detail_columns = {
        name: when(first_fetch_ok, col(name)) for name in ("due_date", "title")
    }
    loans = extraction.extract_loans(listings, details, layouts.DUE_DATE_LISTINGS)
    return loans.withColumns(
        {**detail_columns, "status": when(first_fetch_ok, "ok").otherwise("retry")}
    ).select(*DUE_DATE_COLUMNS)


def _publish_layout_outputs(
    out: JobOutput,
    listings: DataFrame,
    loans: DataFrame,
    columns: Sequence[str],
    needs_retry: Column,
) -> DataFrame:
    published, _ = run_concurrently(
        out.spark,
        partial(out.publish, "loans", loans),
        partial(
            out.publish, "quarantined_pages", extraction.get_quarantined_pages(listings)
        ),
    )
    _export_loans_and_retry_urls(out, published, columns, needs_retry)
    return published.select(*columns)


def _export_loans_and_retry_urls(
    out: JobOutput, loans: DataFrame, columns: Sequence[str], needs_retry: Column
) -> None:
    run_concurrently(
        out.spark,
        partial(out.export, "loans_csv", loans.select(*columns)),
        partial(
            out.publish,
            "retry_urls",
            loans.filter(needs_retry).select("url").dropna().distinct(),
        ),
    )
