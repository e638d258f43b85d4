"""Extract loans from stored list and detail responses, for any set of layouts.

Each response table is scanned and parsed once, regardless of the number of layouts. Bodies are
parsed map-side, so only the extracted values are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from lendscope.functions.arrays import deinterleave, zip_fields
from lendscope.functions.text import build_url, slice_text
from lendscope.functions.values import (
    RATE_TYPE,
    parse_date,
    parse_money,
    parse_number,
    parse_integer,
)
from lendscope.operators.hot_keys import broadcast_if_small
from lendscope.operators.joins import attach_details
from lendscope.operators.layouts import PRODUCT_HISTORY, Layout
from lendscope.operators.records import expand_pages, explode_records

_ORIGIN_PATTERN = r"\A[^/?#]*+(?://[^/?#]*+)?"


def is_http_ok() -> Column:
    """Return whether the response has HTTP status 200."""
    return col("http_status").eqNullSafe(200)


def is_http_ok_with_body() -> Column:
    """Return whether the response has HTTP status 200 and a non-empty body."""
    return is_http_ok() & coalesce(col("body") != "", lit(False))


def parse_listings(pages: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse the list pages of the given layouts into entries, setting `problem` on unusable pages.

    Only pages with a problem keep their body.
    """
    entries = {
        _entries_column_name(layout): layout.entries(_body_for_layout(layout))
        for layout in layouts
    }
    parsed = _filter_by_layouts(pages, layouts).withColumns(entries)
    problem = when(~is_http_ok(), "failed request").when(
        ~is_http_ok_with_body(), "empty body"
    )
    for layout in layouts:
        problem = problem.when(
            _is_layout(layout) & col(_entries_column_name(layout)).isNull(),
            "malformed list",
        )
    return parsed.withColumns(
        {"problem": problem, "body": when(problem.isNotNull(), col("body"))}
    )


def get_quarantined_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages from `parse_listings` that have a `problem` and should be quarantined."""
    columns = ("page_id", "crawl_id", "layout", "url", "http_status", "problem", "body")
    return parsed.filter(col("problem").isNotNull()).select(*columns)


def extract_listed_loans(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per entry from `parse_listings`, with its typed values and the `url` of its detail page."""
    entries = explode_records(
        parsed.filter(_is_layout(layout)),
        _entries_column_name(layout),
        ["page_id", "site", "fetched_at"],
    )
    return entries.withColumns(
        {"url": layout.url(col("site"), col("link")), **layout.values()}
    )


def extract_listed_links(parsed: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return `page_id`, `layout` and `url` for each entry from `parse_listings` that has a link."""
    return _explode_links(
        parsed,
        layouts,
        coalesce(
            *(
                when(_is_layout(layout), col(_entries_column_name(layout))["link"])
                for layout in layouts
            )
        ),
    )


def get_linked_sites(links: DataFrame) -> DataFrame:
    """Return each linked site's origin hash and the `layouts` of the list pages that link to it."""
    return links.groupBy(_origin_hash("url").alias("site")).agg(
        collect_set("layout").alias("layouts")
    )


def parse_details(
    fetches: DataFrame, sites: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Return one row per URL whose selected fetch parses as a detail page of a layout that links to its site.

    `sites` is the output of `get_linked_sites`.
    """

    def parse_layout_detail(layout: Layout) -> Column:
        is_linked = array_contains("layouts", layout.code)
        return layout.detail(when(is_http_ok() & is_linked, col("body"))).alias(
            _detail_column_name(layout)
        )

    linked_fetches = attach_details(
        fetches.withColumn("site", _origin_hash("url")),
        broadcast_if_small(sites),
        "site",
        "inner",
    )
    parsed = linked_fetches.select(
        "url",
        "fetch_id",
        is_http_ok().alias("answered"),
        *map(parse_layout_detail, layouts),
    )
    detail_aggs = (
        layout.choose(
            col(_detail_column_name(layout)), col("fetch_id"), col("answered")
        ).alias(_detail_column_name(layout))
        for layout in layouts
    )
    return (
        parsed.groupBy("url")
        .agg(*detail_aggs)
        .dropna(how="all", subset=[_detail_column_name(layout) for layout in layouts])
    )


def select_layout_details(details: DataFrame, layout: Layout) -> DataFrame:
    """Select one layout's rows from `parse_details`, flattened to `url` and one column per field."""
    return details.filter(col(_detail_column_name(layout)).isNotNull()).select(
        "url", f"{_detail_column_name(layout)}.*"
    )


def extract_loans(parsed: DataFrame, details: DataFrame, layout: Layout) -> DataFrame:
    """Left join a layout's listed loans to their details. Unmatched loans have `has_detail` set to false."""
    lookup = layout.loan_details(select_layout_details(details, layout)).withColumn(
        "has_detail", lit(True)
    )
    loans = attach_details(extract_listed_loans(parsed, layout), lookup, "url")
    return loans.withColumns(
        {"has_detail": col("has_detail").isNotNull(), **layout.joined_values()}
    )


def extract_links(pages: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return `page_id`, `layout` and `url` for every detail link on a successfully fetched list page."""
    ok_pages = _filter_by_layouts(pages, layouts).filter(is_http_ok())
    link_array = coalesce(
        *(
            when(_is_layout(layout), layout.links(_body_for_layout(layout)))
            for layout in layouts
        )
    )
    return _explode_links(ok_pages, layouts, link_array)


def extract_investor_pages(links: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per page of each linked product's investor list, with either `investors` or a `problem`."""
    product_details = select_layout_details(details, PRODUCT_HISTORY)
    investors = zip_fields(
        {"amount": col("amounts"), **deinterleave("terms", ["months", "rate"])}
    )
    fetched_pages = product_details.select(
        col("url").alias("sheet_url"),
        investors.alias("investors"),
        lit(True).alias("found"),
    )
    product_metadata = product_details.select(
        "url", "heading", parse_integer(slice_text("pager", 3, -1)).alias("announced")
    )

    products = links.select("url").distinct().join(product_metadata, "url", "left")
    # Without a page count, the product page itself is the only investor page.
    expected_pages = expand_pages(
        products.withColumn("n_sheets", coalesce("announced", lit(1))), "n_sheets"
    )
    page_url = when(col("announced").isNull(), col("url")).otherwise(
        build_url("{}?page={}", "url", "sheet")
    )
    problem = when(col("found").isNull(), "missing sheet").when(
        col("investors").isNull(), "misaligned sheet"
    )
    joined = expected_pages.withColumn("sheet_url", page_url).join(
        fetched_pages, "sheet_url", "left"
    )
    return joined.select(
        "url", "sheet", "sheet_url", "heading", "investors", problem.alias("problem")
    )


def investments(investor_pages: DataFrame) -> DataFrame:
    """Explode the output of `extract_investor_pages` to one typed row per investor."""
    return explode_records(
        investor_pages, "investors", ["url", "sheet", "heading"]
    ).select(
        "url",
        "sheet",
        "pos",
        parse_date(slice_text("heading", 7, -3)).alias("loan_date"),
        parse_money("amount").alias("amount"),
        parse_number("rate", RATE_TYPE).alias("rate"),
        parse_integer("months").alias("months"),
        slice_text("heading", 3, -3).alias("title"),
    )


def _explode_links(
    pages: DataFrame, layouts: Sequence[Layout], link_array: Column
) -> DataFrame:
    links = pages.select(
        "page_id", "layout", "site", explode_outer(link_array).alias("link")
    )
    urls = array(
        *(
            layout.url(col("site"), when(_is_layout(layout), col("link")))
            for layout in layouts
        )
    )
    return links.select("page_id", "layout", explode(array_compact(urls)).alias("url"))


def _origin_hash(url: str) -> Column:
    return xxhash64(regexp_extract(url, _ORIGIN_PATTERN, 0))


def _filter_by_layouts(pages: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    return pages.filter(col("layout").isin(*(layout.code for layout in layouts)))


def _is_layout(layout: Layout) -> Column:
    return col("layout") == layout.code


def _body_for_layout(layout: Layout) -> Column:
    return when(_is_layout(layout) & is_http_ok(), col("body"))


def _entries_column_name(layout: Layout) -> str:
    return f"entries_{layout.code}"


def _detail_column_name(layout: Layout) -> str:
    return f"detail_{layout.code}"
