"""Page layouts for the lending sites, defining the location and format of each loan field.

To support another site, subclass `JsonLayout` or `HtmlLayout` and register the new layout
in `build_layouts`. The operators in `extraction` handle the rest.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    struct,
    try_element_at,
    when,
)

from lendscope.functions.arrays import deinterleave, let, zip_fields
from lendscope.functions.json_values import json_field, json_number, json_objects
from lendscope.functions.markup import Pick, select_markup
from lendscope.functions.terms import DAYS_PER_MONTH, days_to_months, start_date
from lendscope.functions.text import build_url, slice_text, remove_whitespace
from lendscope.functions.values import (
    MONEY_TYPE,
    RATE_TYPE,
    UNIT_EXPONENTS,
    parse_date_from_text,
    parse_date_prefix,
    epoch_ms_to_date,
    parse_date,
    parse_money,
    parse_number,
    parse_rate,
    parse_integer,
)
from lendscope.operators.joins import attach_details

TENDER_UNIT = "万"

_LOAN_COLUMNS = (
    "page_id",
    "pos",
    "url",
    "loan_date",
    "amount",
    "rate",
    "months",
    "title",
)


class Layout(ABC):
    """Parsing rules for a site's list pages (one entry of raw text fields per loan) and detail pages."""

    code: str
    columns: tuple[str, ...] = _LOAN_COLUMNS

    @abstractmethod
    def entries(self, body: Column) -> Column:
        """Parse a list page into structs of raw fields, including `link`; null if the page is malformed."""

    @abstractmethod
    def links(self, body: Column) -> Column:
        """Extract the `link` values from a list page, even if its other fields are malformed."""

    @abstractmethod
    def values(self) -> dict[str, Column]:
        """Return expressions that convert an entry's raw fields to typed loan columns."""

    @abstractmethod
    def detail(self, body: Column) -> Column:
        """Parse a detail page into a struct; null if `body` is not a detail page of this layout."""

    def url(self, site: Column, link: Column) -> Column:
        """Build the URL of an entry's detail page."""
        return concat(site, link)

    def choose(self, detail: Column, fetch_id: Column, has_response: Column) -> Column:
        """Return an aggregate that selects the detail from a URL's latest fetch with a response."""
        return max_by(detail, when(has_response, fetch_id))

    def loan_details(self, details_df: DataFrame) -> DataFrame:
        """Return the details to join to the listed loans, one row per `url`."""
        return details_df

    def joined_values(self) -> dict[str, Column]:
        """Return the derived columns that depend on both entry and detail fields."""
        return {}


class JsonLayout(Layout):
    """A layout that lists loans in the JSON array at `path`; `keys` maps field names to JSON keys."""

    path: str
    keys: Mapping[str, str]
    numbers: tuple[str, ...]

    def entries(self, body: Column) -> Column:
        return json_objects(body, self.path, self.keys, self.numbers)

    def links(self, body: Column) -> Column:
        return json_objects(body, self.path, {"link": self.keys["link"]})["link"]


class HtmlLayout(Layout):
    """A layout that lists loans in HTML; the matches of the `cells` selectors are zipped into entries."""

    cells: Mapping[str, Pick]

    def entries(self, body: Column) -> Column:
        matches = select_markup(body, self.cells)
        return zip_fields({name: matches[name] for name in self.cells})

    def links(self, body: Column) -> Column:
        return select_markup(body, {"link": self.cells["link"]})["link"]


class JsonListings(JsonLayout):
    """A JSON API that serves both listings and details."""

    code = "A"
    columns = (*_LOAN_COLUMNS, "purpose")
    path = "$.data.data"
    detail_path = "/bid/detail?goodsNo="
    keys = {
        "link": "goodsNo",
        "opened": "openTime",
        "amount": "goodsPrice",
        "rate": "baseRate",
        "months": "month",
        "title": "goodsTitle",
    }
    numbers = ("opened", "amount", "rate", "months")

    def url(self, site: Column, link: Column) -> Column:
        return concat(site, lit(self.detail_path), link)

    def values(self) -> dict[str, Column]:
        return {
            "loan_date": epoch_ms_to_date(
                parse_number(json_number("opened"), "decimal(18,0)").cast("bigint")
            ),
            "amount": parse_money(json_number("amount")),
            "rate": parse_number(json_number("rate"), RATE_TYPE),
            "months": parse_integer(json_number("months")),
        }

    def detail(self, body: Column) -> Column:
        response = json_field(
            body,
            dtype="struct<data: struct<userRiskInfoVO: struct<borrowUse: string>>>",
        )
        return let(
            response,
            lambda r: when(
                r.isNotNull(),
                _to_struct(purpose=r["data"]["userRiskInfoVO"]["borrowUse"]),
            ),
        )


class HtmlListings(HtmlLayout):
    """HTML listings with all numeric fields; the purpose is extracted from free text on the detail page."""

    code = "B"
    columns = (*_LOAN_COLUMNS, "purpose")
    cells = {
        "link": Pick("a.f18", "href"),
        "title": Pick("a.f18", "title"),
        "rate": Pick("li.col-110.relative span.f20.c-orange"),
        "amount": Pick("li.col-180 span.f20.c-333"),
        "months": Pick("li.col-120 span.f20.c-333"),
        "opened": Pick("span.tender-time"),
    }

    def url(self, site: Column, link: Column) -> Column:
        return link

    def values(self) -> dict[str, Column]:
        return {
            "loan_date": parse_date(slice_text("opened", 5)),
            "amount": parse_money("amount"),
            "rate": parse_rate("rate"),
            "months": parse_integer("months"),
        }

    def detail(self, body: Column) -> Column:
        nodes = select_markup(
            body, {"nodes": Pick("div.text", index=1, children=True)}
        )["nodes"]
        # Three labelled fields follow the purpose, and some pages have an extra single-space node before them.
        seventh_last, eighth_last = (try_element_at(nodes, lit(-n)) for n in (7, 8))
        purpose = when(seventh_last == " ", eighth_last).otherwise(seventh_last)
        return when(nodes.isNotNull(), _to_struct(purpose=remove_whitespace(purpose)))


class ProductHistory(HtmlLayout):
    """Historical product listings. Each detail page lists the product's investors, paginated if there are many."""

    code = "C"
    cells = {
        "link": Pick("a.sy_liqi_caozuo", "href"),
        "title": Pick("td.sy_liqi_time"),
        "amount": Pick("span.sy_liqi_jine"),
    }
    sheet = {
        "heading": Pick("li.sy_liqi_li1", index=0),
        "pager": Pick("p.page_all", index=0),
        "amounts": Pick("span.sy_liqi_jine"),
        "terms": Pick("span.sy_liqi_num"),
    }

    def values(self) -> dict[str, Column]:
        return {
            "loan_date": parse_date(slice_text("title", 4, -3)),
            "amount": parse_money("amount"),
        }

    def detail(self, body: Column) -> Column:
        matches = select_markup(body, self.sheet)
        first_match = coalesce(
            matches["heading"],
            matches["pager"],
            get(matches["amounts"], 0),
            get(matches["terms"], 0),
        )
        return when(first_match.isNotNull(), matches)

    def loan_details(self, details_df: DataFrame) -> DataFrame:
        months = parse_integer(get("terms", 0))
        rate = parse_number(get("terms", 1), RATE_TYPE)
        return details_df.select("url", months.alias("months"), rate.alias("rate"))


class TableCells(HtmlLayout):
    """HTML tables with alternating rate and maturity cells; amount, date and purpose are on the detail page."""

    code = "D"
    columns = (*_LOAN_COLUMNS, "purpose")
    cells = {
        "link": Pick("td.invest-title a", "href"),
        "title": Pick("td.invest-title a", "title"),
        "terms": Pick("td.ui-size14"),
    }
    # Boilerplate text surrounding the application date.
    boilerplate = ("融资方于", "（融资方保证按照借款用途使用资金）。")

    def entries(self, body: Column) -> Column:
        matches = select_markup(body, self.cells)
        terms = deinterleave(matches["terms"], ["rate", "months"])
        return zip_fields({"link": matches["link"], "title": matches["title"], **terms})

    def values(self) -> dict[str, Column]:
        return {
            "rate": parse_number(slice_text("rate", 0, -1), RATE_TYPE),
            "months": parse_integer(slice_text("months", 0, -2)),
        }

    def detail(self, body: Column) -> Column:
        selector_specs = {
            "amount": Pick("p.text", index=0, inner="span.span"),
            "applied": Pick("p.text.uimb10", index=0),
            "purpose": Pick("li.item", index=9, inner="span.span"),
        }
        matches = select_markup(body, selector_specs)
        detail = _to_struct(
            loan_date=parse_date_from_text(matches["applied"], self.boilerplate),
            amount=parse_money(get(matches["amount"], 0)),
            purpose=get(matches["purpose"], 0),
        )
        return when(coalesce(matches["amount"], matches["purpose"]).isNotNull(), detail)


class PlanListings(HtmlLayout):
    """Investment plans with amounts in units of 10,000 yuan; the date is on the detail page."""

    code = "E"
    cells = {
        "link": Pick("div.tit_w a", "href"),
        "title": Pick("p.tit"),
        "rate": Pick("dl.rate dt"),
        "months": Pick("dl.date dt"),
        "amount": Pick("dl.money dt"),
    }

    def values(self) -> dict[str, Column]:
        return {
            "amount": parse_money(slice_text("amount", 0, -2), "万"),
            "rate": parse_number("rate", RATE_TYPE),
            "months": parse_integer(slice_text("months", 0, -1)),
        }

    def detail(self, body: Column) -> Column:
        spans = select_markup(
            body, {"spans": Pick("li.left_bottom", index=2, inner="span")}
        )["spans"]
        return when(
            spans.isNotNull(), _to_struct(loan_date=parse_date_prefix(get(spans, 0)))
        )


@dataclass(frozen=True)
class TenderPages(HtmlLayout):
    """Listings that show only the unfunded amount. A loan's tenders come from paginated JSON, newest first.

    The pages don't specify the unit of their amounts, so it is configured through `unit`.
    """

    unit: str = TENDER_UNIT

    code = "F"
    columns = ("page_id", "pos", "nid", *_LOAN_COLUMNS[2:])
    cells = {
        "link": Pick("a[target=_blank]", "id"),
        "title": Pick("p.fl"),
        "terms": Pick("div.contents", inner="dd"),
    }
    sheet_schema = "struct<paginator: struct<pages: variant>, dataRows: array<struct<addtime: string, account: variant>>>"
    # Partial amounts are summed with ten decimal places; only the loan total is rounded to cents.
    _PART, _SUM = "decimal(26,10)", "decimal(36,10)"

    def url(self, site: Column, link: Column) -> Column:
        return build_url("{}/tenders?nid={}&page=1", site, slice_text(link, 4))

    def values(self) -> dict[str, Column]:
        return {
            "nid": slice_text("link", 4),
            "rate": parse_number(slice_text(get("terms", 0), 1, -1), RATE_TYPE),
            "months": parse_integer(slice_text(get("terms", 1), 1, -5)),
            "remainder": self._yuan(slice_text(get("terms", 2), 1, -6)),
        }

    def page_count(self, body: Column) -> Column:
        """Return the total page count from a tender page's pagination metadata."""
        return let(
            json_field(body, "$.paginator.pages", "variant"),
            lambda pages: parse_integer(json_number(pages)),
        )

    def detail(self, body: Column) -> Column:
        def add_tender(total: Column, tender: Column) -> Column:
            return (
                total + coalesce(self._yuan(json_number(tender["account"])), lit(0))
            ).try_cast(self._SUM)

        def summarize_page(page: Column) -> Column:
            tenders = page["dataRows"]
            return _to_struct(
                n_sheets=parse_integer(json_number(page["paginator"]["pages"])),
                loan_date=parse_date_prefix(get(tenders, 0)["addtime"]),
                bid=aggregate(tenders, lit(0).cast(self._SUM), add_tender),
            )

        is_tender_page = body.contains("paginator") | body.contains("dataRows")
        return when(
            is_tender_page,
            let(json_field(body, dtype=self.sheet_schema), summarize_page),
        )

    def loan_details(self, details_df: DataFrame) -> DataFrame:
        """Return each loan's date and tender total; the total is null unless all its tender pages were parsed."""
        page_pattern = r"(?<=&page=)[1-9][0-9]*\z"
        pages_df = details_df.withColumns(
            {
                "sheet": regexp_extract("url", page_pattern, 0).try_cast("int"),
                "url": regexp_replace("url", page_pattern, "1"),
            }
        )
        first_pages_df = pages_df.filter(col("sheet") == 1).select(
            "url", "n_sheets", "loan_date"
        )
        joined_df = attach_details(
            pages_df.select("url", "sheet", "bid"), first_pages_df, "url", "inner"
        )
        in_range_bid = when(col("sheet") <= col("n_sheets"), col("bid"))
        tendered = when(
            count(in_range_bid) >= col("n_sheets"),
            coalesce(F.sum(in_range_bid), lit(0)),
        )
        totals_df = joined_df.groupBy("url", "n_sheets", "loan_date").agg(
            tendered.try_cast(self._SUM).alias("tendered")
        )
        return totals_df.drop("n_sheets")

    def joined_values(self) -> dict[str, Column]:
        return {
            "amount": (col("remainder") + col("tendered")).try_cast(MONEY_TYPE),
            "has_detail": col("tendered").isNotNull(),
        }

    def _yuan(self, text: Column) -> Column:
        return parse_number(text, self._PART, UNIT_EXPONENTS[self.unit])


@dataclass(frozen=True)
class DueDateListings(JsonLayout):
    """JSON listings with maturity in days; the detail page provides the due date instead of the start date."""

    days_per_month: int = DAYS_PER_MONTH

    code = "G"
    path = "$.project"
    keys = {"link": "name", "amount": "amount", "rate": "apr", "days": "period"}
    numbers = ("amount", "rate")

    def url(self, site: Column, link: Column) -> Column:
        return concat(
            site, select_markup(link, {"href": Pick("a", "href", index=0)})["href"]
        )

    def values(self) -> dict[str, Column]:
        return {
            "amount": parse_money(json_number("amount"), "万"),
            "rate": parse_number(json_number("rate"), RATE_TYPE),
            "days": parse_integer(slice_text("days", 0, -1)),
        }

    def detail(self, body: Column) -> Column:
        selector_specs = {
            "due": Pick("span.option", index=1, inner="span"),
            "title": Pick("title", index=0),
        }
        matches = select_markup(when(body.contains("option"), body), selector_specs)
        due_date = parse_date(get(matches["due"], 0))
        return when(
            due_date.isNotNull(), _to_struct(due_date=due_date, title=matches["title"])
        )

    def choose(self, detail: Column, fetch_id: Column, has_response: Column) -> Column:
        """Select the earliest fetch with a due date, so later fetches never overwrite a valid value."""
        valid_fetch_id = when(detail.isNotNull(), fetch_id)
        return min_by(detail, valid_fetch_id).withField(
            "at_first_try", F.min(valid_fetch_id) == F.min(fetch_id)
        )

    def joined_values(self) -> dict[str, Column]:
        return {
            "loan_date": start_date("due_date", "days"),
            "months": days_to_months("days", self.days_per_month),
        }


def _to_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


JSON_LISTINGS = JsonListings()
HTML_LISTINGS = HtmlListings()
PRODUCT_HISTORY = ProductHistory()
TABLE_CELLS = TableCells()
PLAN_LISTINGS = PlanListings()
TENDER_PAGES = TenderPages()
DUE_DATE_LISTINGS = DueDateListings()


def build_layouts(
    days_per_month: int = DAYS_PER_MONTH, tender_unit: str = TENDER_UNIT
) -> tuple[Layout, ...]:
    """Return all layouts, configured with the month length and tender unit that the pages don't specify."""
    static_layouts = (
        JSON_LISTINGS,
        HTML_LISTINGS,
        PRODUCT_HISTORY,
        TABLE_CELLS,
        PLAN_LISTINGS,
    )
    return (*static_layouts, TenderPages(tender_unit), DueDateListings(days_per_month))


LAYOUTS = build_layouts()
