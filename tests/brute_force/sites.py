import math
from collections import defaultdict
from datetime import UTC, datetime, timedelta

from tests.brute_force.dom import parse_html
from tests.brute_force.values import (
    SPACE,
    bucket,
    slice_or_none,
    day,
    get_nested,
    parse_decimal,
    concat_or_none,
    money,
    parse_json,
    rate,
    whole,
)
from tests.helpers import read_table_rows


def remove_whitespace(text):
    return None if text is None else "".join(char for char in text if char not in SPACE)


def zip_if_same_length(*columns):
    return list(zip(*columns, strict=True)) if len(set(map(len, columns))) == 1 else []


def find_target_blank_links(page):
    return [link for link in page.select("a") if link.attrs.get("target") == "_blank"]


class SiteParser:
    """Reference parser for stored pages. Each layout method yields one page's rows, without page_id and pos."""

    def __init__(self, data_dir):
        self.pages = [
            page
            for page in read_table_rows(data_dir, "listing_pages")
            if page["http_status"] == 200
        ]
        self.fetches = defaultdict(list)
        for fetch in sorted(
            read_table_rows(data_dir, "detail_pages"),
            key=lambda fetch: fetch["fetch_id"],
        ):
            self.fetches[fetch["url"]].append(fetch)

    def answers(self, url):
        return [
            fetch["body"] for fetch in self.fetches[url] if fetch["http_status"] == 200
        ]

    def detail(self, url):
        return get_nested(self.answers(url), -1)

    def loans(self, layout):
        parse_page = getattr(self, f"layout_{layout.lower()}")
        return [
            (page["page_id"], pos, *row)
            for page in self.pages
            if page["layout"] == layout
            for pos, row in enumerate(parse_page(page["site"], page["body"]))
        ]

    def layout_a(self, site, body):
        for loan in get_nested(parse_json(body), "data", "data") or []:
            url = concat_or_none(
                site, "/bid/detail?goodsNo=", get_nested(loan, "goodsNo")
            )
            open_time = parse_decimal(get_nested(loan, "openTime"))
            open_time = (
                None
                if open_time is None
                else datetime.fromtimestamp(int(open_time) // 1000, UTC).date()
            )
            purpose = get_nested(
                parse_json(self.detail(url)), "data", "userRiskInfoVO", "borrowUse"
            )
            numeric_fields = (
                money(get_nested(loan, "goodsPrice")),
                rate(get_nested(loan, "baseRate")),
                whole(get_nested(loan, "month")),
            )
            yield url, open_time, *numeric_fields, get_nested(
                loan, "goodsTitle"
            ), purpose

    def layout_b(self, site, body):
        page = parse_html(body)
        selectors = [
            "li.col-110.relative span.f20.c-orange",
            "li.col-180 span.f20.c-333",
            "li.col-120 span.f20.c-333",
        ]
        for link, rate_text, amount, months, date_text in zip_if_same_length(
            page.select("a.f18"),
            *map(page.texts, selectors),
            page.texts("span.tender-time"),
        ):
            url = link.attrs.get("href")
            children = parse_html(self.detail(url)).nth("div.text", 1).children
            node_texts = [
                getattr(node, "text", node)
                for node in children
                if getattr(node, "tag", None) != "br"
            ]
            purpose = (
                get_nested(node_texts, -8)
                if get_nested(node_texts, -7) == " "
                else get_nested(node_texts, -7)
            )
            numeric_fields = money(amount), rate(rate_text.split("%")[0]), whole(months)
            yield url, day(date_text[5:]), *numeric_fields, link.attrs.get(
                "title"
            ), remove_whitespace(purpose)

    def layout_c(self, site, body):
        page = parse_html(body)
        for link, amount, title in zip_if_same_length(
            page.select("a.sy_liqi_caozuo"),
            page.texts("span.sy_liqi_jine"),
            page.texts("td.sy_liqi_time"),
        ):
            url = concat_or_none(site, link.attrs.get("href"))
            terms = parse_html(self.detail(url)).texts("span.sy_liqi_num")
            yield url, day(title[4:-3]), money(amount), rate(
                get_nested(terms, 1)
            ), whole(get_nested(terms, 0)), title

    def layout_d(self, site, body):
        page = parse_html(body)
        cells = page.texts("td.ui-size14")
        for link, rate_text, months in zip_if_same_length(
            page.select("td.invest-title a"), cells[::2], cells[1::2]
        ):
            url = concat_or_none(site, link.attrs.get("href"))
            detail_page = parse_html(self.detail(url))
            description = remove_whitespace(detail_page.nth("p.text.uimb10", 0).text)
            loan_date = day(
                description.replace("融资方于", "").replace(
                    "（融资方保证按照借款用途使用资金）。", ""
                )[:10]
            )
            numeric_fields = (
                money(detail_page.nth("p.text", 0).nth_text("span.span")),
                rate(rate_text[:-1]),
                whole(months[:-2]),
            )
            yield url, loan_date, *numeric_fields, link.attrs.get(
                "title"
            ), detail_page.nth("li.item", 9).nth_text("span.span")

    def layout_e(self, site, body):
        page = parse_html(body)
        columns = map(page.texts, ["p.tit", "dl.rate dt", "dl.date dt", "dl.money dt"])
        for link, title, rate_text, months, amount in zip_if_same_length(
            page.select("div.tit_w a"), *columns
        ):
            url = concat_or_none(site, link.attrs.get("href"))
            date_text = (
                parse_html(self.detail(url)).nth("li.left_bottom", 2).nth_text("span")
            )
            yield url, day(slice_or_none(date_text, 0, 10)), money(
                amount[:-2], 10_000
            ), rate(rate_text), whole(months[:-1]), title

    def layout_f(self, site, body):
        page = parse_html(body)
        for link, title, terms in zip_if_same_length(
            find_target_blank_links(page),
            page.texts("p.fl"),
            page.select("div.contents"),
        ):
            nid = slice_or_none(link.attrs.get("id"), 4)
            url_prefix = concat_or_none(site, "/tenders?nid=", nid, "&page=")
            first_page = parse_json(self.detail(concat_or_none(url_prefix, 1)))
            n_pages, total = whole(
                get_nested(first_page, "paginator", "pages")
            ), parse_decimal(slice_or_none(terms.nth_text("dd", 2), 1, -6))
            tender_pages = [
                get_nested(parse_json(self.detail(f"{url_prefix}{k + 1}")), "dataRows")
                for k in range(n_pages or 0)
            ]
            if None in (n_pages, total, *tender_pages):
                total = None
            else:
                total += sum(
                    parse_decimal(get_nested(tender, "account")) or 0
                    for tenders in tender_pages
                    for tender in tenders
                )
            loan_date = day(
                slice_or_none(get_nested(first_page, "dataRows", 0, "addtime"), 0, 10)
            )
            rate_text = slice_or_none(terms.nth_text("dd", 0), 1, -1)
            months = slice_or_none(terms.nth_text("dd", 1), 1, -5)
            yield nid, concat_or_none(url_prefix, 1), loan_date, money(
                total, 10_000
            ), rate(rate_text), whole(months), title

    def layout_g(self, site, body):
        for loan in get_nested(parse_json(body), "project") or []:
            url = concat_or_none(
                site, parse_html(get_nested(loan, "name")).nth("a", 0).attrs.get("href")
            )
            numeric_fields = (
                money(get_nested(loan, "amount"), 10_000),
                rate(get_nested(loan, "apr")),
                whole(slice_or_none(get_nested(loan, "period"), 0, -1)),
            )
            valid_results = []
            for attempt, fetch in enumerate(self.fetches[url]):
                page = parse_html(fetch["body"])
                due_date = day(page.nth("span.option", 1).nth_text("span"))
                if fetch["http_status"] == 200 and due_date:
                    valid_results.append(
                        (
                            due_date,
                            page.nth_text("title"),
                            "patched" if attempt else "ok",
                        )
                    )
            due_date, title, status = get_nested(valid_results, 0) or (
                None,
                None,
                "failed",
            )
            yield url, due_date, *numeric_fields, title, status

    def first_pass(self):
        return [
            row if row[-1] == "ok" else (*row[:3], None, *row[4:7], None, "retry")
            for row in self.loans("G")
        ]

    def links(self, page):
        site = page["site"]
        payload = parse_json(page["body"])
        if page["layout"] == "A":
            return [
                concat_or_none(
                    site, "/bid/detail?goodsNo=", get_nested(loan, "goodsNo")
                )
                for loan in get_nested(payload, "data", "data") or []
            ]
        if page["layout"] == "G":
            anchors = [
                parse_html(get_nested(loan, "name")).nth("a", 0)
                for loan in get_nested(payload, "project") or []
            ]
        elif page["layout"] == "F":
            link_ids = [
                link.attrs.get("id")
                for link in find_target_blank_links(parse_html(page["body"]))
            ]
            return [
                concat_or_none(
                    site, "/tenders?nid=", slice_or_none(link_id, 4), "&page=1"
                )
                for link_id in link_ids
            ]
        else:
            selectors = {
                "B": "a.f18",
                "C": "a.sy_liqi_caozuo",
                "D": "td.invest-title a",
                "E": "div.tit_w a",
            }
            anchors = parse_html(page["body"]).select(selectors[page["layout"]])
        return [
            concat_or_none(
                "" if page["layout"] == "B" else site, anchor.attrs.get("href")
            )
            for anchor in anchors
        ]

    def frontier(self):
        page_ids_by_url = defaultdict(list)
        for page in self.pages:
            for url in self.links(page):
                if url is not None and not self.answers(url):
                    page_ids_by_url[url].append(page["page_id"])
        return [
            (url, len(page_ids), min(page_ids), len(self.fetches[url]))
            for url, page_ids in page_ids_by_url.items()
        ]

    def investments(self):
        for url in {
            url
            for page in self.pages
            if page["layout"] == "C"
            for url in self.links(page)
        }:
            product_page = parse_html(self.detail(url))
            heading, n_pages = product_page.nth_text("li.sy_liqi_li1"), whole(
                slice_or_none(product_page.nth_text("p.page_all"), 3, -1)
            )
            page_urls = (
                [url]
                if n_pages is None
                else [f"{url}?page={k + 1}" for k in range(n_pages)]
            )
            for page_number, page_url in enumerate(page_urls, 1):
                page = parse_html(self.detail(page_url))
                terms = page.texts("span.sy_liqi_num")
                for pos, (amount, months, rate_text) in enumerate(
                    zip_if_same_length(
                        page.texts("span.sy_liqi_jine"), terms[::2], terms[1::2]
                    )
                ):
                    numeric_fields = money(amount), rate(rate_text), whole(months)
                    yield url, page_number, pos, day(
                        slice_or_none(heading, 7, -3)
                    ), *numeric_fields, slice_or_none(heading, 3, -3)

    def index(self):
        listings = [row[:7] for layout in "ABCDE" for row in self.loans(layout)]
        listings += [(*row[:2], *row[3:8]) for row in self.loans("F")]
        for *key_fields, due_date, amount, interest_rate, days, _, _ in self.loans("G"):
            loan_date = None if None in (due_date, days) else due_date - timedelta(days)
            listings.append(
                (
                    *key_fields,
                    loan_date,
                    amount,
                    interest_rate,
                    None if days is None else math.ceil(days / 30),
                )
            )
        latest_loans = {
            row[2] or row[:2]: row[3:]
            for row in sorted(listings, key=lambda row: row[:2])
        }
        groups = defaultdict(list)
        for loan_date, amount, interest_rate, months in latest_loans.values():
            for term_bucket in (
                {bucket(months), "all"} - {None}
                if None not in (loan_date, amount, interest_rate)
                else ()
            ):
                groups[term_bucket, loan_date].append((amount, interest_rate))
        for key, loans in groups.items():
            volume = sum(amount for amount, _ in loans)
            weighted_rate = (
                float(
                    sum(amount * interest_rate for amount, interest_rate in loans)
                    / volume
                )
                if volume
                else None
            )
            yield *key, weighted_rate, volume, len(loans)
