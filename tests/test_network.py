"""Tests for the network jobs. All people and pages created here are synthetic."""

import re
from datetime import datetime

import pytest

from lendscope.plans import network
from tests.brute_force.dom import parse_html
from tests.brute_force.values import SPACE, get_nested, parse_json
from tests.helpers import (
    assert_same_rows,
    read_csv_output,
    read_output_table,
    read_table_rows,
    write_table,
)

PERSON_KEYS = ("firstName", "lastName", "occupation")


def read_latest_pages(input_dir, key):
    pages = sorted(
        read_table_rows(input_dir, "network_pages"), key=lambda page: page["page_id"]
    )
    return {
        page[key]: page["html"]
        for page in pages
        if page["html"] is not None and page[key] is not None
    }


def extract_hidden_blocks(html):
    return [
        code.text
        for code in parse_html(html).select("code")
        if code.attrs.get("style") == "display: none"
    ]


@pytest.fixture(scope="module")
def companies(dirty_dir):
    """Return (term_id, name, staff) per company; staff lists (pos, first name, last name, occupation), or is None without a valid page."""
    search_pages = read_latest_pages(dirty_dir, "keywords")
    records = []
    for term in read_table_rows(dirty_dir, "lookup_terms"):
        name = term["term"] and term["term"].strip(SPACE)
        entities = (
            get_nested(
                parse_json(
                    get_nested(
                        extract_hidden_blocks(search_pages.get(f"{name} CEO")), 10
                    )
                ),
                "included",
            )
            if name
            else None
        )
        staff = entities and [
            (pos, *map(entity.get, PERSON_KEYS))
            for pos, entity in enumerate(entities)
            if entity.get("$type") == "example.MiniProfile"
            and name in (entity.get("occupation") or "")
        ]
        if term["kind"] == "company":
            records.append((term["term_id"], name, staff))
    return records


def test_company_people(spark, dirty_dir, companies):
    expected = [
        (term_id, pos, name, *person)
        for term_id, name, staff in companies
        for pos, *person in staff or []
    ]
    assert_same_rows(network.company_people(spark, dirty_dir).collect(), expected)


def test_company_leaders(spark, dirty_dir, out_dir, companies):
    expected = []
    for term_id, name, staff in companies:
        leaders = (
            person
            for person in staff or []
            if None not in person and re.search("CEO|President", person[3])
        )
        expected.append(
            (
                term_id,
                name,
                next((f"{first} {last}" for _, first, last, _ in leaders), "NA"),
            )
        )
    assert_same_rows(
        network.company_leaders(spark, dirty_dir, out_dir).collect(), expected
    )
    expected_retries = {
        (name,) for _, name, staff in companies if name and staff is None
    }
    assert_same_rows(
        read_output_table(spark, out_dir, "retry_companies").collect(), expected_retries
    )


def test_entities_by_marker(spark, dirty_dir):
    expected = []
    for page in read_table_rows(dirty_dir, "network_pages"):
        matching_blocks = [
            (i, block)
            for i, block in enumerate(extract_hidden_blocks(page["html"]))
            if "MiniProfile" in block
        ]
        for block_no, block in matching_blocks[:1]:
            for pos, entity in enumerate(
                get_nested(parse_json(block), "included") or []
            ):
                expected.append(
                    (
                        page["page_id"],
                        pos,
                        block_no,
                        *map(entity.get, ("$type", *PERSON_KEYS)),
                    )
                )
    assert_same_rows(
        network.embedded_entities_by_marker(spark, dirty_dir).collect(), expected
    )


def test_profile_export(spark, dirty_dir, out_dir):
    search_pages = read_latest_pages(dirty_dir, "keywords")
    profile_pages = read_latest_pages(dirty_dir, "url")
    fields = [
        ("h1", "section"),
        ("h3", "section"),
        ("span", "v2-section__school"),
        ("span", "v2-section__connections"),
    ]
    expected, unmatched_terms = [], []
    for term in (
        term
        for term in read_table_rows(dirty_dir, "lookup_terms")
        if term["kind"] == "person"
    ):
        matches = [
            span
            for span in parse_html(search_pages.get(term["term"])).select("a span")
            if span.text == term["term"]
        ]
        if not matches:
            unmatched_terms.append((term["term_id"], term["term"]))
            continue
        url = next(
            link for link in matches[0].ancestors() if link.tag == "a"
        ).attrs.get("href")
        profile, row = parse_html(profile_pages.get(url)), [term["term_id"], url]
        for tag, class_suffix in fields:
            texts = [
                e.text
                for e in profile.select(tag)
                if f"pv-top-card-{class_suffix}" in e.attrs.get("class", "")
            ]
            row.append(" ".join(texts[0].split()) if texts else "NA")
        expected.append(row)
    assert_same_rows(
        network.profile_export(spark, dirty_dir, out_dir).collect(), expected
    )
    assert_same_rows(
        read_csv_output(spark, out_dir, "profiles_csv"), [row[2:] for row in expected]
    )
    assert_same_rows(
        read_output_table(spark, out_dir, "names_without_hit").collect(),
        unmatched_terms,
    )


def test_incremental_export_preserves_existing_rows_without_duplicates(
    spark, data_dir, out_dir
):
    names = ["Ada Test", "Bo Test", "Cy Test"]
    fetched_at = datetime(2018, 1, 1, 12)
    pages = [
        (i, "/search", name, fetched_at, f"<a href=/in/{i}><span>{name}</span></a>")
        for i, name in enumerate(names)
    ]
    pages += [
        (10 + i, f"/in/{i}", None, fetched_at, f"<h1 class=pv-top-card-section>{name}")
        for i, name in enumerate(names)
    ]
    write_table(data_dir, "network_pages", pages)
    for term_ids in ([0, 1], [1, 2]):
        write_table(
            data_dir, "lookup_terms", [(i, "person", names[i]) for i in term_ids]
        )
        assert network.profile_export(spark, data_dir, out_dir).count() == 2
    assert sorted(read_csv_output(spark, out_dir, "profiles_csv")) == [
        [name, "NA", "NA", "NA"] for name in names
    ]
