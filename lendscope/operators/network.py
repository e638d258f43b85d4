"""Parse a professional network's search and profile pages into DataFrames.

Search results are embedded as JSON in hidden `code` blocks. Multiple stored versions of a page are
deduplicated by keeping the one with the highest page_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, get, lit

from lendscope.functions.arrays import positions_where
from lendscope.functions.json_values import json_objects
from lendscope.functions.markup import Pick
from lendscope.functions.text import slice_text
from lendscope.operators.hot_keys import salted_join
from lendscope.operators.joins import attach_details, dedupe_keep_last
from lendscope.operators.records import extract_fields

HIDDEN_BLOCK_SELECTOR = "code[style='display: none']"
RESULTS_BLOCK_NO = 10
COMPANY_SEARCH_SUFFIX = " CEO"
ENTITY_KEYS = {
    "entity_type": "$type",
    "first_name": "firstName",
    "last_name": "lastName",
    "occupation": "occupation",
}

PROFILE_FIELDS = {
    "name": Pick("h1[class*=pv-top-card-section]", index=0),
    "location": Pick("h3[class*=pv-top-card-section]", index=0),
    "education": Pick("span[class*=pv-top-card-v2-section__school]", index=0),
    "connections": Pick("span[class*=pv-top-card-v2-section__connections]", index=0),
}


def extract_embedded_json(
    pages_df: DataFrame, keep_cols: Sequence[str], block: int | str
) -> DataFrame:
    """Extract `block_no` and `entities` from each page's hidden block, selected by index or first substring match.

    `entities` is null if there is no such block or its JSON is malformed.
    """
    if isinstance(block, int):
        block_no = lit(block)
    else:
        block_no = get(positions_where("blocks", lambda text: text.contains(block)), 0)
    blocks_df = extract_fields(
        pages_df, keep_cols, {"blocks": Pick(HIDDEN_BLOCK_SELECTOR)}
    ).withColumn("block_no", block_no)
    entities = json_objects(get("blocks", "block_no"), "$.included", ENTITY_KEYS)
    return blocks_df.select(*keep_cols, "block_no", entities.alias("entities"))


def parse_company_searches(pages_df: DataFrame) -> DataFrame:
    """Return one row per searched `company`, with the `entities` from its latest search page."""
    company = slice_text("keywords", 0, -len(COMPANY_SEARCH_SUFFIX))
    searches_df = pages_df.filter(
        col("html").isNotNull() & col("keywords").endswith(COMPANY_SEARCH_SUFFIX)
    )
    company_pages_df = searches_df.withColumn("company", company).filter(
        col("company") != ""
    )
    versions_df = extract_embedded_json(
        company_pages_df, ["company", "page_id"], RESULTS_BLOCK_NO
    )
    return dedupe_keep_last(versions_df, ["company"], ["page_id"]).select(
        "company", "entities"
    )


def filter_entities(entities_df: DataFrame, entity_type: str) -> DataFrame:
    """Keep entities of the given type whose occupation contains their `company`."""
    return entities_df.filter(
        (col("entity_type") == entity_type) & col("occupation").contains(col("company"))
    )


def parse_people_pages(pages_df: DataFrame) -> DataFrame:
    """Extract both the search hit (the first link labelled with the keywords) and profile fields from each page."""
    selector_specs = {
        "hrefs": Pick("a", "href"),
        "labels": Pick("a", inner="span"),
        **PROFILE_FIELDS,
    }
    parsed_df = extract_fields(
        pages_df.filter(col("html").isNotNull()),
        ["page_id", "url", "keywords"],
        selector_specs,
    )
    hit_index = get(
        positions_where(
            "labels", lambda labels: array_contains(labels, col("keywords"))
        ),
        0,
    )
    return parsed_df.withColumns(
        {"has_hit": hit_index.isNotNull(), "profile_url": get("hrefs", hit_index)}
    ).drop("hrefs", "labels")


def look_up_people(terms_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Enrich each search `term` with `has_hit`, the matching `profile_url` and that profile's fields."""
    searches_df = parsed_df.select(
        col("keywords").alias("term"), "page_id", "has_hit", "profile_url"
    )
    hits_df = (
        dedupe_keep_last(searches_df, ["term"], ["page_id"])
        .filter("has_hit")
        .drop("page_id")
    )
    versions_df = parsed_df.select(
        col("url").alias("profile_url"), "page_id", *PROFILE_FIELDS
    )
    profiles_df = dedupe_keep_last(versions_df, ["profile_url"], ["page_id"]).drop(
        "page_id"
    )
    return salted_join(
        terms_df, attach_details(hits_df, profiles_df, "profile_url"), "term", "left"
    ).fillna({"has_hit": False})
