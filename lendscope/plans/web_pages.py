"""General-purpose jobs for tables of web pages or text documents."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from lendscope.functions import text
from lendscope.functions.markup import Pick
from lendscope.operators.records import extract_elements, extract_fields
from lendscope.sources.tables import load_repartitioned

ARTICLE_SELECTORS = ("title", "nav a", "div.ad", "article h1")

ARTICLE_FIELDS = MappingProxyType(
    {
        "title": Pick("title", index=0),
        "heading": Pick("article h1", index=0),
        "advert": Pick("div[class*=ad]", index=0),
        "fifth_link": Pick("nav a", "href", index=4),
    }
)


def page_elements(
    spark: SparkSession,
    data_dir: str,
    *,
    selectors: tuple[str, ...] = ARTICLE_SELECTORS,
) -> DataFrame:
    """Extract the text and link of every element that matches one of the CSS selectors."""
    return extract_elements(
        load_repartitioned(spark, data_dir, "pages"), ["page_id"], selectors
    )


def page_fields(
    spark: SparkSession, data_dir: str, *, fields: Mapping[str, Pick] = ARTICLE_FIELDS
) -> DataFrame:
    """Extract one record of named fields per page; each field is independently nullable."""
    return extract_fields(
        load_repartitioned(spark, data_dir, "pages"), ["page_id"], fields
    )


def reverse_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse the word order of each document."""
    return load_repartitioned(spark, data_dir, "documents").select(
        "doc_id", text.reverse_words("text").alias("reversed_text")
    )
