"""Parse an exchange's announcement listings and extract facts from the downloaded documents."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from lendscope.functions.facts import (
    extract_amount,
    extract_categories,
    extract_city,
    extract_percentages,
)
from lendscope.functions.json_values import json_objects, unwrap_jsonp
from lendscope.functions.tokens import (
    STATUS_NOT_READABLE,
    STATUS_READABLE,
    STATUS_UNMAPPED_GLYPHS,
    text_status,
    tokenize,
)
from lendscope.functions.values import parse_date_prefix
from lendscope.operators.joins import dedupe_keep_last, map_lookup
from lendscope.operators.reading_order import text_in_reading_order
from lendscope.operators.records import explode_records
from lendscope.sources.files import Decoder, decode_content
from lendscope.sources.pdf import UNMAPPED_GLYPH, PdfDecoder, extract_text_runs

ENTRY_KEYS = {
    "file_path": "destFilePath",
    "publish_date": "publishDate",
    "firm": "companyName",
    "title": "disclosureTitle",
    "kind": "disclosureType",
}


def parse_responses(pages: DataFrame) -> DataFrame:
    """Parse JSONP responses into `entries`. Malformed responses get a `problem`, and only they keep their `body`."""
    parsed = pages.withColumn(
        "entries",
        json_objects(unwrap_jsonp("body"), "$[0].listInfo.content", ENTRY_KEYS),
    )
    is_malformed = col("entries").isNull()
    return parsed.withColumns(
        {
            "problem": when(is_malformed, "malformed response"),
            "body": when(is_malformed, col("body")),
        }
    )


def explode_announcements(responses: DataFrame) -> DataFrame:
    """Explode the output of `parse_responses` to one row per entry, keeping duplicates."""
    return explode_records(responses, "entries", ["page_id"]).withColumn(
        "publish_date", parse_date_prefix("publish_date")
    )


def search_announcements(
    entries: DataFrame,
    keyword: str,
    disclosure_type: str,
    start: date | str,
    end: date | str,
) -> DataFrame:
    """Filter entries by disclosure type, title keyword and publish date (`start` to `end`, inclusive)."""
    in_period = col("publish_date").between(
        lit(start).cast("date"), lit(end).cast("date")
    )
    return entries.filter(
        (col("kind") == disclosure_type) & col("title").contains(keyword) & in_period
    )


def decode_files(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Replace each file's `content` with a `status` and its decoded `text`, which is null if unreadable."""
    decoded = files.withColumn("text", decode_content("content", decoder)).drop(
        "content"
    )
    with_status = decoded.withColumn("status", text_status("text"))
    return with_status.withColumn(
        "text", when(col("status") == STATUS_READABLE, col("text"))
    )


def with_location(documents: DataFrame) -> DataFrame:
    """Add `place` and `spaced_out` to documents with `tokens`."""
    return documents.select("*", extract_city("tokens").alias("_city")).select(
        *documents.columns, "_city.*"
    )


def with_amount(documents: DataFrame) -> DataFrame:
    """Add `amount_text` and `amount_yuan` to documents with `tokens`."""
    extracted = documents.withColumn("_amount", extract_amount("tokens"))
    text = col("_amount.text").alias("amount_text")
    yuan = col("_amount.yuan").alias("amount_yuan")
    return extracted.select(*documents.columns, text, yuan)


def decode_pdfs(
    files: DataFrame,
    keys: Sequence[str],
    decoder: PdfDecoder,
    pages: Collection[int] = (),
) -> DataFrame:
    """Decode each PDF into `status`, `n_pages` (pages with text) and `text`, optionally limited to `pages` (1-based).

    The status is `NC` if the extracted text has any unmapped glyph, so only fully decoded texts are `ok`.
    """
    runs = extract_text_runs("content", decoder)
    selected_runs = (
        F.filter(runs, lambda run: run["page"].isin(*pages)) if pages else runs
    )
    exploded = files.select(
        *keys, posexplode_outer(selected_runs).alias("pos", "run")
    ).select(*keys, "pos", "run.*")
    status = when(col("text").rlike(UNMAPPED_GLYPH), STATUS_UNMAPPED_GLYPHS).otherwise(
        text_status("text")
    )
    return text_in_reading_order(exploded, keys).select(
        *keys, status.alias("status"), "n_pages", "text"
    )


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Replace each decoded document's `text` with `tokens`, which is null if the document is unreadable."""
    return documents.withColumn(
        "tokens", tokenize(when(col("status") == STATUS_READABLE, col("text")))
    ).drop("text")


def extract_text_facts(documents: DataFrame) -> DataFrame:
    """Extract all facts from decoded documents, with nulls for unreadable ones. Supports streaming DataFrames."""
    array_columns = {
        "returns": extract_percentages("tokens"),
        "categories": extract_categories("tokens"),
    }
    return (
        with_amount(with_location(tokenize_documents(documents)))
        .withColumns(array_columns)
        .drop("tokens")
    )


def extract_file_facts(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Decode raw files and apply `extract_text_facts`."""
    return extract_text_facts(decode_files(files, decoder)).drop("spaced_out")


def add_city_name(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Add `city` by looking up the full name of `place` in `places`, falling back to `place` itself."""
    return map_lookup(
        facts,
        "place",
        places.select("entry_no", "short_name", "full_name"),
        into="city",
    )


def join_listings_to_facts(
    responses: DataFrame, facts: DataFrame, places: DataFrame
) -> DataFrame:
    """Join each file path's latest entry to its latest download's facts. Paths with no download get status `NR`."""
    entries = (
        explode_announcements(responses)
        .filter(col("file_path").isNotNull())
        .drop("title", "kind")
    )
    latest_entries = dedupe_keep_last(entries, ["file_path"], ["page_id", "pos"]).drop(
        "page_id", "pos"
    )
    joined = latest_entries.join(
        dedupe_keep_last(facts, ["file_path"], ["doc_id"]), "file_path", "left"
    )
    return add_city_name(joined.fillna({"status": STATUS_NOT_READABLE}), places)


def build_extraction_report(
    facts: DataFrame, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count, per group and field, the files that yielded a value, yielded none, or were unreadable (`NR` or `NC`)."""
    has_value = {
        "city": col("place").isNotNull(),
        "amount": col("amount_yuan").isNotNull(),
        "returns": array_size("returns") > 0,
        "categories": array_size("categories") > 0,
    }
    found_counts = (
        struct(lit(name).alias("field"), count_if(condition).alias("n_found"))
        for name, condition in has_value.items()
    )
    statuses = {
        "n_ok": STATUS_READABLE,
        "n_nr": STATUS_NOT_READABLE,
        "n_nc": STATUS_UNMAPPED_GLYPHS,
    }
    counts = facts.groupBy(*group_by).agg(
        count("*").alias("n_files"),
        array(*found_counts).alias("found"),
        *(
            count_if(col("status") == status).alias(name)
            for name, status in statuses.items()
        ),
    )
    n_empty = (col("n_ok") - col("n_found")).alias("n_empty")
    per_field = counts.select("*", inline("found"))
    return per_field.select(
        *counts.columns[: len(group_by)],
        "field",
        "n_files",
        "n_found",
        n_empty,
        "n_nr",
        "n_nc",
    )
