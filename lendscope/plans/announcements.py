"""Jobs that extract wealth-management product purchases from listed companies' announcements.

File status is `ok`, `NR` (no readable text) or `NC` (glyphs are not mapped to characters).
Extracted fields are null unless the status is `ok`.

When given a `texts_dir`, a job skips decoding and reads the `texts` table written there by
`announcement_decode` or `pdfs_to_announcement_facts`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    inline_outer,
    length,
    lit,
    trunc,
    when,
)

from lendscope.functions.facts import (
    extract_amount_candidates,
    extract_categories,
    extract_percentages,
)
from lendscope.functions.text import flatten_text
from lendscope.functions.tokens import STATUS_READABLE, split_sentences
from lendscope.functions.values import MONEY_TOTAL_TYPE, utc_date
from lendscope.operators.announcements import (
    decode_files,
    decode_pdfs,
    build_extraction_report,
    extract_file_facts,
    explode_announcements,
    join_listings_to_facts,
    parse_responses,
    search_announcements,
    extract_text_facts,
    tokenize_documents,
    with_amount,
    add_city_name,
    with_location,
)
from lendscope.operators.records import explode_values, split_failures
from lendscope.operators.running import RowOrder
from lendscope.operators.sequences import number_rows
from lendscope.session import cached, run_concurrently
from lendscope.sources.delimited import write_ragged_csv
from lendscope.sources.files import Decoder, read_files, small_file_batches
from lendscope.sources.outputs import FULL, JobOutput
from lendscope.sources.pdf import PdfDecoder
from lendscope.sources.tables import load, load_repartitioned

# Announcements use spreadsheet row numbering, where row 1 is the header.
FIRST_ROW_NO = 2

FACT_COLUMNS = ("city", "amount_text", "amount_yuan", "returns", "categories")
AMOUNT_COLUMNS = ("doc_id", "status", "amount_text", "amount_yuan")


def announcement_listing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keyword: str = "理财",
    kind: str = "5",
    start: str = "2017-11-15",
    end: str = "2017-12-31",
    site: str = "https://notices.example",
) -> DataFrame:
    """Filter announcements by title keyword, disclosure type and date range, and assign row numbers.

    Writes the `listing` and `quarantined_responses` tables, and exports dates, firms and URLs to `listing_csv`.
    """
    out = JobOutput(spark, "announcement_listing", out_dir)
    with cached(_load_responses(spark, data_dir)) as responses_df:
        matched_df = search_announcements(
            explode_announcements(responses_df), keyword, kind, start, end
        )
        links_df = matched_df.select(
            "page_id",
            "pos",
            "publish_date",
            "firm",
            concat(lit(site), "file_path").alias("url"),
        )
        numbered_df = number_rows(
            links_df, RowOrder([], ["page_id", "pos"]), "row_no", FIRST_ROW_NO
        )
        listing_df, _ = run_concurrently(
            spark,
            partial(
                out.publish,
                "listing",
                numbered_df.select(
                    "page_id", "pos", "row_no", "publish_date", "firm", "url"
                ),
            ),
            partial(
                out.publish,
                "quarantined_responses",
                _get_malformed_responses(responses_df),
            ),
        )
    out.export(
        "listing_csv",
        listing_df.orderBy("row_no").select("publish_date", "firm", "url"),
    )
    return listing_df


def announcement_decode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Decode each downloaded file into a single line of text, using `decoder` or UTF-8 by default.

    Appends new files to the `texts` table and lists unreadable files in `quarantined_files`.
    """
    out = JobOutput(spark, "announcement_decode", out_dir)
    texts_table = out.table("texts")
    decoded_df = decode_files(
        texts_table.unseen(_load_files(spark, data_dir), "doc_id"), decoder
    )
    flattened_df = decoded_df.select(
        "doc_id", "file_path", "status", flatten_text("text").alias("text")
    )
    with small_file_batches(spark):
        texts_table.append(flattened_df.withColumn("n_chars", length("text")))
    texts_df = texts_table.read()
    out.publish("quarantined_files", _get_unreadable_files(texts_df))
    return texts_df


def announcement_pdf_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    decoder: PdfDecoder,
    pages: tuple[int, ...] = (),
) -> DataFrame:
    """Extract text in reading order from each PDF under `data_dir`, optionally limited to `pages` (1-based).

    Writes the `texts` table. Empty files and files that `decoder` cannot read are retained with status `NR`.
    """
    texts_df = decode_pdfs(
        read_files(spark, data_dir, "*.[pP][dD][fF]"), ["path"], decoder, pages
    )
    with small_file_batches(spark):
        return JobOutput(spark, "announcement_pdf_text", out_dir).publish(
            "texts", texts_df
        )


def pdfs_to_announcement_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    decoder: PdfDecoder,
) -> DataFrame:
    """Extract the city, purchase amount, returns and categories from each downloaded PDF.

    Appends new files to the `texts` table, then extracts facts from the full table. Writes the
    `facts` and `quarantined_files` tables, plus the city, amount, return and category CSV exports.
    """
    out = JobOutput(spark, "pdfs_to_announcement_facts", out_dir)
    texts_table = out.table("texts")
    new_files_df = texts_table.unseen(
        load_repartitioned(spark, data_dir, "announcement_pdfs"), "doc_id"
    )
    with small_file_batches(spark):
        texts_table.append(decode_pdfs(new_files_df, ["doc_id", "file_path"], decoder))
    facts = out.publish(
        "facts",
        add_city_name(
            extract_text_facts(texts_table.read()), load(spark, data_dir, "place_names")
        ),
    )
    run_concurrently(
        spark,
        partial(out.publish, "quarantined_files", _get_unreadable_files(facts)),
        partial(_export_cities, out, _select_cities(facts)),
        partial(out.export, "amounts_csv", facts.select(*AMOUNT_COLUMNS)),
        partial(_export_returns, out, facts),
        partial(_export_categories, out, facts),
    )
    return facts.select("doc_id", "file_path", "status", *FACT_COLUMNS)


def announcement_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token in each readable file. These tokens are the input to the extraction rules."""
    return explode_values(_load_tokens(spark, data_dir), "tokens", ["doc_id"], "token")


def announcement_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sentence in each readable file."""
    return explode_values(
        decode_files(_load_files(spark, data_dir)),
        split_sentences("text"),
        ["doc_id"],
        "sentence",
    )


def purchase_amount_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate purchase limit phrases, each with the number of the rule that matched it."""
    tokenized_df = _load_tokens(spark, data_dir)
    candidates_df = tokenized_df.select(
        "doc_id", inline_outer(extract_amount_candidates("tokens"))
    )
    return candidates_df.filter(col("pos").isNotNull())


def announcement_cities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    texts_dir: str | None = None,
) -> DataFrame:
    """Resolve each file's city by matching its firm name against the place name lookup table.

    Status is `NA` if the name cannot be parsed from the heading.
    Writes the `cities` table and exports doc_id, status and city to the headerless `cities_csv`.
    """
    out = JobOutput(spark, "announcement_cities", out_dir)
    locations_df = add_city_name(
        with_location(_load_tokens(spark, data_dir, texts_dir)),
        load(spark, data_dir, "place_names"),
    )
    cities = out.publish("cities", _select_cities(locations_df))
    _export_cities(out, cities)
    return cities


def announcement_purchase_amounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    texts_dir: str | None = None,
) -> DataFrame:
    """Extract the largest purchase limit from each file, as raw text and in yuan.

    Writes the `amounts` table and exports it to `amounts_csv`.
    """
    out = JobOutput(spark, "announcement_purchase_amounts", out_dir)
    amounts_df = out.publish(
        "amounts",
        with_amount(_load_tokens(spark, data_dir, texts_dir)).select(*AMOUNT_COLUMNS),
    )
    out.export("amounts_csv", amounts_df)
    return amounts_df


def announcement_expected_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    texts_dir: str | None = None,
) -> DataFrame:
    """Extract the rates of return quoted in each file.

    Writes the `returns` table and exports it to `returns_csv`, with each array joined into a single field.
    """
    out = JobOutput(spark, "announcement_expected_returns", out_dir)
    tokenized_df = _load_tokens(spark, data_dir, texts_dir)
    returns_df = out.publish(
        "returns",
        tokenized_df.select(
            "doc_id", "status", extract_percentages("tokens").alias("returns")
        ),
    )
    _export_returns(out, returns_df)
    return returns_df


def announcement_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    texts_dir: str | None = None,
) -> DataFrame:
    """Extract the product categories mentioned in each file.

    Writes the `categories` table and exports it to the headerless `categories_csv`, with one column per category.
    """
    out = JobOutput(spark, "announcement_categories", out_dir)
    tokenized_df = _load_tokens(spark, data_dir, texts_dir)
    categories_df = tokenized_df.select(
        "doc_id", "status", extract_categories("tokens").alias("categories")
    )
    published_df = out.publish("categories", categories_df)
    _export_categories(out, published_df)
    return published_df


def announcement_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Return one row per listed announcement with its firm, city, purchase amount, returns and categories.

    Writes the `facts`, `counts`, `quarantined_responses` and `quarantined_files` tables.
    """
    out = JobOutput(spark, "announcement_facts", out_dir)
    responses_df = _load_responses(spark, data_dir)
    extracted_df = extract_file_facts(_load_files(spark, data_dir), decoder)
    with small_file_batches(spark), cached(responses_df), cached(extracted_df):
        facts, *_ = run_concurrently(
            spark,
            partial(
                out.publish,
                "facts",
                join_listings_to_facts(
                    responses_df, extracted_df, load(spark, data_dir, "place_names")
                ),
            ),
            partial(
                out.publish,
                "quarantined_responses",
                _get_malformed_responses(responses_df),
            ),
            partial(
                out.publish, "quarantined_files", _get_unreadable_files(extracted_df)
            ),
        )
    out.publish("counts", build_extraction_report(facts))
    return facts.select(
        "file_path", "doc_id", "publish_date", "firm", "status", *FACT_COLUMNS
    )


def purchases_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate announced purchases by city and month, counting each announcement once."""
    responses_df = _load_responses(spark, data_dir)
    extracted_df = with_amount(with_location(_load_tokens(spark, data_dir)))
    facts = join_listings_to_facts(
        responses_df, extracted_df, load(spark, data_dir, "place_names")
    )
    valid_df = facts.dropna(subset=["city", "publish_date"])
    return valid_df.groupBy("city", trunc("publish_date", "month").alias("month")).agg(
        count("*").alias("n_announcements"),
        count("amount_yuan").alias("n_with_amount"),
        F.sum("amount_yuan").cast(MONEY_TOTAL_TYPE).alias("total_yuan"),
        F.max("amount_yuan").alias("largest_yuan"),
    )


def extraction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by extraction outcome (value found, no value, unreadable) per download month and field."""
    month = trunc(utc_date("fetched_at"), "month").alias("month")
    return build_extraction_report(
        extract_file_facts(_load_files(spark, data_dir)), [month]
    )


def _load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "announcement_files")


def _load_tokens(
    spark: SparkSession, data_dir: str, texts_dir: str | None = None
) -> DataFrame:
    if texts_dir is None:
        return tokenize_documents(decode_files(_load_files(spark, data_dir)))
    return tokenize_documents(
        JobOutput(spark, "texts", texts_dir).table("texts").read()
    )


def _select_cities(locations_df: DataFrame) -> DataFrame:
    status = when(col("spaced_out"), "NA").otherwise(col("status"))
    return locations_df.select("doc_id", status.alias("status"), "place", "city")


def _export_cities(out: JobOutput, cities: DataFrame) -> None:
    out.export("cities_csv", cities.drop("place"), header=False)


def _export_returns(out: JobOutput, facts: DataFrame) -> None:
    out.export(
        "returns_csv",
        facts.select("doc_id", "status", array_join("returns", ", ").alias("returns")),
    )


def _export_categories(out: JobOutput, facts: DataFrame) -> None:
    write_ragged_csv(
        facts.select("doc_id", "status", "categories"),
        out.versions("categories_csv").next(FULL),
    )


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_responses(load_repartitioned(spark, data_dir, "announcement_pages"))


def _get_malformed_responses(responses_df: DataFrame) -> DataFrame:
    return split_failures(responses_df)[1].drop("entries")


def _get_unreadable_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(col("status") != STATUS_READABLE).select(
        "doc_id", "file_path", "status"
    )
