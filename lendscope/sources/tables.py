"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendscope.sources.delimited import read_csv

SCHEMAS = {
    "listing_pages": (
        "page_id bigint, crawl_id bigint, site string, layout string, page_no int, url string, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "detail_pages": "fetch_id bigint, url string, fetched_at timestamp, http_status int, body string",
    "loan_exports": "file_id bigint, platform string, file_name string, written_at timestamp, content string",
    "loans": (
        "loan_id bigint, platform string, loan_date date, amount decimal(18,2), open_amount decimal(18,2), "
        "rate decimal(9,4), months int, title string, purpose string, scraped_at timestamp"
    ),
    "tenders": (
        "tender_id bigint, loan_id bigint, investor_id bigint, addtime timestamp, account decimal(18,2), "
        "channel string"
    ),
    "interbank_rates": "rate_date date, m1 double, m3 double, m6 double, y1 double",
    "rate_series": "series_id bigint, rate_date date, rate double",
    "announcement_pages": "page_id bigint, fetched_at timestamp, body string",
    "announcement_files": "doc_id bigint, file_path string, fetched_at timestamp, content binary",
    "announcement_pdfs": "doc_id bigint, file_path string, fetched_at timestamp, content binary",
    "place_names": "entry_no bigint, short_name string, full_name string",
    "lookup_terms": "term_id bigint, kind string, term string",
    "network_pages": "page_id bigint, url string, keywords string, fetched_at timestamp, html string",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, schema: str | StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read files with an explicit schema. `fmt` is `csv`, `tsv`, `spaced_csv` or any Spark file format."""
    separators = {"csv": ",", "tsv": "\t", "spaced_csv": ", "}
    if fmt in separators:
        return read_csv(spark, path, schema, sep=separators[fmt])
    return spark.read.schema(schema).format(fmt).load(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named input table."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a page or text table with at least one partition per core.

    These tables compress well and are slow to parse, so a scan with few splits would leave most cores
    idle. The table is repartitioned by its unique first column only in that case; large tables are not shuffled.
    """
    df = load(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, df.columns[0])
    )
