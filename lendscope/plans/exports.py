"""Jobs that ingest previously scraped CSV exports and analyst workbooks, and export the loan table to CSV."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from lendscope.functions.terms import BUCKET_EDGES, DAYS_PER_MONTH
from lendscope.operators.exports import (
    parse_export_lines,
    classify_lines,
    parse_loans_from_lines,
)
from lendscope.operators.records import split_failures
from lendscope.operators.workbooks import SheetDecoder, parse_workbook_loans
from lendscope.plans.loan_table import publish_loans
from lendscope.session import cached, run_concurrently
from lendscope.sources.files import read_files, small_file_batches
from lendscope.sources.outputs import JobOutput
from lendscope.sources.tables import load, load_repartitioned, read_table


def combine_site_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bucket_edges: tuple[int, ...] = BUCKET_EDGES,
    days_per_month: int = DAYS_PER_MONTH,
) -> DataFrame:
    """Normalize per-site CSV exports with different headers and units into one typed loan table.

    Writes `all_loans` (partitioned by maturity bucket) and `incomplete_loans`. Unreadable files and malformed
    lines go to `quarantined_lines`.
    """
    out = JobOutput(spark, "combine_site_exports", out_dir)
    with exported_loans(out, data_dir, days_per_month) as loans_df:
        published_df = publish_loans(out, loans_df, bucket_edges)
    value_cols = ("loan_date", "amount", "rate", "months", "bucket", "title", "purpose")
    return published_df.select("file_id", "line_no", "platform", *value_cols)


@contextmanager
def exported_loans(
    out: JobOutput, data_dir: str, days_per_month: int
) -> Iterator[DataFrame]:
    """Yield loans from well-formed export lines and quarantine the rest. Caching avoids parsing the files twice."""
    lines_df = parse_export_lines(
        load_repartitioned(out.spark, data_dir, "loan_exports")
    )
    with cached(parse_loans_from_lines(lines_df, days_per_month)) as parsed_df:
        valid_df, invalid_df = split_failures(parsed_df)
        out.publish(
            "quarantined_lines",
            invalid_df.select("file_id", "line_no", "problem", "line"),
        )
        yield valid_df.drop("line")


def loan_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    decoder: SheetDecoder,
    bucket_edges: tuple[int, ...] = BUCKET_EDGES,
) -> DataFrame:
    """Ingest typed loans from `<data_dir>/<platform>/*.xlsx`, reading each workbook's first sheet with `decoder`.

    Writes `all_loans` (partitioned by maturity bucket), `incomplete_loans` and `quarantined_workbooks`.
    """
    out = JobOutput(spark, "loan_workbook_ingest", out_dir)
    files_df = read_files(spark, data_dir, "*.[xX][lL][sS]*")
    with small_file_batches(spark), cached(
        parse_workbook_loans(files_df, decoder)
    ) as parsed_df:
        valid_df, invalid_df = split_failures(parsed_df)
        published_df, _ = run_concurrently(
            spark,
            partial(publish_loans, out, valid_df.drop("path"), bucket_edges),
            partial(
                out.publish,
                "quarantined_workbooks",
                invalid_df.select("path", "problem"),
            ),
        )
    return published_df.drop("bucket")


def export_validation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count export lines by platform and validation outcome (index-eligible, or the rejection reason).

    Writes the counts to `report` and each rejected line, with its reason, to `rejected_lines`.
    """
    out = JobOutput(spark, "export_validation_report", out_dir)
    is_rejected = col("outcome") != "ok"
    lines_df = classify_lines(
        parse_export_lines(load_repartitioned(spark, data_dir, "loan_exports"))
    )
    with cached(
        lines_df.withColumn("line", when(is_rejected, col("line")))
    ) as validated_df:
        report_df = validated_df.groupBy("platform", "outcome").agg(
            count("*").alias("n_lines"), count_distinct("file_id").alias("n_files")
        )
        rejected_df = validated_df.filter(is_rejected).select(
            "file_id", "line_no", col("outcome").alias("reason"), "line"
        )
        published_df, _ = run_concurrently(
            spark,
            partial(out.publish, "report", report_df),
            partial(out.publish, "rejected_lines", rejected_df),
        )
    return published_df


def loan_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the loan table to `loans_csv` for use in spreadsheets, then read back and return the exported rows."""
    loans_df = load(spark, data_dir, "loans").drop("open_amount", "scraped_at")
    export_dir = JobOutput(spark, "loan_csv_export", out_dir).export(
        "loans_csv", loans_df
    )
    return read_table(spark, export_dir, loans_df.schema, "csv")
