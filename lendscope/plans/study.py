"""End-to-end lending study pipeline, from scraped pages and site exports to reports and models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lendscope.functions.terms import BUCKET_EDGES, DAYS_PER_MONTH
from lendscope.operators.joins import dedupe_keep_last, union_platforms
from lendscope.operators.layouts import TENDER_UNIT, build_layouts
from lendscope.operators.windows import Panel
from lendscope.plans.exports import exported_loans
from lendscope.plans.loan_table import publish_loans
from lendscope.plans.models import index_model_study
from lendscope.plans.rate_index import interbank_lead_lag, rate_index_report
from lendscope.plans.site_loans import extract_loans_from_pages
from lendscope.session import run_concurrently
from lendscope.sources.outputs import JobOutput


def scrapes_to_market_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bucket_edges: tuple[int, ...] = BUCKET_EDGES,
    days_per_month: int = DAYS_PER_MONTH,
    tender_unit: str = TENDER_UNIT,
) -> DataFrame:
    """Compute each maturity's latest rate, interbank correlations, tests and models from pages and exports.

    The two sources are unioned without cross-source deduplication. `tender_unit` is the layout F amount unit: 元, 万 or 亿.
    Writes `all_loans` partitioned by bucket, `quarantined_pages`, `quarantined_lines`, `incomplete_loans`, the daily
    `report`, `correlations`, the `index_model_study` tables, and finally `summary`. To rerun a single report on the
    same loans, pass this job's output directory as its `loans_dir`. If a run is interrupted before the loans are
    written, the next run resumes it and must use the same parameters.
    """
    out = JobOutput(spark, "scrapes_to_market_study", out_dir)
    run = out.versions("all_loans").last_finished() + 1
    page_loans = extract_loans_from_pages(
        out, data_dir, build_layouts(days_per_month, tender_unit), run
    )
    with exported_loans(out, data_dir, days_per_month) as site_export_loans:
        publish_loans(
            out, union_platforms([page_loans, site_export_loans]), bucket_edges
        )

    report_kwargs = {"loans_dir": out.folder, "bucket_edges": bucket_edges}
    models, report, correlations = run_concurrently(
        spark,
        partial(index_model_study, spark, data_dir, out.folder, **report_kwargs),
        partial(rate_index_report, spark, data_dir, out.folder, **report_kwargs),
        lambda: out.publish(
            "correlations", interbank_lead_lag(spark, data_dir, **report_kwargs)
        ),
    )
    index_by_bucket = out.table("index").read().groupBy("bucket")
    counts = index_by_bucket.agg(
        F.sum("n_loans").alias("n_loans"), count("*").alias("n_days")
    )
    latest_rates = dedupe_keep_last(
        report, ["bucket"], ["loan_date"]
    ).withColumnRenamed("loan_date", "last_date")
    lag_correlations = correlations.groupBy("bucket").agg(
        Panel(["bucket"], "lag").in_order("correlation").alias("correlations")
    )
    summary = (
        counts.join(latest_rates, "bucket")
        .join(lag_correlations, "bucket", "left")
        .join(models, "bucket", "left")
    )
    return out.publish("summary", summary)
