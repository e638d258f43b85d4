"""Read and write the `all_loans` table, which is produced by ingestion jobs and consumed by reporting jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendscope.functions.terms import BUCKET_EDGES, maturity_bucket
from lendscope.operators.index import is_index_eligible
from lendscope.sources.outputs import JobOutput
from lendscope.sources.tables import load

INDEX_INPUT_SCHEMA = (
    "loan_date date, amount decimal(18,2), rate decimal(9,4), months int"
)


def publish_loans(
    out: JobOutput, loans: DataFrame, bucket_edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Write `all_loans`, partitioned by maturity bucket, and copy index-ineligible loans to `incomplete_loans`."""
    published_df = out.publish(
        "all_loans",
        loans.withColumn("bucket", maturity_bucket("months", bucket_edges)),
        ["bucket"],
    )
    out.publish("incomplete_loans", published_df.filter(~is_index_eligible()))
    return published_df


def read_loans(spark: SparkSession, data_dir: str, loans_dir: str | None) -> DataFrame:
    """Read `all_loans` from the job output directory `loans_dir`, or the `loans` input table if `loans_dir` is None."""
    if loans_dir is None:
        return load(spark, data_dir, "loans")
    table = JobOutput(spark, "all_loans", loans_dir).table(
        "all_loans", INDEX_INPUT_SCHEMA
    )
    if not table.exists():
        raise FileNotFoundError(f"{loans_dir} holds no finished all_loans")
    return table.read()
