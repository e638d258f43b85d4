"""Market analytics for the rate index: outlier screening, outstanding loans, platform concentration, loan purpose."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    trunc,
    when,
)

from lendscope.functions.terms import end_date, maturity_bucket
from lendscope.functions.text import remove_whitespace, trim_whitespace
from lendscope.functions.values import MONEY_TOTAL_TYPE, sentinel_to_null
from lendscope.operators.index import (
    INDEX,
    INDEX_KEYS,
    roll_up_sums,
    is_index_eligible,
    rate_percentiles,
    weighted_mean,
    weighted_rate_index,
    compute_weighted_sums,
    with_all_bucket,
)
from lendscope.session import run_concurrently
from lendscope.sources.outputs import JobOutput
from lendscope.sources.tables import load


def screened_rate_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, factor: int = 3
) -> DataFrame:
    """Compute the daily index with and without outlier rates, such as those with a misplaced decimal point.

    A rate is an outlier if it is above `factor` times the median for its month and maturity bucket, or below
    that median divided by `factor`. Writes the `medians`, `index` and `excluded_loans` tables.
    """
    out = JobOutput(spark, "screened_rate_index", out_dir)
    peer_keys = {
        "peers": coalesce(maturity_bucket("months"), lit("unknown")),
        "month": trunc("loan_date", "month"),
    }
    loans = (
        load(spark, data_dir, "loans")
        .filter(is_index_eligible())
        .withColumns(peer_keys)
    )
    medians = out.publish(
        "medians",
        rate_percentiles(
            loans.groupBy(*peer_keys, "rate").count(), list(peer_keys), [50]
        ),
    )
    is_outlier = (col("rate") > col("p50") * factor) | (
        col("rate") * factor < col("p50")
    )
    # The medians are safe to broadcast: there are at most six rows per calendar month.
    flagged_loans = loans.join(broadcast(medians), list(peer_keys)).withColumn(
        "excluded", is_outlier
    )

    daily_sums = compute_weighted_sums(
        flagged_loans,
        [maturity_bucket("months").alias("bucket"), "loan_date", "excluded"],
    )
    weighted, volume, n_loans = (
        F.sum(when(col("excluded"), 0).otherwise(col(name)))
        for name in ("weighted", "volume", "n_loans")
    )
    agg_exprs = {
        "rate": weighted_mean(weighted, volume),
        "raw_rate": weighted_mean(F.sum("weighted"), F.sum("volume")),
        "n_loans": n_loans,
        "n_excluded": F.sum("n_loans") - n_loans,
    }
    index = (
        with_all_bucket(daily_sums)
        .groupBy(*INDEX_KEYS)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    outliers = flagged_loans.filter("excluded").select(
        "loan_id", "platform", "loan_date", "rate", col("p50").alias("median")
    )
    return run_concurrently(
        spark,
        partial(out.publish, "index", index),
        partial(out.publish, "excluded_loans", outliers),
    )[0]


def outstanding_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance, weighted mean rate and count of outstanding loans per maturity on each day they change.

    Loans are deduplicated. Each is outstanding from its loan date for 30 days per month of term, minimum one month.
    """
    loans = _load_distinct_loans(spark, data_dir, "months").filter(col("months") >= 0)
    cohorts = compute_weighted_sums(loans, ["loan_date", "months"])
    maturity_date = end_date("loan_date", greatest("months", lit(1)))
    events = cohorts.withColumn("sign", explode(lit([1, -1]))).select(
        maturity_bucket("months").alias("bucket"),
        when(col("sign") > 0, col("loan_date"))
        .otherwise(maturity_date)
        .alias("loan_date"),
        *(
            (col(name) * col("sign")).alias(name)
            for name in ("weighted", "volume", "n_loans")
        ),
    )
    weighted, volume, n_loans = (
        F.sum(name).over(INDEX.so_far()) for name in ("weighted", "volume", "n_loans")
    )
    return roll_up_sums(with_all_bucket(events), INDEX_KEYS).select(
        "bucket",
        col("loan_date").alias("book_date"),
        volume.cast(MONEY_TOTAL_TYPE).alias("balance"),
        weighted_mean(weighted, volume).alias("rate"),
        n_loans.alias("n_loans"),
    )


def platform_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly platform concentration: the largest platform's share and the Herfindahl index.

    Shares use the same weights as the published index, so duplicate rows are counted here too.
    """
    loans = load(spark, data_dir, "loans").filter(col("amount") > 0)
    group_cols = [
        maturity_bucket("months").alias("bucket"),
        trunc("loan_date", "month").alias("month"),
        "platform",
    ]
    platform_sums = roll_up_sums(
        with_all_bucket(compute_weighted_sums(loans, group_cols)),
        ["bucket", "month", "platform"],
    )
    total_volume = F.sum("volume").cast("double")
    return platform_sums.groupBy("bucket", "month").agg(
        count("*").alias("n_platforms"),
        F.min(struct(-col("volume"), "platform"))["platform"].alias("largest_platform"),
        (F.max("volume") / total_volume).alias("largest_share"),
        (F.sum(F.pow("volume", 2)) / F.pow(total_volume, 2)).alias("herfindahl"),
    )


def rate_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount-weighted rate per loan purpose and maturity, ignoring whitespace in the purpose."""
    loans = _load_distinct_loans(spark, data_dir, "months", "purpose").withColumns(
        {
            "purpose": remove_whitespace(sentinel_to_null(trim_whitespace("purpose"))),
            "bucket": maturity_bucket("months"),
        }
    )
    return weighted_rate_index(
        with_all_bucket(loans.dropna(subset=["purpose"])), ["purpose", "bucket"]
    )


def _load_distinct_loans(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    loans = load(spark, data_dir, "loans").filter(is_index_eligible())
    return loans.select("loan_id", "loan_date", "amount", "rate", *columns).distinct()
