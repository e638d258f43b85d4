"""Jobs that build the daily lending-rate index, report on it and compare it with the interbank rate.

When `loans_dir` is set, loans are read from another job's output in that directory instead of the `loans` table.
`bucket_edges` are the inclusive upper bounds of the maturity buckets, in months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from lendscope.functions.terms import BUCKET_EDGES, bucket_names, maturity_bucket
from lendscope.functions.values import MONEY_TOTAL_TYPE, utc_date
from lendscope.operators.index import (
    INDEX,
    INDEX_KEYS,
    roll_up_sums,
    filter_period,
    index_by_maturity,
    rate_percentiles,
    compute_rates_from_sums,
    pivot_by_bucket,
    sums_by_maturity,
    weighted_mean,
    compute_weighted_sums,
    with_all_bucket,
)
from lendscope.operators.interbank import benchmark_lead_lag, join_benchmark
from lendscope.operators.windows import moving_average
from lendscope.plans.loan_table import read_loans
from lendscope.sources.delimited import write_index_tsv
from lendscope.sources.outputs import FULL, JobOutput
from lendscope.sources.tables import load

# Buckets of longer maturities than this are compared with the one-year quote, all others with the six-month quote.
HALF_YEAR_MONTHS = 6


def rate_index_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loans_dir: str | None = None,
    bucket_edges: tuple[int, ...] = BUCKET_EDGES,
    sizes: tuple[int, ...] = (7, 14, 21),
) -> DataFrame:
    """Compute the daily lending rate and its moving averages for each maturity bucket.

    Writes the `report` table.
    """
    index = index_by_maturity(read_loans(spark, data_dir, loans_dir), bucket_edges)
    moving_averages = (
        moving_average("rate", INDEX, size).alias(f"ma_{size}") for size in sizes
    )
    report = index.select(*INDEX_KEYS, "rate", *moving_averages)
    return JobOutput(spark, "rate_index_report", out_dir).publish("report", report)


def rate_index_by_maturity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loans_dir: str | None = None,
    bucket_edges: tuple[int, ...] = BUCKET_EDGES,
) -> DataFrame:
    """Compute the daily amount-weighted lending rate for each maturity bucket and across all loans.

    Writes the `index` table, and one file per bucket to `index_tsv`.
    """
    out = JobOutput(spark, "rate_index_by_maturity", out_dir)
    row_no = row_number().over(INDEX.window()) - 1
    index = index_by_maturity(read_loans(spark, data_dir, loans_dir), bucket_edges)
    published_index = out.publish(
        "index",
        index.select(*INDEX_KEYS, row_no.alias("row_no"), "rate", "volume", "n_loans"),
    )
    staging = out.versions("index_tsv_parts").next(FULL)
    write_index_tsv(
        published_index, out.path("index_tsv"), bucket_names(bucket_edges), staging
    )
    return published_index


def rate_index_for_period(
    spark: SparkSession,
    data_dir: str,
    *,
    loans_dir: str | None = None,
    bucket_edges: tuple[int, ...] = BUCKET_EDGES,
    after: str = "2017-03-31",
    through: str = "2018-03-31",
) -> DataFrame:
    """Compute the daily index for the reporting period from `after` (exclusive) to `through` (inclusive)."""
    loans = filter_period(
        read_loans(spark, data_dir, loans_dir), "loan_date", after, through
    )
    return index_by_maturity(loans, bucket_edges)


def term_structure(
    spark: SparkSession,
    data_dir: str,
    *,
    loans_dir: str | None = None,
    bucket_edges: tuple[int, ...] = BUCKET_EDGES,
) -> DataFrame:
    """Pivot the daily rates into one column per maturity bucket."""
    return pivot_by_bucket(
        index_by_maturity(read_loans(spark, data_dir, loans_dir), bucket_edges),
        bucket_edges,
    )


def interbank_overlay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loans_dir: str | None = None,
    bucket_edges: tuple[int, ...] = BUCKET_EDGES,
    smoothing: int = 7,
) -> DataFrame:
    """Join each maturity's lending rate, smoothed over trading days, with the six-month interbank rate.

    Writes the `comparison` table.
    """
    overlay = _load_index_with_benchmark(
        spark, data_dir, loans_dir, bucket_edges, smoothing
    ).select(
        *INDEX_KEYS,
        "rate",
        col("smoothed").alias(f"ma_{smoothing}"),
        col("m6").alias("interbank_6m"),
    )
    return JobOutput(spark, "interbank_overlay", out_dir).publish("comparison", overlay)


def interbank_lead_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    loans_dir: str | None = None,
    bucket_edges: tuple[int, ...] = BUCKET_EDGES,
    smoothing: int = 7,
    max_lag: int = 9,
) -> DataFrame:
    """Correlate lags of each maturity's smoothed lending rate with the interbank rate of a similar tenor."""
    return _compute_lead_lag(
        _load_index_with_benchmark(spark, data_dir, loans_dir, bucket_edges, smoothing),
        bucket_edges,
        max_lag,
    )


def interbank_lead_lag_on_shared_days(
    spark: SparkSession,
    data_dir: str,
    *,
    loans_dir: str | None = None,
    bucket_edges: tuple[int, ...] = BUCKET_EDGES,
    smoothing: int = 7,
    max_lag: int = 9,
) -> DataFrame:
    """Compute `interbank_lead_lag` using only the days on which every maturity has a quote and a lagged rate."""
    index_with_benchmark = _load_index_with_benchmark(
        spark, data_dir, loans_dir, bucket_edges, smoothing
    )
    return _compute_lead_lag(
        index_with_benchmark, bucket_edges, max_lag, same_days=True
    )


def rate_index_late_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    published_at: str = "2018-01-01T00:00:00Z",
) -> DataFrame:
    """Merge late-arriving loans (scraped at or after `published_at`) into the published index and report changes.

    The `index` table stores both the originally published and the current sums for each day. A refresh upserts
    the affected days with the published sums plus the late sums, so reruns are idempotent.
    Use one `published_at` per output directory.
    """
    loans = load(spark, data_dir, "loans")
    is_late = col("scraped_at") >= lit(published_at).cast("timestamp")
    index_table = JobOutput(spark, "rate_index_late_refresh", out_dir).keyed_table(
        "index", INDEX_KEYS
    )
    if not index_table.exists():
        initial_sums = sums_by_maturity(loans.filter(~is_late))
        index_table.replace(
            initial_sums.withColumn(
                "published", struct("weighted", "volume", "n_loans")
            )
        )

    late_sums = sums_by_maturity(loans.filter(is_late))
    published_sums = index_table.read().select(*INDEX_KEYS, "published")
    totals = {
        name: (col(name) + coalesce(f"published.{name}", lit(0))).cast(
            late_sums.schema[name].dataType
        )
        for name in ("weighted", "volume", "n_loans")
    }
    index_table.upsert(
        late_sums.join(published_sums, list(INDEX_KEYS), "left").withColumns(totals)
    )

    has_new_loans = col("n_loans") > col("published.n_loans")
    return index_table.read().select(
        *INDEX_KEYS,
        weighted_mean("published.weighted", "published.volume").alias("old_rate"),
        weighted_mean().alias("rate"),
        "n_loans",
        when(col("published").isNull(), "new")
        .when(has_new_loans, "revised")
        .otherwise("kept")
        .alias("change"),
    )


def platform_rate_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's monthly lending rate with the market rate for the same maturities and days."""
    loans = load(spark, data_dir, "loans").filter(
        (col("amount") > 0) & col("months").isNotNull()
    )
    daily_sums = compute_weighted_sums(
        loans, ["platform", maturity_bucket("months").alias("bucket"), "loan_date"]
    )
    # Each window partition has only one row per platform.
    window = Window.partitionBy(*INDEX_KEYS)
    with_benchmark = daily_sums.withColumn(
        "benchmark",
        weighted_mean(F.sum("weighted").over(window), F.sum("volume").over(window)),
    )
    monthly_rates = with_benchmark.groupBy(
        "platform", trunc("loan_date", "month").alias("month")
    ).agg(
        F.sum("volume").cast(MONEY_TOTAL_TYPE).alias("volume"),
        weighted_mean(F.sum("weighted"), F.sum("volume")).alias("rate"),
        weighted_mean(F.sum(col("benchmark") * col("volume")), F.sum("volume")).alias(
            "market_rate"
        ),
    )
    return monthly_rates.withColumn("premium", try_divide("rate", "market_rate"))


def investor_weighted_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the investor-level daily index, weighted by tender amount and grouped by tender date."""
    tenders = (
        load(spark, data_dir, "tenders")
        .select("tender_id", "loan_id", "addtime", "account")
        .dropna()
        .distinct()
    )
    # Pre-aggregate so the join gets one row per loan and day, however many tenders a loan has.
    daily_tenders = tenders.groupBy(
        "loan_id", utc_date("addtime").alias("tender_date")
    ).agg(F.sum("account").alias("volume"), count("*").alias("n_loans"))
    loans = (
        load(spark, data_dir, "loans")
        .filter(col("rate").isNotNull())
        .select("loan_id", "rate", "months")
    )
    weighted_tenders = daily_tenders.join(
        loans.dropDuplicates(["loan_id"]), "loan_id"
    ).withColumns(
        {"weighted": col("rate") * col("volume"), "bucket": maturity_bucket("months")}
    )
    keys = ["bucket", "tender_date"]
    return compute_rates_from_sums(
        roll_up_sums(with_all_bucket(weighted_tenders), keys), keys
    ).withColumnRenamed("n_loans", "n_tenders")


def approx_rate_quantiles(
    spark: SparkSession, data_dir: str, *, percents: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Compute monthly loan rate percentiles per maturity bucket. Despite the name, the results are exact."""
    loans = load(spark, data_dir, "loans").dropna(subset=["loan_date", "rate"])
    bucketed_loans = loans.withColumns(
        {"bucket": maturity_bucket("months"), "month": trunc("loan_date", "month")}
    )
    counts = bucketed_loans.groupBy("bucket", "month", "rate").count()
    return rate_percentiles(with_all_bucket(counts), ["bucket", "month"], percents)


def _compute_lead_lag(
    index_with_benchmark: DataFrame,
    bucket_edges: Sequence[int],
    max_lag: int,
    same_days: bool = False,
) -> DataFrame:
    n_short_buckets = sum(edge <= HALF_YEAR_MONTHS for edge in bucket_edges)
    tenor = when(
        col("bucket").isin(*bucket_names(bucket_edges)[n_short_buckets:-1]), "y1"
    ).otherwise("m6")
    correlations = benchmark_lead_lag(
        index_with_benchmark, INDEX, max_lag, tenor, same_days
    )
    return correlations.select("bucket", "lag", "tenor", "n_pairs", "correlation")


def _load_index_with_benchmark(
    spark: SparkSession,
    data_dir: str,
    loans_dir: str | None,
    bucket_edges: Sequence[int],
    smoothing: int,
) -> DataFrame:
    index = index_by_maturity(read_loans(spark, data_dir, loans_dir), bucket_edges)
    return join_benchmark(
        index, INDEX, load(spark, data_dir, "interbank_rates"), smoothing
    )
