"""Order book jobs: tenders per loan, investor histories, and sorted loan lists.

Rows of `tenders` with the same tender_id are duplicates, as are rows of `loans` with the same loan_id.
Every job in this module counts them only once.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    unix_date,
    when,
)

from lendscope.functions.terms import end_date
from lendscope.functions.values import MONEY_TOTAL_TYPE, utc_date
from lendscope.operators import sequences
from lendscope.operators.funding import aggregate_tenders
from lendscope.operators.hot_keys import salted_join
from lendscope.operators.joins import dedupe_keep_first, delete_matching
from lendscope.operators.running import RowOrder
from lendscope.sources.outputs import JobOutput
from lendscope.sources.tables import load

ORDER_BOOK = RowOrder(["loan_id"], ["tender_id"], drop_copies=True)

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def loan_funded_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's total amount (open amount plus all tenders) and the date of its latest tender."""
    loans = (
        load(spark, data_dir, "loans")
        .select("loan_id", "open_amount")
        .dropDuplicates(["loan_id"])
    )
    return loans.join(
        aggregate_tenders(load(spark, data_dir, "tenders")), "loan_id", "left"
    ).select(
        "loan_id",
        coalesce("n_tenders", lit(0)).alias("n_tenders"),
        (col("open_amount") + coalesce("funded", lit(0)))
        .cast(MONEY_TOTAL_TYPE)
        .alias("total"),
        "tender_date",
    )


def tender_pair_sum(
    spark: SparkSession, data_dir: str, *, target: Decimal = Decimal("10000.00")
) -> DataFrame:
    """Check whether each loan has two tenders that sum to the target amount."""
    return sequences.has_pair_sum(
        load(spark, data_dir, "tenders"), ["loan_id"], "tender_id", "account", target
    )


def purge_cancelled_loan_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove tenders on cancelled loans from each investor's history and renumber the remaining rows."""
    cancelled_loans = load(spark, data_dir, "loans").filter(col("amount") == 0)
    investor_tenders = (
        load(spark, data_dir, "tenders")
        .select("tender_id", "investor_id", "loan_id")
        .dropna()
    )
    history_order = RowOrder(
        ["investor_id"], ["tender_id"], drop_copies=True, like=investor_tenders
    )
    return sequences.number_rows(
        delete_matching(investor_tenders, cancelled_loans, "loan_id"), history_order
    )


def first_shared_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first loan in each investor's web history that is also in their app history."""
    investor_tenders = load(spark, data_dir, "tenders").filter(
        col("investor_id").isNotNull()
    )
    return sequences.find_first_shared_item(
        investor_tenders,
        ["investor_id"],
        "loan_id",
        "tender_id",
        _through("web"),
        _through("app"),
    )


def tender_amount_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    probes: tuple[Decimal, ...] = (
        Decimal("100.00"),
        Decimal("1000.00"),
        Decimal("10000.00"),
    ),
) -> DataFrame:
    """Find the first and last position of each amount in `probes` among each loan's tenders."""
    tenders = load(spark, data_dir, "tenders").select("tender_id", "loan_id", "account")
    return sequences.value_positions(
        tenders, ORDER_BOOK, "account", probes
    ).withColumnRenamed("length", "n_tenders")


def investor_holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each investor's overlapping loan intervals into continuous holding periods."""
    tenders = (
        load(spark, data_dir, "tenders")
        .filter(col("account") > 0)
        .dropna(subset=["investor_id", "addtime"])
    )
    deduped_tenders = tenders.select(
        "tender_id", "loan_id", "investor_id", utc_date("addtime").alias("start_date")
    ).distinct()
    loans = (
        load(spark, data_dir, "loans")
        .filter(col("months") >= 0)
        .select("loan_id", "months")
        .distinct()
    )
    holdings = salted_join(deduped_tenders, loans, "loan_id")
    intervals = holdings.withColumn("end_date", end_date("start_date", "months"))
    periods = sequences.merge_intervals(
        intervals, ["investor_id"], "start_date", "end_date"
    )
    return periods.withColumnRenamed("n_intervals", "n_tenders")


def first_tender_per_investor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's first tender on each loan. Anonymous tenders are deduplicated by tender_id instead."""
    tenders = load(spark, data_dir, "tenders").drop("channel")
    keyed_tenders = tenders.withColumn(
        "anonymous_id", when(col("investor_id").isNull(), col("tender_id"))
    )
    return dedupe_keep_first(
        keyed_tenders, ["loan_id", "investor_id", "anonymous_id"], ["tender_id"]
    ).drop("anonymous_id")


def smallest_common_amount(
    spark: SparkSession,
    data_dir: str,
    *,
    channels: tuple[str, ...] = ("web", "app", "auto"),
) -> DataFrame:
    """Find each loan's smallest tender amount that appears in all the given channels."""
    channel_filters = [_through(channel) for channel in channels]
    return sequences.find_smallest_common_value(
        load(spark, data_dir, "tenders"), ["loan_id"], "account", channel_filters
    )


def nth_latest_tender(spark: SparkSession, data_dir: str, *, n: int = 3) -> DataFrame:
    """Return each loan's n-th latest tender."""
    tenders = load(spark, data_dir, "tenders").select(
        "loan_id", "tender_id", "investor_id", "addtime", "account"
    )
    return sequences.nth_from_last(tenders, ORDER_BOOK, n)


def withdrawn_tenders_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber each loan's tenders with withdrawn tenders first, preserving relative order."""
    is_withdrawn = col("account").eqNullSafe(0).alias("withdrawn")
    tenders = load(spark, data_dir, "tenders").select(
        "tender_id", "loan_id", is_withdrawn
    )
    return sequences.stable_partition(tenders, ORDER_BOOK, col("withdrawn"))


def tenders_resequenced(
    spark: SparkSession, data_dir: str, *, shift: int = 2
) -> DataFrame:
    """Compute the reversed, left-rotated and right-rotated positions of each loan's tenders."""
    return sequences.resequence(
        load(spark, data_dir, "tenders").select("tender_id", "loan_id"),
        ORDER_BOOK,
        shift,
    )


def merge_tender_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each loan's web and app tenders, both by amount and interleaved; web comes first on ties."""
    tenders = load(spark, data_dir, "tenders").select(
        "tender_id", "loan_id", "channel", "account"
    )
    web_app_tenders = tenders.filter(
        col("account").isNotNull() & col("channel").isin("web", "app")
    )
    amount_order = RowOrder(
        ["loan_id"], ["account", _through("app"), "tender_id"], drop_copies=True
    )
    return sequences.merge_ordered(web_app_tenders, amount_order, _through("web"))


def approx_distinct_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's distinct investor count, per month and overall."""
    tenders = (
        load(spark, data_dir, "tenders")
        .select("loan_id", "investor_id", "addtime")
        .dropna()
    )
    platforms = load(spark, data_dir, "loans").select("loan_id", "platform").distinct()
    by_month = salted_join(tenders, platforms, "loan_id").groupBy(
        "platform", trunc(utc_date("addtime"), "month").alias("month")
    )
    sketches = by_month.agg(hll_sketch_agg("investor_id", SKETCH_BITS).alias("sketch"))
    period = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    by_period = sketches.withColumn("period", period).groupBy("platform", "period")
    return by_period.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("investors")
    )


def loans_sorted_by_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Number all loans by ascending rate, nulls last, both globally and within each platform.

    Writes the global ordering to the `by_rate` table.
    """
    loans = load(spark, data_dir, "loans").select("loan_id", "platform", "rate")
    rate_order = RowOrder(
        [],
        [coalesce(col("rate").cast("double"), lit(math.inf)), "loan_id"],
        drop_copies=True,
    )
    out = JobOutput(spark, "loans_sorted_by_rate", out_dir)
    ranked_loans = out.publish("by_rate", sequences.number_rows(loans, rate_order))
    return sequences.number_rows(
        ranked_loans, RowOrder(["platform"], ["pos"]), into="platform_pos"
    )


def loan_list_page(
    spark: SparkSession, data_dir: str, *, page: int = 5, size: int = 7
) -> DataFrame:
    """Return one page of each platform's loans, ordered by date descending with nulls last."""
    loans = load(spark, data_dir, "loans").select(
        "platform", "loan_id", "loan_date", "amount", "rate"
    )
    newest_first = [
        col("loan_date").isNull(),
        -unix_date("loan_date"),
        bitwise_not("loan_id"),
    ]
    page_rows = sequences.paginate(
        loans, RowOrder(["platform"], newest_first, drop_copies=True), page, size
    )
    return page_rows.select("platform", "pos", "loan_id", "loan_date", "amount", "rate")


def _through(channel: str) -> Column:
    return col("channel") == channel
