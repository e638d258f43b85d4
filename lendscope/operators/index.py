"""The value-weighted interest-rate index.

Loans are reduced to exact decimal sums per bucket and day before anything else happens. The sums
add up, so the all-loans index, late refreshes and streams all build on them, and every later step
sees at most one row per bucket and calendar day however many loans there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, try_divide, when

from lendscope.functions.terms import (
    ALL_LOANS,
    BUCKET_EDGES,
    bucket_names,
    maturity_bucket,
)
from lendscope.functions.text import as_column
from lendscope.functions.values import MONEY_TOTAL_TYPE
from lendscope.operators.windows import Panel

INDEX = Panel(["bucket"], "loan_date")
INDEX_KEYS = ("bucket", "loan_date")


def is_index_eligible() -> Column:
    """Whether a loan has all that the index needs."""
    return (
        col("loan_date").isNotNull()
        & col("rate").isNotNull()
        & col("amount").isNotNull()
    )


def filter_period(
    df: DataFrame, column: str, after: date | str, through: date | str
) -> DataFrame:
    """The rows of a reporting period; its lower bound is excluded and its upper bound included."""
    return df.filter(
        (col(column) > lit(after).cast("date"))
        & (col(column) <= lit(through).cast("date"))
    )


def compute_weighted_sums(loans: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Per key, over the countable loans: `weighted` (rate times amount), `volume` and `n_loans`."""
    sums = (
        F.sum(col("rate") * col("amount")).alias("weighted"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("volume"),
        count("*").alias("n_loans"),
    )
    return loans.filter(is_index_eligible()).groupBy(*keys).agg(*sums)


def roll_up_sums(sums: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Add up rows of `weighted_sums` to coarser keys."""
    return sums.groupBy(*keys).agg(
        F.sum("weighted").alias("weighted"),
        F.sum("volume").cast(MONEY_TOTAL_TYPE).alias("volume"),
        F.sum("n_loans").alias("n_loans"),
    )


def weighted_mean(
    weighted: Column | str = "weighted", volume: Column | str = "volume"
) -> Column:
    """The rate that a pair of sums stands for; null if the volume is zero."""
    return try_divide(
        as_column(weighted).cast("double"), as_column(volume).cast("double")
    )


def with_all_bucket(df: DataFrame) -> DataFrame:
    """Each row under its own bucket, if it has one, and again under the all-loans bucket."""
    both = df.withColumn("bucket", explode(array("bucket", lit(ALL_LOANS))))
    return both.filter(col("bucket").isNotNull())


def sums_by_maturity(
    loans: DataFrame, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """`weighted_sums` per bucket and day. The all-loans bucket includes loans of unknown maturity."""
    daily = compute_weighted_sums(
        loans, [maturity_bucket("months", edges).alias("bucket"), "loan_date"]
    )
    return roll_up_sums(with_all_bucket(daily), INDEX_KEYS)


def compute_rates_from_sums(
    sums: DataFrame, keys: Sequence[str] = INDEX_KEYS
) -> DataFrame:
    """Turn sums into the index columns `rate`, `volume` and `n_loans`."""
    return sums.select(*keys, weighted_mean().alias("rate"), "volume", "n_loans")


def weighted_rate_index(loans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The amount-weighted mean rate for any grouping of loans."""
    return compute_rates_from_sums(compute_weighted_sums(loans, keys), keys)


def index_by_maturity(
    loans: DataFrame, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """The daily index of each maturity bucket and of all loans; a day without loans has no row."""
    return compute_rates_from_sums(sums_by_maturity(loans, edges))


def rate_percentiles(
    counts: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Per key, `n_loans` and the exact percentiles `p<percent>`, from the `count` of loans at each `rate`.

    Rates have four decimals, so such counts are a small summary of any number of loans.
    """
    by_rate = Window.partitionBy(*keys).orderBy("rate")
    whole = by_rate.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counts.withColumns(
        {"rank": F.sum("count").over(by_rate), "n_loans": F.sum("count").over(whole)}
    )
    percentiles = (
        F.min(when(col("rank") * 100 >= col("n_loans") * percent, col("rate"))).alias(
            f"p{percent}"
        )
        for percent in percents
    )
    return ranked.groupBy(*keys, "n_loans").agg(*percentiles)


def pivot_by_bucket(index: DataFrame, edges: Sequence[int] = BUCKET_EDGES) -> DataFrame:
    """The term structure: one row per day, with a column `rate_<bucket>` for each bucket."""
    names = bucket_names(edges)
    rates = (
        F.max(when(col("bucket") == name, col("rate"))).alias(f"rate_{name}")
        for name in names
    )
    return index.groupBy("loan_date").agg(*rates)
