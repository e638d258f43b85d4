"""Loan terms: maturities in days and months, and the maturity buckets of the rate index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import ceil, date_from_unix_date, unix_date, when

from lendscope.functions.text import as_column
from lendscope.functions.values import LAST_DAY, epoch_day_to_date

# Inclusive upper bound of each maturity bucket, in months. Longer loans go in a final open-ended bucket.
BUCKET_EDGES = (1, 3, 6, 12)
ALL_LOANS = "all"

DAYS_PER_MONTH = 30


def bucket_names(edges: Sequence[int] = BUCKET_EDGES) -> tuple[str, ...]:
    """Return bucket names from the shortest (e.g. `1m`) to the open-ended one (e.g. `over_12m`), followed by `all`."""
    if not edges or list(edges) != sorted(set(edges)):
        raise ValueError(f"bucket edges must rise: {edges}")
    return (*(f"{edge}m" for edge in edges), f"over_{edges[-1]}m", ALL_LOANS)


def maturity_bucket(
    months: Column | str, edges: Sequence[int] = BUCKET_EDGES
) -> Column:
    """Return the bucket name for a maturity in months, or null if the maturity is null."""
    months = as_column(months)
    *names, open_ended_name, _ = bucket_names(edges)
    bucket = when(months > edges[-1], open_ended_name)
    for name, edge in zip(names, edges, strict=True):
        bucket = bucket.when(months <= edge, name)
    return bucket


def days_to_months(days: Column | str, days_per_month: int = DAYS_PER_MONTH) -> Column:
    """Convert a maturity from days to months, rounding up."""
    return ceil(as_column(days) / days_per_month).cast("int")


def end_date(start: Column | str, months: Column | str) -> Column:
    """Compute a loan's end date using 30-day months, capped at 9999-12-31."""
    day = unix_date(start) + as_column(months).cast("bigint") * DAYS_PER_MONTH
    return date_from_unix_date(
        when(day > LAST_DAY, LAST_DAY).otherwise(day).try_cast("int")
    )


def start_date(due_date: Column | str, days: Column | str) -> Column:
    """Compute a loan's start date from its due date and its maturity in days."""
    return epoch_day_to_date(unix_date(due_date).cast("bigint") - as_column(days))
