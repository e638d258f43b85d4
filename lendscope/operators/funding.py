"""Aggregate investor tenders into funding totals per loan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, max_by

from lendscope.functions.values import MONEY_TOTAL_TYPE, utc_date


def aggregate_tenders(tenders: DataFrame) -> DataFrame:
    """Deduplicate tenders and return each loan's tender count, funded amount, and latest tender id and date.

    The latest tender is the one with the highest id, because ids follow the site's bid order.
    """
    deduped = tenders.select(
        "tender_id", "loan_id", "addtime", "account"
    ).dropDuplicates(["tender_id"])
    return deduped.groupBy("loan_id").agg(
        count("*").alias("n_tenders"),
        coalesce(F.sum("account"), lit(0)).cast(MONEY_TOTAL_TYPE).alias("funded"),
        F.max("tender_id").alias("last_tender_id"),
        utc_date(max_by("addtime", "tender_id")).alias("tender_date"),
    )


def merge_tender_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `aggregate_tenders` that cover disjoint sets of a loan's tenders."""
    return totals.groupBy("loan_id").agg(
        F.sum("n_tenders").alias("n_tenders"),
        F.sum("funded").cast(MONEY_TOTAL_TYPE).alias("funded"),
        F.max("last_tender_id").alias("last_tender_id"),
        max_by("tender_date", "last_tender_id").alias("tender_date"),
    )
