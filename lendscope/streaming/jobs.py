"""Structured Streaming jobs.

Each job processes the available files in micro-batches and returns its stored result. A rerun with
the same `out_dir` resumes from the checkpoint. No job sets a watermark: rows arrive weeks late and
must still be included, so results never depend on arrival order or batch boundaries.
State is kept on disk: running aggregates in RocksDB, and historical rows in stored tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    unix_micros,
    when,
)

from lendscope.functions.terms import maturity_bucket
from lendscope.functions.tokens import STATUS_READABLE
from lendscope.operators.announcements import extract_file_facts, add_city_name
from lendscope.operators.extraction import (
    is_http_ok,
    is_http_ok_with_body,
    extract_listed_loans,
    parse_listings,
)
from lendscope.operators.funding import merge_tender_totals, aggregate_tenders
from lendscope.operators.hot_keys import grid_join
from lendscope.operators.index import INDEX_KEYS, weighted_rate_index, with_all_bucket
from lendscope.operators.joins import dedupe_keep_last, union_platforms
from lendscope.operators.layouts import JSON_LISTINGS
from lendscope.session import cached, run_concurrently
from lendscope.sources.outputs import JobOutput, KeyedTable
from lendscope.sources.tables import load
from lendscope.streaming.runner import (
    BatchLog,
    apply_changes,
    for_each_batch,
    read_stream,
    batch_range_filters,
)

FILES_PER_BATCH = 1000


def stream_rate_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the daily rate index as loans arrive.

    Upserts the days affected by each batch into the `index` table. The state is one row per bucket and day.
    """
    out = JobOutput(spark, "stream_rate_index", out_dir)
    loans = read_stream(spark, data_dir, "loans", files_per_batch).withColumn(
        "bucket", maturity_bucket("months")
    )
    index_table = out.keyed_table("index", INDEX_KEYS)
    updates = weighted_rate_index(with_all_bucket(loans), INDEX_KEYS)
    apply_changes(updates, out, index_table.upsert)
    return index_table.read(updates.schema)


def stream_funded_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each loan's tender total and latest tender, handling duplicate and late-arriving tenders.

    Appends each batch's new tenders to `counted_tenders` and upserts the affected loans into `totals`.
    """
    out = JobOutput(spark, "stream_funded_totals", out_dir)
    tenders = read_stream(spark, data_dir, "tenders", files_per_batch).drop(
        "investor_id", "channel"
    )
    tender_log = BatchLog(out, "counted_tenders", tenders.schema)
    totals = out.keyed_table("totals", ["loan_id"])
    schema = (
        merge_tender_totals(aggregate_tenders(tenders))
        .withColumn("batch_id", lit(0).cast("bigint"))
        .schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tender_filter, loan_filter = batch_range_filters(batch, "tender_id", "loan_id")
        new_tenders = batch.dropDuplicates(["tender_id"]).join(
            tender_log.read().filter(tender_filter), "tender_id", "left_anti"
        )
        deltas = aggregate_tenders(tender_log.record(batch_id, new_tenders))
        existing = (
            totals.read(schema).filter(loan_filter).join(deltas, "loan_id", "left_semi")
        )
        # Skip loans already tagged with this batch ID so that replaying a batch is idempotent.
        applied = existing.filter(col("batch_id") == batch_id)
        updates = merge_tender_totals(existing.drop("batch_id").union(deltas)).join(
            applied, "loan_id", "left_anti"
        )
        totals.upsert(updates.withColumn("batch_id", lit(batch_id).cast("bigint")))

    for_each_batch(tenders, out, process_batch)
    return totals.read(schema).drop("batch_id")


def stream_fetch_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track which detail pages are `ok`, `recovered` by a retry or still `pending` as responses arrive.

    Upserts the URLs affected by each batch into the `fetch_state` table and updates `pending_urls`.
    """
    out = JobOutput(spark, "stream_fetch_state", out_dir)
    states = out.keyed_table("fetch_state", ["url"])
    pending = _failed_urls_table(out)
    first_success_id = F.min(when(is_http_ok_with_body(), col("fetch_id")))
    first_attempt_ok = first_success_id == F.min("fetch_id")
    state = (
        when(first_success_id.isNull(), "pending")
        .when(first_attempt_ok, "ok")
        .otherwise("recovered")
    )
    updates = (
        read_stream(spark, data_dir, "detail_pages", files_per_batch)
        .groupBy("url")
        .agg(
            count("*").alias("attempts"),
            count_if(~is_http_ok_with_body()).alias("failures"),
            first_success_id.alias("delivered_id"),
            state.alias("state"),
        )
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            failed = batch.filter(col("failures") > 0).select(
                "url", (col("state") == "pending").alias("pending")
            )
            run_concurrently(
                spark, partial(states.upsert, batch), partial(pending.upsert, failed)
            )

    apply_changes(updates, out, process_batch)
    return states.read(updates.schema)


def stream_listing_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    wait_seconds: int = 3600,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Left join loans in JSON listings to details fetched up to `wait_seconds` later; fetch_id is null if unmatched.

    Appends each batch's listings and fetches to `events`, and its new matches to the `pairs` table.
    """
    out = JobOutput(spark, "stream_listing_details", out_dir)
    pages = parse_listings(
        read_stream(spark, data_dir, "listing_pages", files_per_batch), [JSON_LISTINGS]
    )
    listings = (
        extract_listed_loans(pages, JSON_LISTINGS)
        .select("url", "fetched_at", "page_id", "pos")
        .dropna(subset=["url"])
    )
    fetches = read_stream(spark, data_dir, "detail_pages", files_per_batch)
    ok_fetches = fetches.filter(
        is_http_ok() & col("url").contains(JSON_LISTINGS.detail_path)
    )
    purpose = JSON_LISTINGS.detail(col("body"))["purpose"].alias("purpose")
    events = union_platforms(
        [listings, ok_fetches.select("url", "fetched_at", "fetch_id", purpose)]
    )
    events = events.withColumn("fetched_at", unix_micros("fetched_at"))
    wait_micros = wait_seconds * 1_000_000
    event_log = BatchLog(out, "events", events.schema)
    pair_log = BatchLog(out, "pairs", events.drop("fetched_at").schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = event_log.record(batch_id, batch)
        (time_filter,) = batch_range_filters(
            new_events, "fetched_at", margin=wait_micros
        )
        pair_log.record(
            batch_id,
            _join_incremental_pairs(
                new_events,
                event_log.read(before=batch_id).filter(time_filter),
                wait_micros,
            ),
        )

    for_each_batch(events, out, process_batch)
    listed_loans = event_log.read().select("page_id", "pos", "url").dropna()
    return listed_loans.join(pair_log.read().drop("url"), ["page_id", "pos"], "left")


def stream_announcement_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Extract facts from announcements as they are downloaded, keeping the highest doc_id for each file path.

    Upserts each batch into the `facts` table, and its unreadable files into `quarantined_files`.
    """
    out = JobOutput(spark, "stream_announcement_facts", out_dir)
    facts = facts_table(out)
    quarantine = out.keyed_table("quarantined_files", ["doc_id"])
    files = read_stream(spark, data_dir, "announcement_files", files_per_batch)
    extracted_facts = add_city_name(
        extract_file_facts(files), load(spark, data_dir, "place_names")
    ).select(
        "file_path", "doc_id", "status", "city", "amount_yuan", "returns", "categories"
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            unreadable = batch.filter(col("status") != STATUS_READABLE).select(
                "doc_id", "file_path", "status"
            )
            run_concurrently(
                spark,
                partial(facts.upsert, _get_latest_file_facts(batch)),
                partial(quarantine.upsert, unreadable),
            )

    apply_changes(extracted_facts, out, process_batch)
    return facts.read(extracted_facts.schema)


def facts_table(out: JobOutput) -> KeyedTable:
    """Return the table that holds the latest facts for each file path."""
    return out.keyed_table("facts", ["file_path"], _get_latest_file_facts)


def pending_urls(out: JobOutput) -> DataFrame:
    """Return the URLs for which `stream_fetch_state` has not seen a successful fetch."""
    return _failed_urls_table(out).read().filter("pending").select("url")


def _failed_urls_table(out: JobOutput) -> KeyedTable:
    return out.keyed_table("pending_urls", ["url"])


def _join_incremental_pairs(
    new_events: DataFrame, old_events: DataFrame, wait_micros: int
) -> DataFrame:
    """Join new listings to all fetches and old listings to new fetches, so each pair is emitted exactly once."""
    events = new_events.withColumn("is_new", lit(True)).union(
        old_events.withColumn("is_new", lit(False))
    )
    # Add a time bucket to the join key so a listing matches only nearby fetches, not the URL's full history.
    bucket = col("fetched_at") - pmod("fetched_at", lit(wait_micros + 1))
    listings = events.dropna(subset=["page_id"]).withColumn(
        "slot", explode(array(bucket, bucket + wait_micros + 1))
    )
    listings = listings.select(
        "url", "slot", "is_new", "page_id", "pos", col("fetched_at").alias("listed_at")
    )
    is_new_key = explode(
        when(col("is_new"), lit([True, False])).otherwise(lit([True]))
    ).alias("is_new")
    fetches = events.dropna(subset=["fetch_id"])
    fetches = fetches.select(
        "url", bucket.alias("slot"), is_new_key, "fetch_id", "purpose", "fetched_at"
    )
    in_window = col("fetched_at").between(
        col("listed_at"), col("listed_at") + wait_micros
    )
    return grid_join(listings, fetches, ["url", "slot", "is_new"]).filter(in_window)


def _get_latest_file_facts(facts: DataFrame) -> DataFrame:
    return dedupe_keep_last(facts, ["file_path"], ["doc_id"])
