"""Tests for streaming jobs. Each stream receives out-of-order input in two increments and is interrupted once."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lendscope.plans import rate_index_sql, tenders_sql
from lendscope.sources.outputs import JobOutput, KeyedTable
from lendscope.streaming import jobs, jobs_sql
from lendscope.streaming.runner import BatchLog
from tests.brute_force.announcements import read_documents
from tests.helpers import (
    assert_matches_records,
    assert_matches_sql,
    assert_same_rows,
    read_output_table,
    read_table_rows,
    write_table,
)


@pytest.fixture
def deliver(dirty_dir, data_dir):
    def write_parts(table_names, parts):
        for table_name in table_names:
            rows = read_table_rows(dirty_dir, table_name)
            for part in parts:
                write_table(data_dir, table_name, rows[part::3], part)

    return write_parts


@pytest.fixture
def interrupted(spark, deliver, data_dir, out_dir, monkeypatch):
    """Return a runner that fails a job between its first upsert and the batch commit, then reruns it to completion."""
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("stopped by the test")

    def run_with_restart(job, table_name):
        deliver([table_name], [0])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_and_fail)
            job(spark, data_dir, out_dir, files_per_batch=1)
        deliver([table_name], [1, 2])
        job(spark, data_dir, out_dir, files_per_batch=1)
        return job(spark, data_dir, out_dir)

    return run_with_restart


def test_rate_index(interrupted, dirty_dir):
    assert_matches_sql(
        interrupted(jobs.stream_rate_index, "loans"),
        dirty_dir,
        rate_index_sql.DAILY_INDEX,
    )


def test_funded_totals(interrupted, dirty_dir):
    assert_matches_sql(
        interrupted(jobs.stream_funded_totals, "tenders"),
        dirty_dir,
        tenders_sql.TENDER_TOTALS,
    )


def test_fetch_state(spark, interrupted, dirty_dir, out_dir):
    states_df = interrupted(jobs.stream_fetch_state, "detail_pages")
    assert_matches_sql(states_df, dirty_dir, jobs_sql.FETCH_STATE)
    pending_sql = f"SELECT url FROM ({jobs_sql.FETCH_STATE}) WHERE state = 'pending'"
    assert_matches_sql(
        jobs.pending_urls(JobOutput(spark, "test", out_dir)), dirty_dir, pending_sql
    )


def test_fetch_state_uses_rocksdb_and_writes_only_affected_pending_urls(
    spark, data_dir, out_dir
):
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    fetches = [
        (i, url, datetime(2017, 1, 1), 200 if i > 1 else 503, "body")
        for i, url in enumerate("abac")
    ]
    for part in (0, 2):
        write_table(data_dir, "detail_pages", fetches[part : part + 2], part)
        jobs.stream_fetch_state(spark, data_dir, out_dir)
    output = JobOutput(spark, "test", out_dir)
    assert spark.read.parquet(
        output.versions("pending_urls").current()[-1]
    ).collect() == [("a", False)]
    assert jobs.pending_urls(output).collect() == [("b",)]
    assert list(Path(out_dir, "checkpoint", "state").rglob("*.changelog"))


def test_announcement_facts(spark, interrupted, deliver, dirty_dir, out_dir):
    deliver(["place_names"], range(3))
    documents = list(read_documents(dirty_dir))
    facts_df = interrupted(jobs.stream_announcement_facts, "announcement_files")
    assert_matches_records(
        facts_df, {doc["file_path"]: doc for doc in documents}.values()
    )
    quarantined_ids = {
        row.doc_id
        for row in read_output_table(spark, out_dir, "quarantined_files").collect()
    }
    assert quarantined_ids == {
        doc["doc_id"] for doc in documents if doc["status"] != "ok"
    }


def test_listing_details(spark, deliver, dirty_dir, data_dir, out_dir):
    for parts in ([0], [1, 2]):
        deliver(["listing_pages", "detail_pages"], parts)
        pairs_df = jobs.stream_listing_details(
            spark, data_dir, out_dir, files_per_batch=1
        )
    assert_matches_sql(pairs_df, dirty_dir, jobs_sql.LISTING_DETAIL_PAIRS)


@pytest.mark.parametrize("log", ["events", "pairs"])
def test_listing_details_resume_after_mid_batch_failure(
    spark, deliver, dirty_dir, data_dir, out_dir, monkeypatch, log
):
    original_record = BatchLog.record

    def record_and_fail(batch_log, batch_id, rows):
        result = original_record(batch_log, batch_id, rows)
        if batch_id == 1 and batch_log.versions.path.endswith(log):
            raise RuntimeError("stopped by the test")
        return result

    deliver(["listing_pages", "detail_pages"], range(3))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(BatchLog, "record", record_and_fail)
        jobs.stream_listing_details(spark, data_dir, out_dir, files_per_batch=2)
    assert_matches_sql(
        jobs.stream_listing_details(spark, data_dir, out_dir),
        dirty_dir,
        jobs_sql.LISTING_DETAIL_PAIRS,
    )


def test_joins_details_fetched_within_one_hour_after_listing_despite_late_arrival(
    spark, data_dir, out_dir
):
    listed_at = datetime(2017, 1, 1, 12, 30)
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    body = json.dumps({"data": {"data": [{"goodsNo": "7"}]}})
    write_table(
        data_dir,
        "listing_pages",
        [(1, 1, "s", "A", 1, "list", listed_at, 200, body)],
        part=0,
    )

    def ingest_and_get_fetch_ids(part, *fetches):
        rows = [
            (i, "s/bid/detail?goodsNo=7", listed_at + delay, status, None)
            for i, delay, status in fetches
        ]
        write_table(data_dir, "detail_pages", rows, part)
        return (
            jobs.stream_listing_details(spark, data_dir, out_dir)
            .select("fetch_id")
            .collect()
        )

    unmatched_fetches = [
        (1, -microsecond, 200),
        (2, hour + microsecond, 200),
        (3, microsecond, 404),
        (4, 9000 * hour, 200),
    ]
    assert ingest_and_get_fetch_ids(0, *unmatched_fetches) == [(None,)]
    assert_same_rows(
        ingest_and_get_fetch_ids(1, (5, 0 * microsecond, 200), (6, hour, 200)),
        [(5,), (6,)],
    )
