"""Test Python worker memory usage in jobs that accept a decoder. All input files are synthetic."""

import gc
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from lendscope.plans import announcements, exports
from lendscope.session import configured
from tests.helpers import write_table

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
FETCHED_AT = datetime(2017, 1, 1)


@pytest.mark.parametrize(
    ("job", "decoded"),
    [
        (announcements.pdfs_to_announcement_facts, "two words"),
        (announcements.announcement_pdf_text, "two words"),
        (announcements.announcement_decode, "two words"),
        (announcements.announcement_facts, "two words"),
        (exports.loan_workbook_ingest, [["Id"], [1]]),
    ],
)
def test_worker_memory_is_bounded_regardless_of_files_per_task(
    spark, data_dir, out_dir, job, decoded
):
    content = b"made up " * 50_000
    n_files = 8 * spark.sparkContext.defaultParallelism
    for table in ("announcement_pdfs", "announcement_files"):
        write_table(
            data_dir, table, [(i, f"/{i}", FETCHED_AT, content) for i in range(n_files)]
        )
    for table in ("announcement_pages", "place_names"):
        write_table(data_dir, table, [])
    for name in (
        f"{i}.{extension}" for i in range(n_files) for extension in ("pdf", "xlsx")
    ):
        Path(data_dir, name).write_bytes(content)
    calls_within_limit = spark.sparkContext.accumulator(0)

    def decoder(data):
        batches = (
            obj
            for obj in gc.get_objects()
            if type(obj) is pa.BinaryArray and data in obj.to_pylist()
        )
        calls_within_limit.add(0 < sum(batch.nbytes for batch in batches) < 2 << 20)
        return decoded

    job(spark, data_dir, out_dir, decoder=decoder)
    assert calls_within_limit.value == n_files


def test_decode_handles_files_over_batch_limit_and_preserves_session_config(
    spark, data_dir, out_dir
):
    sizes = [1, 5 << 20, 0, 3 << 20, 2]
    write_table(
        data_dir,
        "announcement_files",
        [(size, "/a", FETCHED_AT, b"x" * size) for size in sizes],
    )
    with configured(spark, {MAX_BATCH_BYTES_KEY: "32m"}):
        texts_df = announcements.announcement_decode(
            spark, data_dir, out_dir, decoder=lambda data: f"{len(data)} bytes"
        )
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "32m"
    assert {row.doc_id: row.text for row in texts_df.collect()} == {
        size: f"{size} bytes" for size in sizes
    }
