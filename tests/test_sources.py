import csv
import json
import os
import sys
import zlib
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode_outer, raise_error

from lendscope.sources import outputs
from lendscope.sources.delimited import append_rows, read_csv, write_ragged_csv
from lendscope.sources.files import decode_with, read_files
from lendscope.sources.folders import shared_folder
from lendscope.sources.outputs import JobOutput
from lendscope.sources.tables import read_table
from tests.helpers import assert_same_rows

SCHEMA = "key int, value string"


def test_failed_write_leaves_previous_version_readable(spark, out_dir):
    table = JobOutput(spark, "test", out_dir).keyed_table("t", ["key"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("value").cast("string"))
        )
    # Simulate a killed job, which leaves part files without a success marker.
    uncommitted_dir = Path(table.versions.next(outputs.FULL))
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    assert_same_rows(table.read().collect(), [(1, "a"), (2, "b")])
    table.upsert(spark.createDataFrame([(2, None), (3, "c")], SCHEMA))
    assert_same_rows(table.read().collect(), [(1, "a"), (2, None), (3, "c")])


def test_repeated_upserts_are_compacted(spark, out_dir, monkeypatch):
    monkeypatch.setattr(outputs, "CHANGES_PER_COMPACTION", 2)
    table = JobOutput(spark, "test", out_dir).keyed_table("t", ["key"])
    for batch in range(4):
        table.upsert(spark.createDataFrame([(-1, str(batch)), (batch, "once")], SCHEMA))
        assert len(table.versions.current()) <= 2
    assert_same_rows(
        table.read().collect(), [(-1, "3"), *((batch, "once") for batch in range(4))]
    )


def test_output_path_supports_special_characters(spark, tmp_path):
    output = JobOutput(spark, "test", str(tmp_path / "结果 2-b"))
    for value in "ab":
        output.keyed_table("t", ["key"]).upsert(
            spark.createDataFrame([(1, value)], SCHEMA)
        )
    assert output.keyed_table("t", ["key"]).read().collect() == [(1, "b")]


def test_job_output_defaults_to_unique_path_under_shared_folder(spark):
    first_dir, second_dir = (JobOutput(spark, "test").folder for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(shared_folder(spark))


def test_local_session_gets_stable_shared_folder_without_modifying_conf():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert shared_folder(session) == shared_folder(session) and session.conf == {}


def test_read_files_includes_empty_files_regardless_of_name(spark, tmp_path):
    files = {
        f"{name}{size}": b"x" * size
        for name in ("plain", "a b+c%20", "借款#?")
        for size in (0, 1)
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [(f"file:{tmp_path}/{name}", content) for name, content in files.items()]
    assert_same_rows(read_files(spark, str(tmp_path)).collect(), expected)


def test_known_files_are_not_opened(spark, tmp_path):
    for age, name in enumerate(["new", "known"]):
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (0, 1000 - age))
    # A mismatched checksum file makes every read of the known file fail.
    (tmp_path / ".known.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")
    with pytest.raises(Exception, match="Checksum"):
        read_files(spark, str(tmp_path)).collect()
    paths_df = read_files(spark, str(tmp_path)).select("path")
    known_df = paths_df.filter(col("path").endswith("known"))
    assert [
        row.content
        for row in read_files(spark, str(tmp_path), known=known_df).collect()
    ] == [b"new"]
    assert read_files(spark, str(tmp_path), known=paths_df).collect() == []


def test_ragged_rows_are_padded_to_widest_row(spark, out_dir):
    rows = [
        (1, None),
        (None, []),
        (3, ['a,"b"', None, "", "款\r\n"]),
        (4, [str(n) for n in range(10_000)]),
    ]
    write_ragged_csv(
        spark.createDataFrame(rows, "key int, values array<string>").coalesce(1),
        out_dir,
    )
    with next(Path(out_dir).glob("part-*")).open(
        encoding="utf-8", newline=""
    ) as csv_file:
        unpadded_rows = [
            [str(key or ""), *(value or "" for value in values or [])]
            for key, values in rows
        ]
        assert list(csv.reader(csv_file)) == [
            row + [""] * (10_001 - len(row)) for row in unpadded_rows
        ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_decoder_returns_rows_for_valid_file_and_null_for_corrupt_file(spark, tmp_path):
    (tmp_path / "good.book").write_bytes(zlib.compress(b"[[1, 7.5], [2, 8.0]]"))
    (tmp_path / "bad.book").write_bytes(b"corrupted on purpose")
    return_type = pa.list_(pa.list_(pa.float64()))
    decoded_col = decode_with(
        "content", lambda data: json.loads(zlib.decompress(data)), return_type
    )
    decoded_df = read_files(spark, str(tmp_path), "*.book").select(
        explode_outer(decoded_col)
    )
    assert_same_rows(decoded_df.collect(), [([1, 7.5],), ([2, 8],), (None,)])


def test_decoding_keeps_worker_memory_bounded(spark):
    def decode_with_memory_stats(data):
        return [
            [sys.getallocatedblocks(), pa.total_allocated_bytes()],
            *([row] * 8 for row in range(2000)),
        ]

    files_df = spark.range(300, numPartitions=1).select(
        col("id").cast("string").cast("binary").alias("content")
    )
    memory_stats = decode_with(
        "content", decode_with_memory_stats, pa.list_(pa.list_(pa.int64()))
    )[0]
    rows = files_df.select(
        decode_with("content", int, pa.int64()), memory_stats[0], memory_stats[1]
    ).collect()
    file_ids, python_blocks, arrow_bytes = zip(*rows, strict=True)
    assert file_ids == tuple(range(300))
    assert (
        max(python_blocks[1:]) - python_blocks[1] < 20_000
        and max(arrow_bytes) - arrow_bytes[0] < 8 << 20
    )


def test_append_preserves_existing_rows(spark, out_dir):
    rows = [(1, "a,\n"), (2, "款")]
    for row in rows:
        append_rows(spark.createDataFrame([row], SCHEMA), out_dir)
    assert_same_rows(read_csv(spark, out_dir, SCHEMA, header=False).collect(), rows)


@pytest.mark.parametrize(
    ("fmt", "content"),
    [("spaced_csv", "Key, Value\n1, a,b\n"), ("tsv", "\tValue\n1\ta,b\n")],
)
def test_reads_delimited_files_with_byte_order_mark(spark, tmp_path, fmt, content):
    (tmp_path / "table.txt").write_text(content, encoding="utf-8-sig")
    assert read_table(spark, str(tmp_path), SCHEMA, fmt).collect() == [(1, "a,b")]
