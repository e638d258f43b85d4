"""Test PDF extraction using synthetic JSON lists of text fragments as mock PDFs. Some are intentionally malformed."""

import json
import sys
from datetime import datetime

import pytest

from lendscope.operators.announcements import decode_pdfs
from lendscope.plans import announcements
from tests.brute_force.announcements import read_documents
from tests.helpers import (
    assert_matches_records,
    assert_same_rows,
    list_csv_files,
    read_output_table,
    read_table_rows,
    write_table,
)


def make_text_fragment(x, y, text, page=1):
    return page, x, y, 10 * len(text), 10, text


@pytest.fixture
def convert(spark, tmp_path):
    def extract_text(files, **options):
        for name, content in files.items():
            (tmp_path / name).write_bytes(
                content if isinstance(content, bytes) else json.dumps(content).encode()
            )
        rows = announcements.announcement_pdf_text(
            spark, str(tmp_path), decoder=json.loads, **options
        ).collect()
        return {
            row.path.rpartition("/")[2]: (row.status, row.n_pages, row.text)
            for row in rows
        }

    return extract_text


def test_extracts_text_in_reading_order_regardless_of_draw_order(convert):
    fragments = [
        make_text_fragment(50, 700, "next page", page=2),
        make_text_fragment(50, 600, "last (but) one"),
        make_text_fragment(50, 588, "last"),
    ]
    fragments += [
        make_text_fragment(200, 701, "🌱"),
        make_text_fragment(50, 686, "50"),
        make_text_fragment(70, 686, "元"),
        make_text_fragment(60, 700, "财"),
        make_text_fragment(50, 700, "理"),
    ]
    assert convert({"a.pdf": fragments}) == {
        "a.pdf": ("ok", 2, "理财 🌱\n50元\n\nlast (but) one\nlast\n\nnext page")
    }


def test_multi_column_layout_is_read_column_by_column(convert):
    two_column_page = [
        make_text_fragment(x, 712 - 12 * line, f"{side}{line}")
        for line in (1, 2)
        for side, x in (("L", 50), ("R", 300))
    ]
    signature_page = [
        make_text_fragment(50, 700, "text"),
        make_text_fragment(300, 688, "name"),
        make_text_fragment(50, 676, "note"),
    ]
    expected = {
        "a.pdf": ("ok", 1, "L1\nL2\n\nR1\nR2"),
        "b.pdf": ("ok", 1, "text\nname\nnote"),
    }
    assert convert({"a.pdf": two_column_page, "b.pdf": signature_page}) == expected


def test_decode_releases_fragments_from_previous_files(spark):
    def decoder(data):
        return [
            make_text_fragment(50, 700, str(sys.getallocatedblocks())),
            *(make_text_fragment(50, y, "line", page=2) for y in range(200)),
        ]

    files_df = spark.createDataFrame(
        [(i, b"") for i in range(300)], "doc_id long, content binary"
    ).coalesce(1)
    allocated_blocks = [
        int(row.text)
        for row in sorted(
            decode_pdfs(files_df, ["doc_id"], decoder, pages=[1]).collect()
        )
    ]
    assert (
        len(allocated_blocks) == 300
        and max(allocated_blocks[1:]) - allocated_blocks[1] < 20_000
    )


def test_page_selection_applies_to_fragments_and_plain_text(convert):
    files = {
        "a.pdf": [make_text_fragment(50, 700, f"page {n}", n) for n in (1, 2, 3)],
        "b.pdf": "page 1\fpage 2\fpage 3\f",
    }
    assert convert(files, pages=(3, 1, 9)) == dict.fromkeys(
        files, ("ok", 2, "page 1\n\npage 3")
    )


def test_unreadable_and_partially_decoded_files_are_retained_with_error_status(convert):
    files = {
        "unmapped.PDF": [make_text_fragment(50, 700, "a good start (cid:99)")],
        "cut.pdf": json.dumps([make_text_fragment(50, 700, "two words")] * 2).encode()[
            :-9
        ],
        "misshapen.pdf": [make_text_fragment(50, 700, "two words"), ["page", 1]],
        "scan.pdf": [],
        "empty.pdf": b"",
        "notes.txt": b"not a PDF",
    }
    unreadable = dict.fromkeys(
        ["cut.pdf", "misshapen.pdf", "scan.pdf", "empty.pdf"], ("NR", 0, None)
    )
    assert convert(files) == {
        "unmapped.PDF": ("NC", 1, "a good start (cid:99)"),
        **unreadable,
    }


def test_files_are_decoded_once_and_extraction_jobs_reuse_stored_text(
    spark, sample_dir, data_dir, out_dir
):
    files = [
        row
        for row in read_table_rows(sample_dir, "announcement_files")
        if b"(cid:" not in (row["content"] or b"")
    ]
    files.append(
        {
            "doc_id": -1,
            "file_path": "p",
            "fetched_at": datetime(2017, 1, 1),
            "content": b"(cid:1)",
        }
    )
    write_table(data_dir, "announcement_files", files)
    write_table(data_dir, "place_names", read_table_rows(sample_dir, "place_names"))
    expected = list(read_documents(data_dir))
    decoder_calls = spark.sparkContext.accumulator(0)

    def decoder(content):
        decoder_calls.add(1)
        return content.decode()

    for available_files in (files[:50], files):
        write_table(data_dir, "announcement_pdfs", available_files)
        facts_df = announcements.pdfs_to_announcement_facts(
            spark, data_dir, out_dir, decoder=decoder
        )
    assert_matches_records(facts_df, expected)
    assert_matches_records(
        read_output_table(spark, out_dir, "quarantined_files"),
        [doc for doc in expected if doc["status"] != "ok"],
    )

    for name, job in [
        ("cities_csv", announcements.announcement_cities),
        ("amounts_csv", announcements.announcement_purchase_amounts),
        ("returns_csv", announcements.announcement_expected_returns),
        ("categories_csv", announcements.announcement_categories),
    ]:
        assert list_csv_files(spark, out_dir, name)
        assert_same_rows(
            job(spark, sample_dir, texts_dir=out_dir).collect(),
            job(spark, data_dir).collect(),
        )
    assert decoder_calls.value == sum(file["content"] is not None for file in files)
