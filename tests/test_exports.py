import math
import pickle
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from lendscope.plans import exports, rate_index
from tests.brute_force import values
from tests.helpers import (
    assert_same_rows,
    list_csv_files,
    read_csv_output,
    read_output_table,
    read_table_rows,
    write_table,
)

MISSING_VALUE_MARKERS = {
    "null",
    "NA",
    "NC",
    "NR",
    "check later",
    "check then",
    "Check by url",
    "Check by url later",
}
MISSING_VALUE_MARKERS |= {"python not readable"}
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Synthetic exports covering each type of malformed input.
EDGE_CASE_EXPORTS = [
    f"{BOM}RATE, Due Date, Value(万元), Maturity(day)\r\n8.00005, 2017-03-01, 1.0000005, 31\r\n\r\n, 2017-02-30, NA, 1.0",
    'Date, Title, Use\n2017-01-01, "a, b", c\n2017-01-01, \N{IDEOGRAPHIC SPACE}x , check later\n \n',
    "Value(万元), Value(Yuan) per head\n9999999999999, 1\n1, 1e3",
    "<html>\nnot found",
    "Date",
    "",
    None,
]


@pytest.fixture(scope="module")
def exports_dir(dirty_dir, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("exports"))
    edge_case_rows = [
        (i, "odd", "odd.csv", datetime(2018, 1, 1), content)
        for i, content in enumerate(EDGE_CASE_EXPORTS)
    ]
    write_table(
        input_dir,
        "loan_exports",
        read_table_rows(dirty_dir, "loan_exports") + edge_case_rows,
    )
    return input_dir


def read_export_lines(input_dir):
    """Yield (file, line number, fields by header name) per non-empty line; fields is None on a column count mismatch."""
    for file in read_table_rows(input_dir, "loan_exports"):
        header, *lines = re.split("\r?\n", (file["content"] or "").removeprefix(BOM))
        columns = header.lower().split(", ")
        for line_no, line in enumerate(lines, 1):
            fields = [field.strip(values.SPACE) for field in line.split(", ")]
            if line:
                yield file, line_no, (
                    dict(zip(columns, fields, strict=True))
                    if len(fields) == len(columns)
                    else None
                )


def parse_fields(fields):
    loan_date = values.day(fields.get("date"))
    months = values.whole(fields.get("maturity(month)"))
    due_date = values.day(fields.get("due date"))
    days = values.whole(fields.get("maturity(day)"))
    if days is not None:
        loan_date = due_date and due_date - timedelta(days)
        months = math.ceil(days / 30)
    amount = values.money(
        *(
            (fields["value(万元)"], 10_000)
            if "value(万元)" in fields
            else [fields.get("value(yuan)")]
        )
    )
    texts = [
        None if fields.get(name) in MISSING_VALUE_MARKERS else fields.get(name) or None
        for name in ("title", "use")
    ]
    return (
        loan_date,
        amount,
        values.rate(fields.get("rate", fields.get("rate(%)"))),
        months,
        values.bucket(months),
        *texts,
    )


def get_parse_status(fields):
    if fields is None:
        return "misshapen"
    parsers = {
        "date": values.day,
        "due date": values.day,
        "value": values.money,
        "rate": values.rate,
    }
    parsers |= {
        "maturity": values.whole,
        "value(万元)": lambda text: values.money(text, 10_000),
    }
    checks = [
        (parsers[prefix], text)
        for name, text in fields.items()
        for prefix in parsers
        if name.startswith(prefix)
    ]
    if any(text in MISSING_VALUE_MARKERS for _, text in checks):
        return "marker"
    return "unreadable" if any(parse(text) is None for parse, text in checks) else "ok"


def test_combined_table_matches_brute_force_after_rerun(spark, exports_dir, out_dir):
    lines = list(read_export_lines(exports_dir))
    exports.combine_site_exports(spark, exports_dir, out_dir)
    assert_same_rows(
        exports.combine_site_exports(spark, exports_dir, out_dir).collect(),
        [
            (file["file_id"], line_no, file["platform"], *parse_fields(fields))
            for file, line_no, fields in lines
            if fields
        ],
    )
    assert list(Path(out_dir, "all_loans").glob("*/bucket=over_12m"))
    quarantine = {
        row[:2]: row.problem
        for row in read_output_table(spark, out_dir, "quarantined_lines").collect()
    }
    malformed_keys = {
        (file["file_id"], line_no) for file, line_no, fields in lines if not fields
    }
    assert {
        key for key, reason in quarantine.items() if reason == "misshapen"
    } == malformed_keys
    assert [
        i
        for i in range(len(EDGE_CASE_EXPORTS))
        if quarantine.get((i, 0)) == "unreadable file"
    ] == [3, 5, 6]


def test_validation_report_matches_brute_force(spark, exports_dir, out_dir):
    line_statuses = [
        (file, line_no, get_parse_status(fields))
        for file, line_no, fields in read_export_lines(exports_dir)
    ]
    groups = defaultdict(list)
    for file, _, status in line_statuses:
        groups[file["platform"], status].append(file["file_id"])
    report_df = exports.export_validation_report(spark, exports_dir, out_dir)
    assert_same_rows(
        report_df.collect(),
        [(*key, len(file_ids), len(set(file_ids))) for key, file_ids in groups.items()],
    )
    rejected = [
        (file["file_id"], line_no, status)
        for file, line_no, status in line_statuses
        if status != "ok"
    ]
    assert_same_rows(
        read_output_table(spark, out_dir, "rejected_lines").drop("line").collect(),
        rejected,
    )


def test_csv_export_round_trips_special_characters(spark, dirty_dir, data_dir, out_dir):
    special_strings = [
        "",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "null",
        "款",
        BOM,
    ]
    loans = read_table_rows(dirty_dir, "loans")
    loans += [
        {**loans[0], "title": text, "purpose": text[::-1]}
        for text in map("".join, product(special_strings, repeat=3))
    ]
    for part in range(2):
        write_table(data_dir, "loans", loans[part::2], part)
    result_df = exports.loan_csv_export(spark, data_dir, out_dir)
    expected = [
        [None if loan[name] == "" else loan[name] for name in result_df.columns]
        for loan in loans
    ]
    assert_same_rows(result_df.collect(), expected)
    assert len(list_csv_files(spark, out_dir, "loans_csv")) == 2
    assert len(read_csv_output(spark, out_dir, "loans_csv", result_df.columns)) == len(
        loans
    )


def test_workbooks_conform_to_common_schema_and_feed_rate_index(
    spark, data_dir, out_dir
):
    # Mock workbooks with pickled rows; some files are intentionally invalid.
    sheets = {
        "a/1.xlsx": [
            ["Id", "Date", "Value(Yuan)", "Rate", "Maturity(month)"],
            [str(2**63 - 1), datetime(2017, 1, 2), 1e3, 8.1, 12.0],
            ["2", None, "n/a", Decimal("7.25")],
        ],
        "platform=b%2Fc+/2.XLSX": [
            [" RATE ", "Note", "Date", "value(yuan)"],
            [6, "x", "2017-01-02", "2,000"],
            [],
        ],
        "a/only header.xlsx": [["Id"]],
        "a/other.xlsx": [["Name"], ["x"]],
    }
    files = {name: pickle.dumps(rows) for name, rows in sheets.items()} | {
        "a/cut.xlsx": b"PK",
        "a/empty.xlsx": b"",
    }
    for name, content in files.items():
        Path(data_dir, name).parent.mkdir(exist_ok=True)
        Path(data_dir, name).write_bytes(content)
    loan_date = date(2017, 1, 2)
    assert_same_rows(
        exports.loan_workbook_ingest(
            spark, data_dir, out_dir, decoder=pickle.loads
        ).collect(),
        [
            (2**63 - 1, "a", loan_date, 1000, Decimal("8.1"), 12),
            (2, "a", None, None, Decimal("7.25"), None),
            (None, "b/c+", loan_date, 2000, 6, None),
            (None, "b/c+", None, None, None, None),
        ],
    )
    quarantine = {
        Path(row.path).stem: row.problem
        for row in read_output_table(spark, out_dir, "quarantined_workbooks").collect()
    }
    assert quarantine == {
        "cut": "unreadable workbook",
        "empty": "unreadable workbook",
        "other": "no known column",
    }
    report_df = rate_index.rate_index_report(
        spark, data_dir, loans_dir=out_dir, sizes=()
    )
    assert_same_rows(
        report_df.collect(), [("12m", loan_date, 8.1), ("all", loan_date, 6.7)]
    )
