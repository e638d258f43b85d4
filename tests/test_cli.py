import inspect
from decimal import Decimal

import pytest

from lendscope import cli
from lendscope.sources.tables import SCHEMAS
from tests.helpers import read_output_table, write_table

FOLDER_JOBS = ("page_folder_ingest", "announcement_pdf_text", "loan_workbook_ingest")
DECODER_JOBS = (
    "announcement_pdf_text",
    "pdfs_to_announcement_facts",
    "loan_workbook_ingest",
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("empty"))
    for table_name in SCHEMAS:
        write_table(input_dir, table_name, [], part=0)
    return input_dir


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_handles_empty_input(spark, empty_dir, data_dir, name):
    options = {"decoder": bytes.decode} if name in DECODER_JOBS else {}
    assert (
        cli.discover_jobs()[name](
            spark, data_dir if name in FOLDER_JOBS else empty_dir, **options
        ).collect()
        == []
    )


def test_all_job_parameters_are_exposed_as_cli_arguments():
    parser = cli.build_parser()
    for name, job in cli.discover_jobs().items():
        args = parser.parse_args(
            [
                name,
                "data",
                *(["--decoder", "builtins:repr"] if name in DECODER_JOBS else []),
            ]
        )
        assert set(inspect.signature(job).parameters) - {"spark"} <= vars(args).keys()
    assert parser.parse_args(
        ["tender_amount_positions", "data", "--probes", "1.10"]
    ).probes == [Decimal("1.10")]
    assert (
        parser.parse_args(
            ["announcement_decode", "data", "--decoder", "builtins:repr"]
        ).decoder
        is repr
    )
    assert "rate_index_report" in parser.format_help()


def test_cli_writes_result_of_job_that_only_returns_a_dataframe(
    spark, sample_dir, out_dir
):
    fields = '{"first_link": {"selector": "nav a", "attr": "href", "index": 0}}'
    cli.main(["page_fields", sample_dir, "--out-dir", out_dir, "--fields", fields])
    assert (
        read_output_table(spark, out_dir, "result").first().first_link.startswith("/")
    )


def test_job_writes_to_specified_output_directory(spark, sample_dir, out_dir, capsys):
    cli.main(
        [
            "rate_index_report",
            sample_dir,
            "--out-dir",
            out_dir,
            "--sizes",
            "5",
            "--show",
            "1",
        ]
    )
    assert read_output_table(spark, out_dir, "report").columns == [
        "bucket",
        "loan_date",
        "rate",
        "ma_5",
    ]
    assert "ma_5" in capsys.readouterr().out
