"""Helpers for building test tables and comparing results."""

import csv
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendscope.sources.outputs import JobOutput
from lendscope.sources.tables import SCHEMAS, table_path


def write_table(data_dir, table_name, rows, part=None):
    """Write an input table from tuples or dicts. If `part` is set, write a part file in the table's directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path = Path(table_path(data_dir, table_name))
    if part is not None:
        path.mkdir(exist_ok=True)
        path /= f"part-{part}.parquet"
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        cursor = conn.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(df, data_dir, sql, **tolerance):
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert_same_rows(df.collect(), expected_rows, **tolerance)


def assert_matches_records(df, records, **tolerance):
    """Assert that the DataFrame matches the given dicts, treating missing keys as null and ignoring extra keys."""
    assert_same_rows(
        df.collect(),
        [[record.get(column) for column in df.columns] for record in records],
        **tolerance,
    )


def assert_same_rows(actual, expected, rel_tol=1e-9, abs_tol=1e-12):
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, rel_tol, abs_tol
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def read_output_table(spark, out_dir, table_name):
    """Read the current version of a job's output table."""
    return JobOutput(spark, "test", out_dir).table(table_name).read()


def list_csv_files(spark, out_dir, output_name):
    version_dirs = JobOutput(spark, "test", out_dir).versions(output_name).current()
    return [
        path
        for version_dir in version_dirs
        for path in sorted(Path(version_dir).glob("part-*"))
    ]


def read_csv_output(spark, out_dir, output_name, header=None):
    """Read the current rows of a CSV output. If `header` is set, each file must start with a BOM and that header."""
    rows = []
    for path in list_csv_files(spark, out_dir, output_name):
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            records = list(csv.reader(csv_file))
        assert path.read_bytes().startswith(b"\xef\xbb\xbf") == (header is not None)
        if header is not None:
            assert records.pop(0) == list(header)
        rows += records
    return rows


def evaluate_expression(spark, expression, values, dtype="string"):
    """Evaluate an expression over column `x` for each input value."""
    df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_shuffle_bytes(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)


def _is_close(a, b, rel_tol, abs_tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, rel_tol, abs_tol) for x, y in zip(a, b, strict=True)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
    return a == b
