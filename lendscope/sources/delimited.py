"""Read and write spreadsheet-compatible CSV and TSV files that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    repeat,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lendscope.sources.folders import SUCCESS_MARKER_OPTIONS, copy_file, list_names

BYTE_ORDER_MARK = "\ufeff"

# Quotes are escaped by doubling (RFC 4180); there is no other escape character. An explicit line
# separator preserves carriage returns inside values.
_CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_VERBATIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

# Multiline CSV is not splittable (one task reads each file), so files are kept small. This value
# is also just under the spreadsheet row limit.
ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    bom: bool = True,
    mode: str = "errorifexists",
) -> None:
    """Write quoted UTF-8 CSV. Each file with a header starts with a byte-order mark unless `bom` is False."""
    if header and bom:
        df = df.toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
    options = {
        "header": header,
        "maxRecordsPerFile": ROWS_PER_FILE,
        **_CSV_DIALECT,
        **_VERBATIM_OPTIONS,
        **SUCCESS_MARKER_OPTIONS,
    }
    df.write.options(**options).csv(path, mode=mode)


def write_ragged_csv(df: DataFrame, path: str) -> None:
    """Write headerless CSV, expanding the last column (a string array) into fields padded to the longest array.

    Each line is built by a single expression, so the query plan does not grow with the widest row. The lines
    are written with Spark's text writer, so the files have a `.txt` extension.
    """

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",\r\n]'), quoted).otherwise(field)

    *fixed_columns, array_column = df.columns
    num_fields = len(fixed_columns) + (
        df.agg(F.max(array_size(array_column))).first()[0] or 0
    )
    fields = concat(
        array(*(col(name).cast("string") for name in fixed_columns)),
        coalesce(array_column, array()),
    )
    padding = repeat(lit(","), num_fields - greatest(size(fields), lit(1)))
    lines = df.select(
        concat(array_join(transform(fields, quote_if_needed), ",", ""), padding)
    )
    lines.write.options(maxRecordsPerFile=ROWS_PER_FILE, **SUCCESS_MARKER_OPTIONS).text(
        path
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a headerless CSV directory."""
    write_csv(df, path, header=False, mode="append")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType,
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read CSV written by `write_csv`. Columns are matched by position, and empty fields are read as null."""
    return (
        spark.read.schema(schema)
        .options(header=header, sep=sep, multiLine=True, **_CSV_DIALECT)
        .csv(path)
    )


def write_index_tsv(
    index: DataFrame, out_dir: str, buckets: Sequence[str], staging_dir: str
) -> None:
    """Write one date-sorted `<bucket>.tsv` per bucket, with an unnamed row number column, Date and Rate.

    Files are written to `staging_dir`, which must not exist yet, and then copied over any previous output.
    Each file has at most one row per calendar day; a bucket with no loans gets a header-only file.
    """
    spark = index.sparkSession
    options = {"header": True, "sep": "\t", **_CSV_DIALECT, **_VERBATIM_OPTIONS}
    rows = index.select(
        "bucket",
        col("row_no").alias(""),
        col("loan_date").alias("Date"),
        col("rate").alias("Rate"),
    )
    sorted_rows = rows.repartition("bucket").sortWithinPartitions("bucket", "Date")
    sorted_rows.write.partitionBy("bucket").options(maxRecordsPerFile=0, **options).csv(
        staging_dir
    )
    staged_names = list_names(spark, staging_dir)
    for bucket in buckets:
        partition_dir = f"{staging_dir}/bucket={bucket}"
        if f"bucket={bucket}" not in staged_names:
            rows.drop("bucket").limit(0).write.options(**options).csv(partition_dir)
        (part_file,) = (
            name
            for name in list_names(spark, partition_dir)
            if name.startswith("part-")
        )
        copy_file(spark, f"{partition_dir}/{part_file}", f"{out_dir}/{bucket}.tsv")
