"""Parse loan workbooks into typed rows. A caller-supplied decoder reads cells; Spark maps and casts the columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    explode_outer,
    get,
    lit,
    lower,
    replace,
    size,
    split,
    substr,
    transform,
    try_url_decode,
    when,
)

from lendscope.functions.text import trim_whitespace
from lendscope.functions.values import (
    RATE_TYPE,
    parse_date,
    parse_money,
    parse_number,
    parse_integer,
)
from lendscope.session import register_pickle_by_value
from lendscope.sources.files import decode_with

register_pickle_by_value(__name__)

# Decodes workbook bytes into the rows of the first sheet. Each cell is a string, number, date or None.
SheetDecoder = Callable[[bytes], Iterable[Sequence[Any]]]

# Expected column headers, lowercased.
HEADER_NAMES = ("id", "date", "value(yuan)", "rate", "maturity(month)")


def parse_workbook_loans(files_df: DataFrame, decoder: SheetDecoder) -> DataFrame:
    """Parse each row below the header into a loan with its source `path`. Empty or unparseable cells become null.

    The platform is the parent directory name; `platform=<name>` directories may use Spark's partition path escaping.
    A workbook that cannot be decoded or has no recognized columns yields a single row with the reason in `problem`.
    """

    def decode_sheet(content: bytes) -> list[list[str | None]]:
        return [[_cell_text(cell) for cell in row] for row in decoder(content)]

    sheets_df = files_df.select(
        "path",
        decode_with("content", decode_sheet, pa.list_(pa.list_(pa.string()))).alias(
            "rows"
        ),
    )
    header = transform(get("rows", 0), lambda name: lower(trim_whitespace(name)))
    column_indices = array(
        *(array_position(header, name).cast("int") - 1 for name in HEADER_NAMES)
    )
    error = when(col("rows").isNull(), "unreadable workbook").when(
        array_max("places") >= 0, None
    )
    validated_df = sheets_df.withColumn("places", column_indices).withColumn(
        "problem", error.otherwise("no known column")
    )
    data_rows = when(col("problem").isNull(), F.slice("rows", 2, size("rows")))
    rows_df = validated_df.select(
        "path",
        _platform_from_path("path"),
        "places",
        "problem",
        explode_outer(data_rows).alias("cells"),
    )

    loan_id, loan_date, amount, rate, months = (
        get("cells", col("places")[i]) for i in range(len(HEADER_NAMES))
    )
    return rows_df.dropna(how="all", subset=["problem", "cells"]).select(
        trim_whitespace(loan_id).try_cast("bigint").alias("loan_id"),
        "platform",
        parse_date(loan_date).alias("loan_date"),
        parse_money(amount).alias("amount"),
        parse_number(rate, RATE_TYPE).alias("rate"),
        parse_integer(months).alias("months"),
        "path",
        "problem",
    )


def _platform_from_path(path: str) -> Column:
    parent_dir = element_at(split(path, "/"), -2)
    unescaped = try_url_decode(
        replace(substr(parent_dir, lit(len("platform=") + 1)), lit("+"), lit("%2B"))
    )
    return coalesce(
        when(parent_dir.startswith("platform="), unescaped), parent_dir
    ).alias("platform")


def _cell_text(cell: Any) -> str | None:
    if isinstance(cell, date):
        return cell.isoformat()[:10]
    if isinstance(cell, float | Decimal):
        return f"{Decimal(str(cell)).normalize():f}"
    return None if cell is None else str(cell)
