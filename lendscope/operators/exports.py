"""The CSV files of earlier scrapes, held one file per row.

Their fields are joined by comma and space without any quoting, and their headers differ in choice,
order, case and units. Each file's header is therefore resolved on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from lendscope.functions.terms import DAYS_PER_MONTH, days_to_months, start_date
from lendscope.functions.text import trim_whitespace
from lendscope.functions.values import (
    RATE_TYPE,
    is_failure_marker,
    parse_date,
    parse_money,
    parse_number,
    parse_integer,
    sentinel_to_null,
)

SEPARATOR = ", "

# The header names, in lower case, under which each value has been exported.
HEADER_NAMES = {
    "date": ("date",),
    "due_date": ("due date",),
    "yuan": ("value(yuan)",),
    "ten_thousands": ("value(万元)",),
    "rate": ("rate", "rate(%)"),
    "title": ("title",),
    "purpose": ("use",),
    "months": ("maturity(month)",),
    "days": ("maturity(day)",),
}


def parse_export_lines(files: DataFrame) -> DataFrame:
    """One row per non-empty line after the header, with its `fields` and a `problem` if their count is wrong.

    A file without content, or without any known column, also gets a row for line 0 with that problem.
    """
    first_line = regexp_extract("content", r"\A\x{FEFF}?([^\n]*)", 1)
    header = transform(
        split(first_line, SEPARATOR), lambda name: lower(trim_whitespace(name))
    )
    places = {
        value: coalesce(
            *(nullif(array_position("header", name), lit(0)) for name in names)
        ).cast("int")
        for value, names in HEADER_NAMES.items()
    }
    resolved = files.withColumn("header", header).withColumns(
        {
            "places": struct(*(place.alias(value) for value, place in places.items())),
            "is_known": coalesce(*places.values()).isNotNull(),
        }
    )
    numbered = posexplode(split(coalesce("content", lit("")), r"\r?\n")).alias(
        "line_no", "line"
    )
    lines = resolved.select(
        "file_id", "platform", "header", "places", "is_known", numbered
    )
    is_header = col("line_no") == 0
    kept = lines.filter(when(is_header, ~col("is_known")).otherwise(col("line") != ""))
    problem = when(is_header, "unreadable file").when(
        size("fields") != size("header"), "misshapen"
    )
    return (
        kept.withColumn("fields", split("line", SEPARATOR))
        .withColumn("problem", problem)
        .drop("is_known")
    )


def parse_loans_from_lines(
    lines: DataFrame, days_per_month: int = DAYS_PER_MONTH
) -> DataFrame:
    """The lines of `export_lines` as typed loans, in yuan and months. Only those with a `problem` keep their `line`."""
    faults = "problem", when(col("problem").isNotNull(), col("line")).alias("line")
    cells = (
        trim_whitespace(try_element_at("fields", f"places.{value}")).alias(value)
        for value in HEADER_NAMES
    )
    texts = lines.select("file_id", "line_no", "platform", *faults, *cells).withColumn(
        "days", parse_integer("days")
    )
    termed = texts.withColumn(
        "months",
        coalesce(parse_integer("months"), days_to_months("days", days_per_month)),
    )
    return termed.select(
        "file_id",
        "line_no",
        "platform",
        coalesce(parse_date("date"), start_date(parse_date("due_date"), "days")).alias(
            "loan_date"
        ),
        coalesce(parse_money("yuan"), parse_money("ten_thousands", "万")).alias(
            "amount"
        ),
        parse_number("rate", RATE_TYPE).alias("rate"),
        "months",
        sentinel_to_null("title").alias("title"),
        sentinel_to_null("purpose").alias("purpose"),
        "problem",
        "line",
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Give each line of `export_lines` its `outcome`: `misshapen`, `marker`, `unreadable` or `ok`."""
    # Of the faults of a line's fields, `marker` comes first, in the alphabet too.
    fault = array_min(zip_with("header", "fields", _field_error))
    outcome = coalesce("problem", fault, lit("ok"))
    return lines.filter(col("line_no") > 0).select(
        "file_id", "platform", "line_no", "line", outcome.alias("outcome")
    )


def _field_error(name: Column, field: Column) -> Column:
    """Why a field that the index needs can't be used; null if it can, or if the index doesn't need it."""
    is_unreadable = (
        when(
            name.startswith("date") | name.startswith("due date"),
            parse_date(field).isNull(),
        )
        .when(
            name.startswith("value") & name.contains("万"),
            parse_money(field, "万").isNull(),
        )
        .when(name.startswith("value"), parse_money(field).isNull())
        .when(name.startswith("rate"), parse_number(field, RATE_TYPE).isNull())
        .when(name.startswith("maturity"), parse_integer(field).isNull())
    )
    return when(
        is_unreadable,
        when(is_failure_marker(trim_whitespace(field)), "marker").otherwise(
            "unreadable"
        ),
    )
