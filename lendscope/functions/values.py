"""Parse numbers and dates from scraped text. Unparseable values become null; bad data never raises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_element_at,
    unix_seconds,
    when,
)

from lendscope.functions.text import (
    as_column,
    slice_text,
    remove_whitespace,
    trim_whitespace,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(9,4)"

# Chinese currency units, mapped to the power of ten that converts them to yuan.
UNIT_EXPONENTS = {"元": 0, "万": 4, "亿": 8}

# Sentinel values that scrapers wrote when they could not fetch a value.
FAILURE_MARKERS = (
    "null",
    "NA",
    "NC",
    "NR",
    "check later",
    "check then",
    "Check by url",
    "Check by url later",
    "python not readable",
)

# 0001-01-01 and 9999-12-31, in days since 1970-01-01.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def parse_number(
    text: Column | str, dtype: str = MONEY_TYPE, exponent: Column | int = 0
) -> Column:
    """Parse a decimal with optional commas, minus sign and fraction, scale by `10 ** exponent` and round half up."""
    digits = regexp_extract(_remove_commas(text), r"\A-?[0-9]+(?:\.[0-9]+)?\z", 0)
    return concat(digits, lit("E"), lit(exponent).cast("string")).try_cast(dtype)


def parse_integer(text: Column | str) -> Column:
    """Parse an integer with optional commas and minus sign. A value with a fractional part becomes null."""
    return regexp_extract(_remove_commas(text), r"\A-?[0-9]+\z", 0).try_cast("int")


def parse_money(text: Column | str, unit: str = "元") -> Column:
    """Parse an amount expressed in `unit` and convert it to yuan."""
    return parse_number(text, MONEY_TYPE, UNIT_EXPONENTS[unit])


def parse_rate(text: Column | str) -> Column:
    """Parse a rate from the text before the first percent sign, or from the whole text if there is none."""
    return parse_number(substring_index(text, "%", 1), RATE_TYPE)


def parse_cn_amount(text: Column | str) -> Column:
    """Parse a leading number and unit, such as `1.5亿元` or `5,000.00万元`, into yuan."""
    pattern = rf"\A([0-9][0-9,]*+(?:\.[0-9]++)?)([{''.join(UNIT_EXPONENTS)}])"
    exponents = create_map(
        *(lit(item) for pair in UNIT_EXPONENTS.items() for item in pair)
    )
    exponent = try_element_at(exponents, regexp_extract(text, pattern, 2))
    return parse_number(regexp_extract(text, pattern, 1), MONEY_TYPE, exponent)


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return regexp_extract(
        trim_whitespace(text), r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the first ten characters as a date."""
    return parse_date(slice_text(text, 0, 10))


def parse_date_from_text(text: Column | str, phrases: Sequence[str]) -> Column:
    """Remove whitespace and then each of `phrases`, and parse the leading date."""
    cleaned = remove_whitespace(text)
    for phrase in phrases:
        cleaned = replace(cleaned, lit(phrase))
    return parse_date_prefix(cleaned)


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since 1970-01-01 to a date, or null outside the years 1 to 9999."""
    return when(
        epoch_day.between(FIRST_DAY, LAST_DAY),
        date_from_unix_date(epoch_day.try_cast("int")),
    )


def epoch_ms_to_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return epoch_day_to_date(floor(as_column(millis) / 86_400_000))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def is_failure_marker(text: Column | str) -> Column:
    """Check whether the text is a sentinel for a failed fetch."""
    return as_column(text).isin(*FAILURE_MARKERS)


def sentinel_to_null(text: Column | str) -> Column:
    """Replace empty strings and failure markers with null."""
    return when(~as_column(text).isin("", *FAILURE_MARKERS), as_column(text))


def _remove_commas(text: Column | str) -> Column:
    return replace(trim_whitespace(text), lit(","))
