"""Text cleaning functions. Whitespace always means Unicode whitespace, and characters are code points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    substr,
    trim,
    url_encode,
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace."""
    return regexp_replace(text, r"(?U)\s+", "")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def flatten_text(text: Column | str) -> Column:
    """Flatten text to one line by replacing each pair of line feeds, then each remaining one, with a space."""
    return replace(replace(text, lit("\n\n"), lit(" ")), lit("\n"), lit(" "))


def slice_text(text: Column | str, start: int = 0, stop: int | None = None) -> Column:
    """Slice like Python's `text[start:stop]`, for `start >= 0`. Used to strip labels and unit suffixes."""
    if start < 0:
        raise ValueError("start must not be negative")
    if stop is None:
        return substr(text, lit(start + 1))
    length = F.length(text) + (stop - start) if stop < 0 else lit(stop - start)
    return substr(text, lit(start + 1), length)


def reverse_words(text: Column | str) -> Column:
    """Reverse the word order, joining the words with single spaces."""
    return array_join(reverse(regexp_extract_all(text, lit(r"(?U)\S+"), 0)), " ")


def join_fields(
    fields: Sequence[Column | str], sep: str, null_replacement: str = "NA"
) -> Column:
    """Concatenate fields with `sep`, replacing nulls with `null_replacement`."""
    return array_join(
        array(*(as_column(field).cast("string") for field in fields)),
        sep,
        null_replacement,
    )


def contains_any(text: Column | str, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords (case-sensitive)."""
    condition = lit(False)
    for keyword in keywords:
        condition = condition | as_column(text).contains(keyword)
    return condition


def build_url(template: str, *values: Column | str, encode: bool = False) -> Column:
    """Fill the `{}` placeholders in order, percent-encoding values if `encode` is set. Null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        text = as_column(value).cast("string")
        parts += [url_encode(text) if encode else text, lit(literal)]
    return concat(*parts)
