"""Extract values from JSON strings.

Strings are parsed to Spark's VARIANT type, so an element or field of an unexpected type does not affect the
others. VARIANT rejects duplicate keys and very long strings. Such inputs fall back to parsing with an explicit
schema, where the last occurrence of a duplicate key wins. An input that is not exactly one JSON value is
malformed, and every value extracted from it is null.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from lendscope.functions.arrays import let
from lendscope.functions.text import as_column

_PATH_STEP = re.compile(r"\.(\w+)|\[(\d+)\]")
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def json_field(text: Column | str, path: str = "$", dtype: str = "string") -> Column:
    """Extract the value at a path such as `$.data.rows[0]`, or null if it is missing or the JSON is malformed."""

    def parse_json(body: Column) -> Column:
        # Parsers ignore anything after the first complete value, so wrap the body in an array followed by its hash.
        # A body cannot contain its own hash, so the hash is the second element only if the body is exactly one value.
        checksum = xxhash64(body).cast("string")
        wrapped = concat(lit("["), body, lit(","), checksum, lit("]"))

        def extract_value(parsed: Column) -> Column:
            is_single = try_variant_get(parsed, "$[1]", "string") == checksum
            is_valid = (
                get(from_json(wrapped, "array<string>", _JSON_PARSER_OPTIONS), 1)
                == checksum
            )
            value = try_variant_get(parsed, "$[0]" + path.removeprefix("$"), dtype)
            return when(is_single, value).when(
                parsed.isNull() & is_valid, _parse_field_with_schema(body, path, dtype)
            )

        return let(try_parse_json(wrapped), extract_value)

    return let(text, parse_json)


def json_number(value: Column | str) -> Column:
    """Convert a VARIANT to a string for the number parsers. Strings are unchanged; numbers have no exponent."""
    value = as_column(value)
    as_decimal = value.try_cast("decimal(38,18)").cast("variant")
    return (
        when(schema_of_variant(value) == "DOUBLE", as_decimal)
        .otherwise(value)
        .try_cast("string")
    )


def json_objects(
    text: Column | str,
    path: str,
    fields: Mapping[str, str],
    numbers: Collection[str] = (),
) -> Column:
    """Extract the array at `path` as an array of structs; `fields` maps each struct field to its JSON key.

    Fields are strings, except those listed in `numbers`, which stay VARIANT for use with `json_number`.
    """
    field_types = {name: "variant" if name in numbers else "string" for name in fields}
    source_schema = ", ".join(
        f"`{key}`: {field_types[name]}" for name, key in fields.items()
    )
    target_schema = ", ".join(f"`{name}`: {field_types[name]}" for name in fields)
    return json_field(text, path, f"array<struct<{source_schema}>>").cast(
        f"array<struct<{target_schema}>>"
    )


def unwrap_jsonp(body: Column | str) -> Column:
    """Extract the JSON payload between the first and last parenthesis of a JSONP response."""
    return regexp_extract(body, r"(?s)\A[^(]*+\((.*)\)", 1)


def _parse_field_with_schema(valid_json: Column, path: str, dtype: str) -> Column:
    steps = [("body", ""), *_PATH_STEP.findall(path)]
    for key, _ in reversed(steps):
        dtype = f"struct<`{key}`: {dtype}>" if key else f"array<{dtype}>"
    value = from_json(
        concat(lit('{"body":'), valid_json, lit("}")), dtype, _JSON_PARSER_OPTIONS
    )
    for key, index in steps:
        value = value[key] if key else get(value, int(index))
    return value
