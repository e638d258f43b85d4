"""Extract records from pages by exploding JSON arrays, HTML elements and sub-pages into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
)

from lendscope.functions.markup import Pick, select_markup

# Sub-page generation is split across tasks for parents that exceed this page count.
_PAGES_PER_TASK = 10_000


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns that are reused downstream, evaluating them only once per row.

    Spark may inline a regular column's expression into every filter, lambda or UDF call that references it.
    Wrapping the expressions in a single-row generator prevents this.
    """
    return df.select(
        "*",
        inline(
            F.array(struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def explode_values(
    df: DataFrame, array: Column | str, keep_cols: Sequence[str], into: str
) -> DataFrame:
    """Explode an array into rows containing `keep_cols`, a zero-based `pos` and the element."""
    # With a non-outer explode, Spark would infer a filter on the array's size and evaluate the array twice.
    return df.select(*keep_cols, posexplode_outer(array).alias("pos", into)).filter(
        col("pos").isNotNull()
    )


def explode_records(
    df: DataFrame, records: Column | str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode an array of structs into rows containing `keep_cols`, a zero-based `pos` and the struct's fields."""
    return explode_values(df, records, keep_cols, "_record").select(
        *keep_cols, "pos", "_record.*"
    )


def split_failures(
    df: DataFrame, error_col: str = "problem"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, failed) DataFrames; a row is valid if `error_col` is null and failed otherwise."""
    return df.filter(col(error_col).isNull()).drop(error_col), df.filter(
        col(error_col).isNotNull()
    )


def extract_elements(
    pages_df: DataFrame,
    keep_cols: Sequence[str],
    selectors: Sequence[str],
    attr: str = "href",
) -> DataFrame:
    """Return one row per selector match in `html`, with `selector`, `pos`, `text` and the `attr` attribute."""
    selector_specs = {}
    for i, selector in enumerate(selectors):
        selector_specs |= {
            f"text_{i}": Pick(selector),
            f"attr_{i}": Pick(selector, attr),
        }
    matches_df = pages_df.select(
        *keep_cols, select_markup("html", selector_specs).alias("found")
    )
    selector_structs = (
        struct(
            lit(selector).alias("selector"),
            arrays_zip(col(f"found.text_{i}"), col(f"found.attr_{i}"))
            .cast(f"array<struct<text: string, `{attr}`: string>>")
            .alias("elements"),
        )
        for i, selector in enumerate(selectors)
    )
    return explode_records(
        matches_df.select(*keep_cols, inline(F.array(*selector_structs))),
        "elements",
        [*keep_cols, "selector"],
    )


def extract_fields(
    pages_df: DataFrame, keep_cols: Sequence[str], fields: Mapping[str, Pick]
) -> DataFrame:
    """Extract `fields` from `html` into columns, one row per page; a missing field does not affect the others."""
    return pages_df.select(
        *keep_cols, select_markup("html", fields).alias("found")
    ).select(*keep_cols, "found.*")


def expand_pages(
    parents_df: DataFrame, page_count_col: str, into: str = "sheet"
) -> DataFrame:
    """Expand each parent into one row per sub-page, numbered from 1 to the value of `page_count_col`."""
    page_count = col(page_count_col).cast("bigint")
    batch_start = explode(sequence(lit(1), page_count, lit(_PAGES_PER_TASK)))
    batches_df = (
        parents_df.filter(page_count >= 1)
        .withColumn("_first", batch_start)
        .repartition(*parents_df.columns, "_first")
    )
    page_numbers = sequence(
        "_first", least(col("_first") + (_PAGES_PER_TASK - 1), page_count)
    ).cast("array<int>")
    return batches_df.withColumn(into, explode(page_numbers)).drop("_first")


def widen_array(df: DataFrame, column: str, width: int) -> DataFrame:
    """Split an array into `width` numbered columns, padded with nulls; extra elements go in `<column>_rest`.

    To write a file as wide as the longest array, use `write_ragged_csv`, whose query plan doesn't grow with the width.
    """
    element_cols = (get(column, i).alias(f"{column}_{i + 1}") for i in range(width))
    return df.select(
        "*",
        *element_cols,
        F.slice(column, width + 1, size(column)).alias(f"{column}_rest"),
    ).drop(column)
