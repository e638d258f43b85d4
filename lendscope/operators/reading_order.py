"""Reconstruct document text in reading order from positioned text runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    greatest,
    lag,
    least,
    lit,
    repeat,
    size,
    sort_array,
    struct,
    when,
)

# Spacing thresholds, as multiples of the font size.
LINE_STEP = 0.5
PARAGRAPH_STEP = 2.0
WORD_GAP = 0.25
GUTTER = 2.0


def text_in_reading_order(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assemble each document's runs into `text` and count its pages with text as `n_pages`; `pos` is the draw order.

    Text columns are read left to right, and their lines top to bottom. Lines are separated by a newline, and
    paragraphs, columns and pages by a blank line. `text` is null for a document whose only run is null.
    """
    document_window = Window.partitionBy(*keys)
    vertical_window = document_window.orderBy("column", desc("y"), "pos")
    y_gap = lag("y").over(vertical_window) - col("y")
    font_size = col("size")
    is_block_start = (col("column") != lag("column").over(vertical_window)) | (
        y_gap > font_size * PARAGRAPH_STEP
    )
    line_increment = (
        when(is_block_start, 2).when(y_gap > font_size * LINE_STEP, 1).otherwise(0)
    )
    line_breaks_df = _assign_text_columns(runs_df, keys).withColumn(
        "feeds", line_increment
    )
    lines_df = line_breaks_df.withColumn(
        "line",
        F.sum("feeds").over(vertical_window.rowsBetween(Window.unboundedPreceding, 0)),
    )

    reading_window = document_window.orderBy("line", "x", "pos")
    n_newlines = (col("line") - lag("line").over(reading_window)).cast("int")
    has_word_gap = (
        col("x") - lag(col("x") + col("width")).over(reading_window)
        > font_size * WORD_GAP
    )
    separator = (
        when(n_newlines > 0, repeat(lit("\n"), n_newlines))
        .when(has_word_gap, " ")
        .otherwise("")
    )
    fragments_df = lines_df.withColumn("text", concat(separator, "text"))

    n_pages = size(collect_set("page"))
    text = array_join(
        sort_array(collect_list(struct("line", "x", "pos", "text")))["text"], ""
    )
    return fragments_df.groupBy(*keys).agg(
        n_pages.alias("n_pages"), when(n_pages > 0, text).alias("text")
    )


def _assign_text_columns(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each run a document-wide `column` number, splitting pages at gutters that no run crosses.

    The text on either side must also overlap vertically by more than one line, so a signature is not a column.
    """
    x_asc_window = Window.partitionBy(*keys, "page").orderBy("x", "pos")
    left_window = x_asc_window.rowsBetween(Window.unboundedPreceding, -1)
    x_desc_window = Window.partitionBy(*keys, "page").orderBy(desc("x"), desc("pos"))
    right_window = x_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    x_gap = col("x") - F.max(col("x") + col("width")).over(left_window)
    top = least(F.max("y").over(left_window), F.max("y").over(right_window))
    bottom = greatest(F.min("y").over(left_window), F.min("y").over(right_window))
    is_column_start = x_gap.isNull() | (x_gap > col("size") * GUTTER) & (
        top - bottom > col("size") * LINE_STEP
    )

    # Repartition by document once; the per-page windows reuse this partitioning without another shuffle.
    flagged_df = runs_df.repartition(*keys).withColumn("opens_column", is_column_start)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("page", "x", "pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged_df.withColumn(
        "column", count_if("opens_column").over(running_window)
    )
