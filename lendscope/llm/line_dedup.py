"""Remove duplicate and near-duplicate lines using an exact set-similarity join.

1. Count word frequencies across all documents to order words by rarity.
2. Deduplicate identical lines with a partial aggregate, keeping the first occurrence.
3. Generate candidate pairs by matching distinct lines on prefix words and applying the filters in `line_filters`.
4. Verify each line against its best earlier candidate using the actual words. This resolves almost every line in
   a near-duplicate cluster with one comparison. Only unresolved lines are compared with all their candidates.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lendscope.functions.arrays import let, positions_where
from lendscope.llm import line_filters as filters
from lendscope.llm.frames import (
    WORD_PATTERN,
    CheckpointFn,
    unique_column_name,
    scratch,
    checkpoint_to_parquet,
    expand_struct,
    split_words,
)
from lendscope.session import shuffle_partitions

_LINE_KEY = ["doc", "place"]
_CANDIDATE_KEY = ["partner_doc", "partner_place"]
_INITIAL_CANDIDATES = 3
# Maximum number of skewed cells (hash buckets) to split into parts. Any others are still searched, just unsplit.
_MAX_SKEWED_CELLS = 100_000


def dedupe_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    slot_bits: int = 22,
    cell_postings: int = 400_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least `threshold` with an earlier line's.

    Lines are split on `\\n` and ordered by document id and line number. An earlier line counts as a match even if
    it is also removed. The text is rebuilt from the remaining lines, and `n_lines` and `removed_lines` (zero-based
    line numbers) are added. Blank lines are always kept, and null text stays null with a line count of 0.

    All rows are preserved. Rows with the same id and text are treated as one document and get the same result.
    Other rows that share an id are ordered by text hash, and null ids sort last.

    The broadcast word frequency table and the bitmap of lines to verify each have 2 ** `slot_bits` slots. A task
    searches up to about `cell_postings` prefix words at a time. Both parameters affect only performance.
    """
    t = Fraction(threshold).limit_denominator(10_000)
    if not 0 < t <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    doc_id = coalesce(col(id_col).cast("long"), lit(2**63 - 1))
    first_position = _first_line_position(xxhash64(text_col))
    texts = docs.select(
        doc_id.alias("doc"),
        first_position.alias("first_place"),
        col(text_col).alias("text"),
    )

    with scratch(docs.sparkSession, "line-dedup") as checkpoint:
        lines = checkpoint(_sketch_distinct_lines(texts, t, slot_bits))
        duplicates = _find_duplicate_lines(
            texts,
            checkpoint(_generate_candidates(lines, t, cell_postings)),
            t,
            slot_bits,
            checkpoint,
        )
        retained_lines = checkpoint_to_parquet(
            _line_numbers_by_document(lines.join(duplicates, _LINE_KEY, "anti")),
            "kept-lines",
        )

    temp_cols = doc_col, position_col, line_numbers_col = [
        unique_column_name(docs, name) for name in retained_lines.columns
    ]
    joined = docs.join(
        retained_lines.toDF(*temp_cols),
        (doc_id == col(doc_col)) & (first_position == col(position_col)),
        "left",
    )

    def rebuild_document(all_lines: Column) -> Column:
        line_numbers = transform(all_lines, lambda _, i: i)
        non_blank_numbers = positions_where(
            all_lines, lambda line: line.rlike(WORD_PATTERN)
        )

        def drop_lines(removed_numbers: Column) -> Column:
            text = concat_ws(
                "\n",
                transform(
                    array_except(line_numbers, removed_numbers),
                    lambda n: get(all_lines, n),
                ),
            )
            text = when(col(text_col).isNotNull(), text).alias(text_col)
            return struct(
                text,
                size(all_lines).alias("n_lines"),
                removed_numbers.alias("removed_lines"),
            )

        return let(
            array_except(non_blank_numbers, coalesce(line_numbers_col, array())),
            drop_lines,
        )

    return expand_struct(
        joined, let(coalesce(split(text_col, "\n"), array()), rebuild_document)
    ).drop(*temp_cols)


def _first_line_position(position: Column | str) -> Column:
    """Clear the line number in a position's lower 32 bits, keeping the document's text hash in the upper 32."""
    return shiftleft(shiftright(position, 32), 32)


def _line_numbers_by_document(lines: DataFrame) -> DataFrame:
    line_number = (col("place") - _first_line_position("place")).cast("int")
    return lines.groupBy("doc", _first_line_position("place").alias("first_place")).agg(
        collect_set(line_number).alias("numbers")
    )


def _sketch_distinct_lines(texts: DataFrame, t: Fraction, slot_bits: int) -> DataFrame:
    """Return a sketch for the first occurrence of each distinct line."""
    counts = texts.mapInArrow(
        partial(filters.count_words, slot_bits), filters.COUNTS_SCHEMA
    )
    stripes = (
        counts.groupBy("stripe")
        .applyInArrow(filters.add_counts, filters.COUNTS_SCHEMA)
        .collect()
    )
    frequency_table = b"".join(
        log_counts for _, log_counts in sorted(stripes)
    ) or bytes(1)
    frequency_broadcast = texts.sparkSession.sparkContext.broadcast(
        np.frombuffer(frequency_table, np.uint8)
    )

    sketches = texts.mapInArrow(
        partial(filters.sketch_lines, frequency_broadcast, t), filters.LINES_SCHEMA
    )
    return (
        sketches.groupBy("digest")
        .agg(F.min(struct(*sketches.columns[1:])).alias("first"))
        .select("first.*")
    )


def _generate_candidates(
    lines: DataFrame, t: Fraction, cell_postings: int
) -> DataFrame:
    """Find candidate matches by hash-partitioning prefix words into cells, splitting cells skewed by frequent words."""
    n_postings = lines.agg(F.sum(col("size") * float(1 - t) + 1)).first()[0] or 0
    n_cells = max(
        4 * shuffle_partitions(lines.sparkSession),
        math.ceil(2 * n_postings / cell_postings),
    )
    posting_counts = lines.select("prefix").mapInArrow(
        partial(filters.count_postings, n_cells), "cell long, postings long"
    )
    part_counts = posting_counts.groupBy("cell").agg(
        ceil(F.sum("postings") / cell_postings).alias("parts")
    )
    skewed_cells = dict(
        part_counts.filter("parts > 1")
        .orderBy(desc("parts"), "cell")
        .take(_MAX_SKEWED_CELLS)
    )

    packed_postings = lines.mapInArrow(
        partial(filters.pack_postings, n_cells, skewed_cells),
        filters.PACKED_POSTINGS_SCHEMA,
    )
    match_group = partial(filters.match_postings, t, _INITIAL_CANDIDATES)
    return packed_postings.groupBy("cell", "part").applyInArrow(
        lambda group: match_group(group), filters.MATCHES_SCHEMA
    )


def _find_duplicate_lines(
    texts: DataFrame,
    candidates: DataFrame,
    t: Fraction,
    slot_bits: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return the keys of lines that have a verified match with an earlier line."""
    pairs = candidates.select(
        *_LINE_KEY, inline("partners").alias("distance", *_CANDIDATE_KEY)
    )
    line_keys = candidates.select(*_LINE_KEY).union(pairs.select(*_CANDIDATE_KEY))
    line_texts = checkpoint(_fetch_line_texts(texts, line_keys, slot_bits))

    best_candidates = pairs.groupBy(*_LINE_KEY).agg(
        F.min(struct("distance", *_CANDIDATE_KEY)).alias("best")
    )
    verified = checkpoint(
        _verify_pairs(best_candidates.select(*_LINE_KEY, "best.*"), line_texts, t)
    )
    additional_pairs = _join_all_candidates(
        candidates.filter("is_open").join(verified, _LINE_KEY, "anti"), candidates, t
    )
    remaining_pairs = (
        pairs.drop("distance")
        .join(verified, _LINE_KEY, "anti")
        .union(additional_pairs)
        .distinct()
    )
    return verified.union(_verify_pairs(remaining_pairs, line_texts, t))


def _fetch_line_texts(
    texts: DataFrame, line_keys: DataFrame, slot_bits: int
) -> DataFrame:
    """Fetch the text for `line_keys`. A bitmap of 2 ** `slot_bits` bits prunes most other lines before the shuffle."""
    slot = pmod(xxhash64(*_LINE_KEY), lit(1 << slot_bits))
    block = shiftright(slot, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), (slot % 64).cast("int"))
    bitmap = line_keys.groupBy(block.alias("block")).agg(bit_or(bit_mask).alias("bits"))

    lines = texts.select(
        "doc", "first_place", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = lines.select(
        "doc", (col("first_place") + col("number")).alias("place"), "line"
    )
    prefiltered = lines.join(
        broadcast(bitmap),
        (block == col("block")) & (bit_mask.bitwiseAND(col("bits")) != 0),
        "semi",
    )
    return prefiltered.dropDuplicates(_LINE_KEY).join(
        line_keys.distinct(), _LINE_KEY, "semi"
    )


def _join_all_candidates(
    probes: DataFrame, postings: DataFrame, t: Fraction
) -> DataFrame:
    """Find all candidates for each probe by joining it to every part of its cell and reapplying the filters."""
    replicated_probes = probes.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    ).alias("a")
    total_size = col("a.size").cast("long") + col("b.size")
    hamming_distances = [
        bit_count(col(f"a.{name}").bitwiseXOR(col(f"b.{name}")))
        for name in ("bits_low", "bits_high")
    ]
    max_overlap = least(
        "a.rest",
        "b.rest",
        floor((total_size - hamming_distances[0] - hamming_distances[1]) / 2),
    )
    is_earlier = struct("b.doc", "b.place") < struct("a.doc", "a.place")
    joined = replicated_probes.join(postings.alias("b"), ["word", "part"]).filter(
        is_earlier & _is_similar(max_overlap, total_size, t)
    )
    return joined.select("a.doc", "a.place", "b.doc", "b.place").toDF(
        *_LINE_KEY, *_CANDIDATE_KEY
    )


def _verify_pairs(pairs: DataFrame, line_texts: DataFrame, t: Fraction) -> DataFrame:
    def meets_threshold(left: Column, right: Column) -> Column:
        return _is_similar(
            size(array_intersect(left, right)), size(left) + size(right), t
        )

    text_pairs = pairs.join(
        line_texts.toDF(*_CANDIDATE_KEY, "partner_line"), _CANDIDATE_KEY
    ).join(line_texts, _LINE_KEY)
    line_words = array_distinct(split_words("line"))
    candidate_words = array_distinct(split_words("partner_line"))
    return text_pairs.filter(
        let(
            line_words,
            lambda left: let(
                candidate_words, lambda right: meets_threshold(left, right)
            ),
        )
    ).select(*_LINE_KEY)


def _is_similar(overlap: Column, total_size: Column, t: Fraction) -> Column:
    return (
        overlap.cast("long") * (t.numerator + t.denominator)
        >= total_size.cast("long") * t.numerator
    )
