import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit
from lendscope.llm.line_dedup import dedupe_lines
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    create_documents_df,
    generate_text,
    split_words,
)


def brute_force_dedup_lines(rows, threshold="0.8"):
    """Deduplicate lines by computing Jaccard similarity against every earlier line that shares a word."""
    min_jaccard = Fraction(threshold)
    set_sizes = []
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(rows):
        lines, removed_lines = [] if text is None else text.split("\n"), []
        for line_number, line in enumerate(lines):
            words = set(split_words(line))
            overlaps = Counter(
                line_id for word in words for line_id in inverted_index[word]
            )
            if any(
                n * min_jaccard.denominator
                >= (len(words) + set_sizes[line_id] - n) * min_jaccard.numerator
                for line_id, n in overlaps.items()
            ):
                removed_lines.append(line_number)
            for word in words:
                inverted_index[word].append(len(set_sizes))
            set_sizes.append(len(words))
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        yield doc_id, None if text is None else deduped_text, len(lines), removed_lines


@pytest.mark.parametrize(
    ("threshold", "cell_postings"),
    [("0.8", 400_000), ("0.8", 40), ("0.5", 300), ("1", 40)],
)
def test_matches_brute_force_for_similar_lines_and_split_cells(
    spark, threshold, cell_postings
):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(14)]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randrange(14))) for _ in range(600)]
    lines += [
        replace_words(generate_text(seed % 2, 30), seed, seed % 6)
        for seed in range(300)
    ]
    # Isolated pairs in which one line's words are a subset of the other's.
    lines += [
        " ".join(f"{n}-{i}" for i in range(5 + n % 20 - n_dropped))
        for n in range(140)
        for n_dropped in (0, n % 7)
    ]
    # Lines long enough to saturate the bitmap filter, so many candidates are only rejected during verification.
    lines += [
        replace_words(generate_text(3, 900), seed, 35 + seed) for seed in range(30)
    ]
    rng.shuffle(lines)
    rows = list(
        enumerate(
            [
                *("\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)),
                *EDGE_CASE_TEXTS,
            ],
            start=-9,
        )
    )
    result_df = dedupe_lines(
        create_documents_df(spark, rows),
        float(threshold),
        slot_bits=6,
        cell_postings=cell_postings,
    )
    assert_same_rows(result_df.collect(), brute_force_dedup_lines(rows, threshold))


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    text = "a b c d\n\nd c b a e\n \na b c d e f\nA b c d\n\n"
    row = dedupe_lines(create_documents_df(spark, [(1, text)])).first()
    assert (row.text, row.n_lines, row.removed_lines) == (
        "a b c d\n\n \nA b c d\n\n",
        8,
        [2, 4],
    )


def test_keeps_first_of_many_near_duplicate_lines(spark):
    lines = (
        [f"{generate_text(1, 20)} {i}" for i in range(40_000)]
        + ["same"] * 70_000
        + [generate_text(2, 100_000)]
    )
    row = dedupe_lines(
        create_documents_df(spark, [(1, "\n".join(lines))]), cell_postings=10_000
    ).first()
    assert row.text.split("\n") == [lines[0], "same", lines[-1]]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b\na b"),
        (1, "a b\na b"),
        (None, "a b\nc"),
        (2, "c\nd"),
        (3, "e\nf"),
        (3, "g\nd"),
        (None, None),
    ]
    extra_columns = {
        name: lit("own")
        for name in ("doc", "_doc", "first_place", "numbers", "n_lines")
    }
    docs_df = create_documents_df(spark, rows).withColumns(extra_columns)
    expected = [
        (1, "a b"),
        (1, "a b"),
        (None, ""),
        (2, "c\nd"),
        (3, "e\nf"),
        (3, "g"),
        (None, None),
    ]
    result_df = dedupe_lines(docs_df).drop("n_lines", "removed_lines")
    assert_same_rows(result_df.collect(), [(*row, *["own"] * 4) for row in expected])


def test_handles_empty_table_and_null_or_blank_text(spark):
    assert dedupe_lines(create_documents_df(spark, [])).collect() == []
    rows = [(1, None), (2, " \n")]
    assert_same_rows(
        dedupe_lines(create_documents_df(spark, rows)).collect(),
        brute_force_dedup_lines(rows),
    )
