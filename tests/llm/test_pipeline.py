from pyspark.sql.functions import length, lit

import corpus_pipeline
from lendscope.llm.frames import checkpoint_to_parquet
from tests.helpers import assert_same_rows, write_table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.llm.test_packing import count_valid_sequences, split_into_chunks

A, B, C, D, SHARED = (generate_text(seed, 200) for seed in range(5))
# The token is a dummy value, not a real credential.
LEAK = f'{D} token = "made-up-0123"'
MASKED = f'{D} token = "[REDACTED]"'
ROWS = [
    (1, f"{A}\n{SHARED}"),
    (2, "too short"),
    (3, f"{SHARED}\n{B}"),
    (4, f"{A}\n{SHARED}"),
    (5, C),
    # Same words with different line breaks; only fingerprint deduplication catches this.
    (6, C.replace(" the ", " the\n")),
    (7, LEAK),
    (8, None),
]
EXPECTED_CLEAN_TEXTS = {1: f"{A}\n{SHARED}", 3: B, 5: C, 7: MASKED}


def test_each_stage_transforms_rows_and_preserves_schema(spark, data_dir):
    extra_columns = {
        name: lit("own") for name in ("kept", "spans", "n_lines", "others", "odd.name")
    }
    docs_df = input_df = create_documents_df(spark, ROWS).withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    )
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 7],
        [1, 3, 5, 7],
    ]
    assert_same_rows(
        docs_df.collect(),
        [
            (doc_id, text, len(text), *["own"] * 5)
            for doc_id, text in EXPECTED_CLEAN_TEXTS.items()
        ],
    )


def test_pipeline_packs_exactly_the_cleaned_texts(spark, data_dir):
    write_table(data_dir, "documents", ROWS)
    placements = corpus_pipeline.run(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in placements],
        [
            chunk
            for doc in EXPECTED_CLEAN_TEXTS.items()
            for chunk in split_into_chunks(*doc)
        ],
    )
    assert count_valid_sequences(placements, 2048) == 2


def test_each_stage_handles_edge_case_rows_and_empty_table(spark, data_dir):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(9, 100_000)]),
        (50, A),
        (50, A),
        (None, B),
        (None, None),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", lit(None).cast("long")
    )
    row_counts = [
        len(stage(spark, docs_df, data_dir).collect())
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ]
    n_chunks = sum(len(list(split_into_chunks(*row))) for row in rows)
    # Deduplication drops five rows: the five texts without words collapse into one, and one row is an exact duplicate.
    assert row_counts == [4, len(rows), len(rows) - 5, len(rows), n_chunks]
    write_table(data_dir, "documents", [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
