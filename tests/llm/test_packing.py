import math
import random
from collections import defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from lendscope.llm.packing import (
    best_fit_decreasing,
    lower_bound,
    pack_documents,
    place_pieces,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    BYTE_BPE_PATH,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.llm.test_token_files import crc32, encode_text


def split_into_chunks(doc_id, text, capacity=2048):
    token_ids = [*encode_text(text), 0]
    for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
        start = max(0, end - capacity)
        yield doc_id, chunk_index, start, end - start, crc32(token_ids[start:end])


def count_valid_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def find_min_bin_count(lengths, capacity):
    @cache
    def search(item_index, loads):
        if item_index == len(lengths):
            return len(loads)
        candidates = [
            (*loads[:i], load + lengths[item_index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(item_index + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return search(0, ())


@settings(deadline=None, max_examples=500)
@given(st.data(), st.integers(1, 40))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = np.array(
        sorted(
            data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8)),
            reverse=True,
        )
    )
    bins, offsets = best_fit_decreasing(lengths, capacity)
    assert (offsets + lengths <= capacity).all()
    bound = lower_bound(lengths, capacity)
    assert (
        math.ceil(lengths.sum() / capacity)
        <= bound
        <= find_min_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([35] * 100), 100) == 50
    assert lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit_decreasing(np.array([7, 4, 4, 2]), 10)[0].tolist() == [0, 1, 1, 1]


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    rng = random.Random(1)
    rows = [(key, key, rng.randint(10, 60)) for key in range(4000)]
    chunks_df = spark.createDataFrame(rows, "piece_key long, tie long, length long")

    def pack(max_exchanges):
        placements_df, certificates_df = place_pieces(
            chunks_df, 100, partition_pieces=200, max_exchanges=max_exchanges
        )
        placements = placements_df.join(chunks_df, "piece_key").collect()
        assert sorted(row.piece_key for row in placements) == list(range(4000))
        return count_valid_sequences(placements, 100), certificates_df.collect()

    (baseline_count, baseline_certificates), (count_with_exchanges, certificates) = (
        pack(0),
        pack(3),
    )
    assert (
        count_with_exchanges
        < baseline_count
        == sum(row.n_sequences for row in baseline_certificates)
    )
    assert all(
        row.lower_bound <= row.n_sequences and row.n_pieces < 300
        for row in certificates
    )
    assert {row.lower_bound == row.n_sequences for row in certificates} == {True, False}


def test_packs_all_edge_case_rows_and_preserves_token_ids(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a" + " a" * 14, "a" + " a" * 15, generate_text(1, 5000)]
        ),
        (5, "one"),
        (None, None),
    ] * 2
    packing = pack_documents(
        create_documents_df(spark, rows).withColumn("length", lit("own")),
        BYTE_BPE_PATH,
        end_id=0,
        capacity=16,
    )
    placements = packing.pieces.join(packing.placements, "piece_key").collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.sequences().collect()
    }
    assert count_valid_sequences(placements, 16) == len(sequences)
    actual = [
        (*row[1:5], crc32(sequences[row.sequence_id][row.offset :][: row.length]))
        for row in placements
    ]
    assert_same_rows(
        actual,
        [chunk for row in rows for chunk in split_into_chunks(*row, capacity=16)],
    )


def test_heavily_duplicated_rows_spread_across_partitions(spark):
    rows = [(7, "one more time")] * 1500 + [
        (100 + i, generate_text(i, 3)) for i in range(300)
    ]
    packing = pack_documents(
        create_documents_df(spark, rows),
        BYTE_BPE_PATH,
        end_id=0,
        capacity=32,
        partition_pieces=200,
        max_exchanges=0,
    )
    placements = packing.pieces.join(packing.placements, "piece_key").collect()
    assert sorted(row.doc_id for row in placements) == [doc_id for doc_id, _ in rows]
    certificates = packing.certificates.collect()
    assert count_valid_sequences(placements, 32) == sum(
        row.n_sequences for row in certificates
    )
    assert max(row.n_pieces for row in certificates) < 300


def test_empty_table_produces_no_sequences(spark):
    assert (
        pack_documents(create_documents_df(spark, []), BYTE_BPE_PATH, end_id=0)
        .sequences()
        .collect()
        == []
    )
