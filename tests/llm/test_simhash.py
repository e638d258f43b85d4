import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit
from lendscope.llm.components import connected_components
from lendscope.llm.frames import scratch
from lendscope.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    create_documents_df,
    generate_text,
    split_words,
)


def compute_simhash(text):
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def group_near_duplicates(rows, max_distance=4):
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in find_connected_components(
            fingerprints, edges
        ).items()
    ]


@pytest.mark.parametrize(("max_distance", "cell_rows"), [(4, 16), (0, 8192), (7, 50)])
def test_groups_match_brute_force_when_skewed_cells_are_split(
    spark, max_distance, cell_rows
):
    near_duplicates = [
        replace_words(generate_text(seed % 2, 300), seed, seed % 7)
        for seed in range(400)
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *near_duplicates, generate_text(5, 70_000)], start=-5
        )
    )
    actual = near_duplicate_groups(
        create_documents_df(spark, rows), max_distance=max_distance, cell_rows=cell_rows
    ).collect()
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert_same_rows(actual_unsigned, group_near_duplicates(rows, max_distance))


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**11])
def test_near_duplicates_share_a_blocking_key_at_any_corpus_size(n_fingerprints):
    masks = block_masks(n_fingerprints, 4)
    rng = random.Random(1)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(700, 999)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch(spark, "test") as store:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), store
        ).collect()
    assert_same_rows(
        actual,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_deduplication_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (2, a),
        (1, a),
        (1, a),
        (3, b),
        (None, b),
        (None, None),
        (5, None),
        (4, ""),
        (6, c.upper()),
        (7, c),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {name: lit("own") for name in ("id", "_id", "row", "fingerprint")}
    )
    expected = [(1, a), (3, b), (None, b), (None, None), (4, ""), (6, c.upper())]
    assert_same_rows(
        drop_near_duplicates(docs_df).collect(),
        [(*row, *["own"] * 4) for row in expected],
    )
    assert (
        near_duplicate_groups(docs_df)
        .filter("doc_id is null and component_id is null")
        .count()
        == 2
    )
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
