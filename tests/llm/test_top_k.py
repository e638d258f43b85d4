import math

import numpy as np
import pytest
from pyspark.sql.functions import lit
from lendscope.llm.top_k import quantize, top_k_products
from tests.helpers import assert_same_rows, evaluate_expression


def brute_force_top_k(query_ids, vectors, k):
    for query_id in query_ids:
        dot_products = {
            i: sum(x * y for x, y in zip(vectors[query_id], v, strict=False))
            for i, v in vectors.items()
        }
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), i)
            for i, score in dot_products.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], start=1)
        )


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


@pytest.mark.parametrize("coordinates_from", [0.0, 0.9, 2.0])
def test_pruning_strategies_match_brute_force(spark, coordinates_from):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(500, 6)) * rng.lognormal(3, 0.7, size=(500, 1))
    clustered = rng.normal(size=(3, 6)).repeat(100, axis=0) * 80 + rng.normal(
        size=(300, 6)
    )
    duplicates = np.tile([150, 0, 0, 0, 0, -150], (200, 1))
    vectors = dict(
        enumerate(
            rng.permutation(np.vstack([scattered, clustered, duplicates]))
            .astype(int)
            .tolist()
        )
    )
    vectors_df = table(spark, vectors.items())
    options = {
        "bucket_rows": 16,
        "shard_rows": 100,
        "block_rows": 40,
        "coordinates_from": coordinates_from,
    }
    top_k_df = top_k_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, k=5, **options
    )
    assert_same_rows(
        top_k_df.collect(), brute_force_top_k(range(0, 1000, 7), vectors, 5)
    )


@pytest.mark.parametrize("k", [2, 20])
def test_edge_case_vectors_match_brute_force(spark, k):
    valid_vectors = [
        [0, 0],
        [],
        [1],
        [-5, -5],
        [3, 4],
        [3, 4],
        [3, 4, 5],
        [2**30 + 1, 1],
        [2**62, 2**62],
        [-(2**62), 7],
    ]
    vectors = dict(enumerate(valid_vectors, start=-2))
    vectors_df = table(
        spark,
        [
            *vectors.items(),
            (2, [3, 4]),
            (2, [1, 1]),
            (None, [9, 9]),
            (20, None),
            (21, [1, None]),
        ],
    )
    vectors_df = vectors_df.withColumns({"length": lit("own"), "shard": lit("own")})
    top_k_df = top_k_products(vectors_df, vectors_df, k, bucket_rows=2, shard_rows=4)
    assert_same_rows(top_k_df.collect(), brute_force_top_k(vectors, vectors, k))


def test_empty_input_returns_no_rows(spark):
    vectors_df = table(spark, [(1, [1]), (2, [2])])
    assert (
        top_k_products(vectors_df.limit(0), vectors_df).collect()
        == top_k_products(vectors_df, vectors_df.limit(0)).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    assert evaluate_expression(spark, quantize("x", 1024), vectors, "array<float>") == [
        [512, -1],
        [],
        *[None] * 5,
    ]
