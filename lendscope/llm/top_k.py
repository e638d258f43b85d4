"""Exact top-k inner product search over buckets of vectors with similar norms (Teflioudi et al., 2015).

An inner product is the product of two norms and a cosine. Once a query has k scores, a bucket can only improve on
them with a cosine of at least `k-th score / (query norm * max norm in bucket)`, the local threshold. Above 1 the
bucket is skipped. Near 1 the direction is so constrained that individual coordinates prune most vectors. Below
that, vectors are pruned by norm alone. The remaining pairs are scored exactly.

Candidates are range-partitioned by norm into shards, and queries are hashed into blocks. Every block first searches
the shard with the largest norms, and each query then searches only the shards that could still improve its top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
)

from lendscope.llm.batches import positions_in_runs, expand_ranges
from lendscope.llm.frames import checkpoint_to_parquet
from lendscope.operators.hot_keys import broadcast_if_small
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LEAST, _GREATEST = -(2**63), 2**63 - 1
# Norms and angles have floating-point error, so every pruning bound is relaxed by this tolerance.
_PRUNING_TOLERANCE = 1e-6
_FOCUS_COORDINATES = 4


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to `floor(scale * x)`. Return null for a null vector or any null or non-finite component."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    bucket_rows: int = 512,
    shard_rows: int = 32_768,
    block_rows: int = 2048,
    coordinates_from: float = 0.9,
) -> DataFrame:
    """Return up to `k` highest inner products per query, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have `vec_id` and `vector`, an array of integers. A query never matches its own id, and ties go to
    the smaller id. Rows with a null id, vector or component are dropped. Ids are deduplicated by keeping the
    greatest vector. Vectors with fewer dimensions are zero-padded. Scores that overflow a long saturate.

    Coordinate pruning is used when the local threshold is at least `coordinates_from`. Like the bucket, shard and
    block sizes, this only affects performance.
    """
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_rows = candidates.count()
    n_shards = max(
        1, math.ceil(n_rows / shard_rows), min(parallelism, n_rows // bucket_rows)
    )
    partitioned = _prepare_vectors(candidates).repartitionByRange(
        n_shards, desc("length"), "vec_id"
    )
    shards = checkpoint_to_parquet(
        partitioned.withColumn("shard", spark_partition_id()), "vector-shards"
    )
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    blocks = _prepare_vectors(queries).withColumn(
        "block", pmod(xxhash64("vec_id"), lit(n_blocks))
    )

    def search_shards(probes: DataFrame) -> DataFrame:
        """Replicate each shard to the query blocks that probe it, and search each (shard, block) tile."""
        tiles = shards.join(
            broadcast_if_small(probes.select("shard", "block").distinct()), "shard"
        )
        tiles = tiles.select(*(col(name).alias(name) for name in tiles.columns))
        cogrouped = probes.groupBy("shard", "block").cogroup(
            tiles.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda query_block, shard: _search_tile(
                query_block, shard, k, bucket_rows, coordinates_from
            ),
            "query_id long, vec_id long, score long",
        )

    initial_scores = checkpoint_to_parquet(
        search_shards(blocks.withColumns({"shard": lit(0), "floor": lit(_LEAST)})),
        "first-scores",
    )
    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    min_scores = initial_scores.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    probes = blocks.join(min_scores, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(_LEAST))
    )
    probes = probes.withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
    max_norms = (
        shards.filter("shard > 0")
        .groupBy("shard")
        .agg(F.max("length").alias("longest"))
    )
    can_improve = col("length") * col("longest") * (1 + _PRUNING_TOLERANCE) >= col(
        "floor"
    )
    scores = initial_scores.union(
        search_shards(
            probes.join(broadcast_if_small(max_norms), "shard").filter(can_improve)
        )
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_rows = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    vector = F.max(col("vector").cast("array<long>")).alias("vector")
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return (
        valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(vector)
        .withColumn("length", norm)
    )


class _VectorBatch:
    """A batch of vectors as NumPy arrays of ids, norms, components and normalized directions."""

    def __init__(self, table: pa.Table, n_dims: int):
        self.ids = table["vec_id"].to_numpy()
        self.lengths = table["length"].to_numpy()
        vectors = table["vector"].combine_chunks()
        rows, columns = expand_ranges(
            np.zeros(len(vectors), np.int64), vectors.value_lengths().to_numpy()
        )
        in_bounds = columns < n_dims
        self.components = np.zeros((len(vectors), n_dims), np.int64)
        self.components[rows[in_bounds], columns[in_bounds]] = (
            vectors.flatten().to_numpy()[in_bounds]
        )
        self.directions = self.components / np.maximum(self.lengths, 1)[:, None]


def _search_tile(
    query_block: pa.Table,
    shard: pa.Table,
    k: int,
    bucket_rows: int,
    coordinates_from: float,
) -> pa.Table:
    """Return each query's top `k` matches in a shard that score at least its `floor`.

    The minimum scores are tightened after each bucket.
    """
    top_k = np.empty((3, 0), np.int64)
    if len(query_block) and len(shard):
        max_dims = (
            table["vector"].combine_chunks().value_lengths().to_numpy().max()
            for table in (query_block, shard)
        )
        n_dims = max(1, min(max_dims))
        queries = _VectorBatch(query_block, n_dims)
        min_scores = query_block["floor"].to_numpy().copy()
        shard = shard.sort_by([("length", "descending"), ("vec_id", "ascending")])
        for start in range(0, len(shard), bucket_rows):
            bucket = _VectorBatch(shard.slice(start, bucket_rows), n_dims)
            for query_idx, vector_idx, scores in _search_bucket(
                queries, min_scores, bucket, coordinates_from
            ):
                is_hit = (scores >= min_scores[query_idx]) & (
                    queries.ids[query_idx] != bucket.ids[vector_idx]
                )
                top_k = np.hstack(
                    [
                        top_k,
                        [
                            query_idx[is_hit],
                            bucket.ids[vector_idx[is_hit]],
                            scores[is_hit],
                        ],
                    ]
                )
            top_k = top_k[:, np.lexsort([top_k[1], ~top_k[2], top_k[0]])]
            ranks = positions_in_runs(top_k[0])
            min_scores[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
            top_k = top_k[:, ranks < k]
        top_k[0] = queries.ids[top_k[0]]
    return pa.table(list(top_k), names=["query_id", "vec_id", "score"])


def _search_bucket(
    queries: _VectorBatch,
    min_scores: np.ndarray,
    bucket: _VectorBatch,
    coordinates_from: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the query indices, vector indices and scores of the pairs that remain after pruning."""
    min_norms = (
        np.maximum(min_scores, 0)
        / np.maximum(queries.lengths, 1)
        * (1 - _PRUNING_TOLERANCE)
    )
    min_cosines = min_norms / max(bucket.lengths[0], 1)
    use_coord_pruning = min_cosines >= max(coordinates_from, _PRUNING_TOLERANCE)

    norm_query_idx = np.flatnonzero(~use_coord_pruning & (min_cosines <= 1))
    n_candidates = np.count_nonzero(
        bucket.lengths >= min_norms[norm_query_idx].min(initial=math.inf)
    )
    left, right = _cast_to_exact_dtype(
        queries, norm_query_idx, bucket, np.arange(n_candidates)
    )
    scores = _clip_to_int64(left @ right.T)
    query_idx, vector_idx = np.nonzero(scores >= min_scores[norm_query_idx, None])
    yield norm_query_idx[query_idx], vector_idx, scores[query_idx, vector_idx]

    coord_query_idx = np.flatnonzero(use_coord_pruning & (min_cosines <= 1))
    for start in range(0, len(coord_query_idx), 128):
        batch_idx = coord_query_idx[start : start + 128]
        query_idx, vector_idx = _feasible_pairs(
            queries.directions[batch_idx], min_cosines[batch_idx], bucket.directions
        )
        left, right = _cast_to_exact_dtype(
            queries, batch_idx[query_idx], bucket, vector_idx
        )
        yield batch_idx[query_idx], vector_idx, _clip_to_int64(
            (left * right).sum(axis=1)
        )


def _feasible_pairs(
    queries: np.ndarray, min_cosines: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of the pairs that pass coordinate pruning.

    The angles that two directions make with an axis differ by at most the angle between the directions.
    The axes of a query's largest coordinates are the most selective, so only those are checked.
    """
    focus_dims = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(queries, focus_dims, axis=1).clip(-1, 1))
    max_angles = np.arccos(min_cosines)[:, None] + _PRUNING_TOLERANCE
    lower = np.cos(np.minimum(angles + max_angles, np.pi))
    upper = np.cos(np.maximum(angles - max_angles, 0))
    coordinates = vectors.T[focus_dims]
    in_bounds = (coordinates >= lower[..., None] - _PRUNING_TOLERANCE) & (
        coordinates <= upper[..., None] + _PRUNING_TOLERANCE
    )
    return np.nonzero(in_bounds.all(axis=1))


def _cast_to_exact_dtype(
    a: _VectorBatch, a_rows: np.ndarray, b: _VectorBatch, b_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast the selected vectors to the fastest dtype that represents their inner products exactly."""
    max_product = a.lengths[a_rows].max(initial=0) * b.lengths[b_rows].max(initial=0)
    dtype = (
        np.float64
        if max_product < 2**52
        else np.int64 if max_product < 2**62 else object
    )
    return a.components[a_rows].astype(dtype), b.components[b_rows].astype(dtype)


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LEAST, _GREATEST) if scores.dtype == object else scores
    ).astype(np.int64)
