"""SimHash near-duplicate detection using pivot distance tables.

A pivot table holds each fingerprint's Hamming distance to a set of reference fingerprints (pivots). By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower bound on their
own distance. This prunes most pairs, and exact distances are computed only for the remaining candidates.

A single corpus-wide table would require an all-pairs comparison. Spark therefore first partitions the distinct
fingerprints into cells by bit blocks, such that every near-duplicate pair shares a cell, and builds one table
per cell.
"""

from __future__ import annotations

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_binary,
    to_json,
    when,
    xxhash64,
)

from lendscope.llm.batches import chunks, expand_ranges
from lendscope.llm.components import connected_components
from lendscope.llm.frames import (
    CheckpointFn,
    unique_column_name,
    salt_lookup,
    hash_salt,
    scratch,
    checkpoint_to_parquet,
)
from lendscope.operators.hot_keys import broadcast_if_small
from lendscope.session import register_pickle_by_value, shuffle_partitions

register_pickle_by_value(__name__)

HASH_SEED = 42
# The pivots are the Walsh functions: any two differ in 32 bits, so no pivot is redundant.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(64)],
    np.uint64,
)

# Number of unrelated fingerprints allowed to collide in a bucket before switching to more and wider masks.
_TARGET_RANDOM_COLLISIONS = 64
_MAX_MASKS = 500


def simhash(text: Column | str, shingle_size: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes, after ASCII lowercasing.
    Text with fewer than `shingle_size` words forms a single shingle. Null text or text with no words returns 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py() or b"", shingle_size) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(to_binary(text, lit("utf-8")))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    cell_rows: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`, with no false negatives.
    Texts with no words have fingerprint 0 and are matched like any other. Rows sharing an id are treated as one
    document. Rows with a null id add no edges and get a null component. Each task compares at most roughly
    2 * `cell_rows` fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    spark = docs.sparkSession
    columns = col(id_col).cast("long").alias("id"), simhash(
        text_col, shingle_size
    ).alias("fingerprint")
    fingerprints = checkpoint_to_parquet(
        docs.select(*columns), "fingerprints"
    ).withColumn("salt", hash_salt(spark, "id"))
    with scratch(spark, "simhash") as checkpoint:
        nodes = checkpoint(
            fingerprints.filter(col("id").isNotNull())
            .groupBy("fingerprint")
            .agg(F.min("id").alias("node"))
        )
        components = connected_components(
            _find_near_duplicate_edges(nodes, max_distance, cell_rows, checkpoint),
            checkpoint,
        )
        min_id = coalesce("smallest", "node").alias("smallest")
        groups = checkpoint_to_parquet(
            nodes.join(components, "node", "left").select("fingerprint", min_id),
            "simhash-groups",
        )
    groups = salt_lookup(
        groups, fingerprints.select("fingerprint", "salt"), "fingerprint"
    )
    component_id = when(col("id").isNotNull(), col("smallest")).alias("component_id")
    joined = fingerprints.join(groups, ["fingerprint", "salt"], "left")
    return joined.select(col("id").alias(id_col), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the minimum id from each of the `near_duplicate_groups`.

    Ties are broken by the sort order of the rows' JSON representations. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, id_col=id_col, **options).toDF(
        "id", "fingerprint", "component_id"
    )
    join_key = unique_column_name(docs, "id")
    is_canonical = (col("id") == col("component_id")).alias("is_first")
    id_counts = (
        groups.filter(col("id").isNotNull())
        .groupBy(col("id").alias(join_key), is_canonical)
        .count()
    )
    # Most documents are unaffected. As long as the duplicate ids can be broadcast, no text is shuffled.
    duplicate_ids = checkpoint_to_parquet(
        id_counts.filter(~col("is_first") | (col("count") > 1)), "simhash-exceptions"
    )

    def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast_if_small(ids.select(join_key)), col(id_col) == col(join_key), how
        )

    has_id = col(id_col).isNotNull()
    retained_docs = filter_by_ids(docs.filter(has_id), duplicate_ids, "anti").union(
        docs.filter(~has_id)
    )
    tied_ids = duplicate_ids.filter("is_first")
    if tied_ids.isEmpty():
        return retained_docs
    tied_rows = filter_by_ids(docs, tied_ids, "semi").select(
        col(id_col).alias("id"), struct("*").alias("row")
    )
    return retained_docs.union(
        tied_rows.groupBy("id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within `max_distance` match under at least one.

    The differing bits fall in at most `max_distance` blocks, and there is a mask excluding each such combination.
    """
    target_bits = math.log2(max(n_fingerprints / _TARGET_RANDOM_COLLISIONS, 1))
    n = max_distance + 1
    while (
        64 * (n - max_distance) / n < target_bits
        and math.comb(n + 1, max_distance) <= _MAX_MASKS
    ):
        n += 1
    blocks = [sum(1 << bit for bit in range(block, 64, n)) for block in range(n)]
    return [
        mask - (mask >> 63 << 64)
        for mask in map(sum, combinations(blocks, n - max_distance))
    ]


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    # On bytes, `lower` and `split` handle only ASCII letters and whitespace, as the fingerprint definition requires.
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_size, len(words)))),
        strict=False,
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while batch := b"".join(islice(digests, 30_000)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def _find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, cell_rows: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return enough edges to put every near-duplicate pair in the same connected component."""
    n_fingerprints = nodes.count()
    masks = [
        lit(mask).cast("long") for mask in block_masks(n_fingerprints, max_distance)
    ]
    n_cells = max(
        4 * shuffle_partitions(nodes.sparkSession),
        2 * n_fingerprints * len(masks) // cell_rows,
    )
    buckets = array(
        *(xxhash64(mask, col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    entries = nodes.withColumn("bucket", explode(buckets)).withColumn(
        "cell", pmod("bucket", lit(n_cells))
    )

    # To handle skew, split oversized cells into parts and compare each pair of parts in a separate tile.
    skewed_cells = (
        entries.groupBy("cell")
        .agg(ceil(count("*") / cell_rows).alias("parts"))
        .filter("parts > 1")
    )
    entries = entries.join(
        broadcast_if_small(checkpoint(skewed_cells)), "cell", "left"
    ).fillna({"parts": 1})
    entries = entries.withColumn("part", pmod(xxhash64("fingerprint"), "parts"))
    entries = entries.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    tile_key = least("part", "other").alias("first_part"), greatest(
        "part", "other"
    ).alias("last_part")
    tiles = entries.select("cell", *tile_key, "part", "bucket", "fingerprint", "node")
    grouped = tiles.groupBy("cell", "first_part", "last_part")
    return grouped.applyInArrow(
        lambda tile: _search_tile(tile, max_distance), "a long, b long"
    )


def _search_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the tile's near-duplicate graph, keeping the edge count linear for dense groups."""
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    buckets = np.unique(tile["bucket"].to_numpy(), return_inverse=True)[1]
    # Sort by bucket, then by distance to the first pivot, so each fingerprint's candidates are contiguous.
    sort_keys = buckets * 256 + np.bitwise_count(fingerprints ^ PIVOTS[0])
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    fingerprints = fingerprints[order]
    parts = tile["part"].to_numpy()[order]
    ids, nodes = np.unique(tile["node"].to_numpy()[order], return_inverse=True)
    pivot_table = np.bitwise_count(PIVOTS[1:, None] ^ fingerprints).astype(np.int8)
    is_single_part = tile["first_part"][0] == tile["last_part"][0]

    roots = np.arange(len(ids))
    candidate_starts = np.arange(1, len(sort_keys) + 1)
    n_candidates = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - candidate_starts
    )
    for chunk in chunks(n_candidates, 1 << 18):
        a, b = expand_ranges(candidate_starts[chunk], n_candidates[chunk])
        a += chunk.start
        needs_comparison = (roots[nodes[a]] != roots[nodes[b]]) & (
            is_single_part | (parts[a] != parts[b])
        )
        a, b = a[needs_comparison], b[needs_comparison]
        for distances in np.split(pivot_table, [4, 12]):
            within_bound = (
                np.abs(distances[:, a] - distances[:, b]).max(axis=0) <= max_distance
            )
            a, b = a[within_bound], b[within_bound]
        is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        _union_sets(roots, nodes[a[is_match]], nodes[b[is_match]])
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.table({"a": ids[non_roots], "b": ids[roots[non_roots]]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each node pair in place, using each set's minimum node as its root."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
