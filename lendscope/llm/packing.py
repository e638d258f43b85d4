"""Pack documents into training sequences using best-fit decreasing, with lower bounds to certify the bin counts.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. Dual feasible
functions give a lower bound on each partition's sequence count, and a partition that meets its bound is provably
optimal. The other partitions add their underfilled sequences to a pool, which is repartitioned and repacked.
Packing uses only the lengths; token ids are written once and are not shuffled during packing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendscope.llm.batches import to_binary_array, lengths_to_offsets, expand_ranges
from lendscope.llm.frames import CheckpointFn, scratch, checkpoint_to_parquet
from lendscope.llm.token_ids import broadcast_encoder, append_end_id
from lendscope.operators.hot_keys import broadcast_if_small
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKED_SCHEMA = (
    "piece_key long, tie long, length long, sequence_id long, offset long, "
    "partition long, n_sequences long, lower_bound long, offered boolean"
)


@dataclass(frozen=True)
class PackingResult:
    """The checkpointed output of `pack_documents`.

    - `pieces`: `piece_key`, `doc_id`, `piece`, `start`, `length`, and `ids` as little-endian 32-bit integers
    - `placements`: `piece_key`, `sequence_id`, and the `offset` in that sequence; pieces are contiguous from 0
    - `certificates`: `n_pieces`, `n_sequences` and `lower_bound` per `exchange` round (0-based) and `partition`
    """

    pieces: DataFrame
    placements: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per training sequence: `sequence_id`, `ids`, and its pieces' `doc_ids` and `offsets`."""
        placed_pieces = self.pieces.join(self.placements, "piece_key")
        sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
        ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
        columns = (
            ids.alias("ids"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
        return placed_pieces.groupBy("sequence_id").agg(*columns)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    partition_pieces: int = 8192,
    max_exchanges: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PackingResult:
    """Tokenize each document in full, append `end_id`, and pack the ids into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split. Their pieces have `capacity` tokens, except the first, which
    may be shorter. Null text is treated as empty and produces only `end_id`. Every row is packed, even if its id is
    null or duplicated. Ties between equal-length pieces are broken by a hash of the document id, or of the input
    position if that id is null or heavily duplicated.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, encoded in encoder().batches(batches):
            ids, offsets = append_end_id(encoded, end_id)
            doc_lengths = np.diff(offsets)
            row_indices, piece_indices = expand_ranges(
                np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
            )
            ends = (
                (doc_lengths[row_indices] - 1) % capacity + 1 + piece_indices * capacity
            )
            lengths = np.minimum(ends, capacity)
            id_bytes = to_binary_array(
                ids.astype("<i4", copy=False), 4 * lengths_to_offsets(lengths)
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(row_indices),
                piece_indices.astype(np.int32),
                ends - lengths,
                lengths,
                id_bytes,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    pieces = checkpoint_to_parquet(
        texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA).withColumn(
            "piece_key", monotonically_increasing_id()
        ),
        "pieces",
    )
    tiebreaker = xxhash64(coalesce("doc_id", "piece_key"), "piece", "length").alias(
        "tie"
    )
    lengths = pieces.select("piece_key", tiebreaker, "length")
    return PackingResult(
        pieces, *place_pieces(lengths, capacity, partition_pieces, max_exchanges)
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 8192,
    max_exchanges: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """Assign pieces to sequences and return the placements and certificates described in `PackingResult`.

    Each input row needs a unique `piece_key`, a tiebreaker hash `tie` and a `length`.

    Each exchange round shuffles whole sequences and keeps them unless repacking reduces the sequence count, so the
    result never gets worse. Iteration stops early when a round saves no sequences or all repacking candidates have
    been packed in a single partition.
    """
    finalized = []
    certificates = []
    partition_col = "tie"
    partition_offset = 0
    n_pieces = n_sequences_before = pieces.count()
    with scratch(pieces.sparkSession, "packing") as checkpoint:
        # Start with each piece in its own sequence.
        initial_placement = {
            "sequence_id": col("piece_key"),
            "offset": lit(0).cast("long"),
        }
        pool = _rehash_skewed_ties(
            pieces, math.ceil(partition_pieces / 8), checkpoint
        ).withColumns(initial_placement)
        for exchange in range(max_exchanges + 1):
            n_partitions = max(1, math.ceil(n_pieces / partition_pieces))
            partition = (
                partition_offset + pmod(xxhash64(partition_col), lit(n_partitions))
            ).alias("partition")
            partitioned = pool.select(
                "piece_key", "tie", "length", "sequence_id", "offset", partition
            )
            packed = checkpoint(
                partitioned.groupBy("partition").applyInArrow(
                    lambda table: _repack_partition(table, capacity), _PACKED_SCHEMA
                )
            )
            certificates.append(_build_certificates(packed, exchange))

            is_sequence_start, is_candidate = col("offset") == 0, col("offered")
            n_sequences_after, n_candidates, n_pieces = packed.agg(
                *map(
                    count_if,
                    [is_sequence_start, is_sequence_start & is_candidate, is_candidate],
                )
            ).first()
            if (
                n_partitions == 1
                or n_sequences_after == n_sequences_before
                or exchange == max_exchanges
            ):
                finalized.append(packed)
                break
            finalized.append(packed.filter(~is_candidate))
            pool, n_sequences_before = packed.filter(is_candidate), n_candidates
            partition_col, partition_offset = (
                "sequence_id",
                partition_offset + n_partitions,
            )
        placements = reduce(DataFrame.union, finalized).select(
            "piece_key", "sequence_id", "offset"
        )
        return checkpoint_to_parquet(placements, "placements"), checkpoint_to_parquet(
            reduce(DataFrame.union, certificates), "certificates"
        )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, choosing the fullest bin it fits in. `lengths` must be sorted descending."""
    free_spaces = []
    bins_by_free_space = {}
    n_bins = 0
    bins, offsets = [], []
    for length in lengths.tolist():
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        same_space_bins = bins_by_free_space.setdefault(free_space - length, [])
        if not same_space_bins:
            insort(free_spaces, free_space - length)
        same_space_bins.append(bin_id)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    A dual feasible function maps lengths so that any set of items that fits in a bin still fits after mapping. The
    mapped total divided by the mapped capacity is therefore a lower bound. This takes the tightest of three families:
    rounding (Fekete and Schepers, 2001), thresholding (Martello and Toth, 1990), and counting (Carlier, Clautiaux
    and Moukrim, 2007).
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    # Append the capacity so that the last column holds its mapped value.
    x = np.append(sizes, capacity)
    steps = np.arange(1, 21)[:, None]
    candidate_thresholds = np.union1d(
        [1, (capacity + 1) // 2], sizes[2 * sizes <= capacity]
    )
    thresholds = candidate_thresholds[:: math.ceil(len(candidate_thresholds) / 256)][
        :, None
    ]

    rounded = np.where(
        x * (steps + 1) % capacity == 0,
        x * steps,
        x * (steps + 1) // capacity * capacity,
    )
    thresholded = np.where(
        x > capacity - thresholds, capacity, np.where(x < thresholds, 0, x)
    )
    items_per_bin = capacity // thresholds
    counted = np.select(
        [2 * x > capacity, 2 * x < capacity],
        [2 * (items_per_bin - (capacity - x) // thresholds), 2 * (x // thresholds)],
        items_per_bin,
    )
    mapped = np.vstack([rounded, thresholded, counted])
    return int((-(-(mapped[:, :-1] @ counts) // mapped[:, -1])).max())


def _rehash_skewed_ties(
    pieces: DataFrame, skew_threshold: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Replace `tie` values shared by more than `skew_threshold` pieces with per-piece hashes to avoid partition skew."""
    hot_keys = checkpoint(
        pieces.groupBy("tie")
        .agg(count("*").alias("n_tied"))
        .filter(col("n_tied") > skew_threshold)
    )
    tiebreaker = when(col("n_tied").isNull(), col("tie")).otherwise(
        xxhash64("piece_key")
    )
    return pieces.join(broadcast_if_small(hot_keys), "tie", "left").select(
        "piece_key", tiebreaker.alias("tie"), "length"
    )


def _repack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by(
        [("length", "descending"), ("tie", "ascending"), ("piece_key", "ascending")]
    )
    lengths = pieces["length"].to_numpy()
    partition = pieces["partition"].to_numpy()
    current_packing = (
        np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1],
        pieces["offset"].to_numpy(),
    )
    bins, offsets = min(
        best_fit_decreasing(lengths, capacity),
        current_packing,
        key=lambda packing: packing[0].max(),
    )

    loads = np.bincount(bins, lengths)
    bound = lower_bound(lengths, capacity)
    # Repack the least-filled sequence even in an optimal partition, or each partition would waste about half a sequence.
    is_candidate = (loads < capacity) & (
        (len(loads) > bound) | (np.arange(len(loads)) == loads.argmin())
    )
    packed_columns = {
        "sequence_id": partition << 32 | bins,
        "offset": offsets,
        "partition": partition,
        "n_sequences": np.full(len(pieces), len(loads)),
        "lower_bound": np.full(len(pieces), bound),
        "offered": is_candidate[bins],
    }
    return pa.table(
        {name: pieces[name] for name in ("piece_key", "tie", "length")} | packed_columns
    )


def _build_certificates(packed: DataFrame, exchange: int) -> DataFrame:
    partition_stats = packed.groupBy("partition", "n_sequences", "lower_bound").agg(
        count("*").alias("n_pieces")
    )
    return partition_stats.select(
        lit(exchange).alias("exchange"),
        "partition",
        "n_pieces",
        "n_sequences",
        "lower_bound",
    )
