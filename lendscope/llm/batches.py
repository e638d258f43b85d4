"""Array helpers for code that runs inside Spark tasks on bounded-size Arrow batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

Built = TypeVar("Built")

_MAX_CHUNKS = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Broadcast `source` and return a getter for `build(source)`, which is computed once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            # A reused worker may still hold objects from an earlier job, since array code rarely triggers GC.
            gc.collect()
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_build


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total item size is at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or 0 for nulls."""
    return pc.binary_length(strings).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two flat arrays: the range index of each value, and the values themselves."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(np.where(run_start_mask(values), indices, 0))


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _FIRST
    values = (values ^ values >> np.uint64(27)) * _SECOND
    return values ^ values >> np.uint64(31)


def hash_words(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the word count of each string."""
    data, offsets = byte_view(strings)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    # True where the bytes on both sides of a position belong to the same word.
    same_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=same_word[1:-1])
    same_word[offsets] = False
    starts = np.flatnonzero(in_word & ~same_word[:-1])
    lengths = np.flatnonzero(in_word & ~same_word[1:]) + 1 - starts

    # Hash words in 8-byte blocks. Most fit in one; for longer words, add in the hashes of the remaining blocks.
    blocks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _STEP
    )
    long_words = np.flatnonzero(lengths > 8)
    range_indices, block_idx = expand_ranges(
        np.ones_like(long_words), (lengths[long_words] - 1) // 8
    )
    word_idx = long_words[range_indices]
    tail = (
        blocks[starts[word_idx] + 8 * block_idx]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix64((tail ^ hashes[word_idx]) + block_idx.view(np.uint64) * _STEP),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def split_at_offsets(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split strings before the bytes at `split_points`. Return the segments and each string's offset into them."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class SegmentCache:
    """Memoizes an expensive function over text segments.

    New entries are appended as Arrow chunks to avoid copying the cache on every batch. When the cache exceeds
    `max_bytes`, it evicts the segments that have had no hits since the previous eviction.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self.compute, self.max_bytes = compute, max_bytes
        self.entries = self._computed(pa.array([], pa.large_binary()))
        self.reused = np.zeros(0, bool)

    def __call__(self, segments: pa.Array) -> pa.Array:
        """Return the function's value for each segment, computing only the cache misses."""
        if self.entries.nbytes > self.max_bytes:
            self.entries = self.entries.filter(self.reused).combine_chunks()
            self.reused = np.zeros(len(self.entries), bool)
        elif self.entries["segment"].num_chunks > _MAX_CHUNKS:
            self.entries = self.entries.combine_chunks()
        # Arrow's allocator would otherwise retain the last batch's working memory, which counts as executor memory.
        pa.default_memory_pool().release_unused()

        encoded = segments.dictionary_encode()
        dict_indices = (
            pc.index_in(self.entries["segment"], value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        is_hit = dict_indices >= 0
        is_miss = np.ones(len(encoded.dictionary), bool)
        is_miss[dict_indices[is_hit]] = False
        cached = self.entries["value"].filter(is_hit)
        new_entries = self._computed(encoded.dictionary.filter(is_miss))
        self.entries = pa.concat_tables([self.entries, new_entries])
        self.reused = np.concatenate(
            [self.reused | is_hit, np.zeros(len(new_entries), bool)]
        )

        row_indices = np.empty(len(is_miss), np.int64)
        row_indices[np.concatenate([dict_indices[is_hit], np.flatnonzero(is_miss)])] = (
            np.arange(len(row_indices))
        )
        return (
            pa.concat_arrays([*cached.chunks, *new_entries["value"].chunks])
            .take(row_indices)
            .take(encoded.indices)
        )

    def _computed(self, segments: pa.Array) -> pa.Table:
        return pa.table({"segment": segments, "value": self.compute(segments)})
