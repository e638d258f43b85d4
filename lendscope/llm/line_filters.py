"""Executor-side candidate filters for the set-similarity join on lines.

Two sets of sizes m and n reach a Jaccard similarity t only if they share at least t / (1 + t) * (m + n) words.
With words sorted in one global order, rarest first, these filters produce no false negatives:

- prefix: the sets share a word among the first m - ceil(t * m) + 1 of each;
- length: n is between t * m and m / t;
- positional: starting at the first shared word, both sets have enough words left to reach the required overlap;
- bitmap: each word flips one bit, and the bitmaps' Hamming distance is at most the allowed symmetric difference size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast

from lendscope.llm.batches import (
    to_binary_array,
    byte_lengths,
    byte_view,
    chunks,
    to_list_array,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
    expand_ranges,
    run_start_mask,
    hash_words,
)
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Lines are identified and ordered by document id (`doc`) and position (`place`).
_LINE_FIELDS = [
    ("doc", "<i8"),
    ("place", "<i8"),
    ("size", "<i4"),
    ("bits_low", "<i8"),
    ("bits_high", "<i8"),
]
# A posting is one word of a line's prefix; `rest` counts the line's remaining words, including this one.
_POSTING_DTYPE = np.dtype([*_LINE_FIELDS, ("word", "<i4"), ("rest", "<i4")])

COUNTS_SCHEMA = "stripe long, counts binary"
LINES_SCHEMA = "digest binary, doc long, place long, size int, bits_low long, bits_high long, prefix binary"
PACKED_POSTINGS_SCHEMA = "cell long, part long, parts long, postings binary"
MATCHES_SCHEMA = (
    "doc long, place long, size int, bits_low long, bits_high long, word int, rest int, part long, parts long, "
    "is_open boolean, partners array<struct<distance: int, doc: long, place: long>>"
)

_NUM_STRIPES = 64
_HASH_BITS, _LEVEL_BITS = 40, 8
_POSTINGS_PER_BATCH = 500_000


def count_words(
    slot_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's words in a fixed-size hash table, split into stripes for parallel aggregation."""
    counts = np.zeros(1 << slot_bits, np.uint32)
    for _, _, lines in _iter_line_batches(batches):
        np.add.at(
            counts, hash_words(lines)[0].view(np.int64) & len(counts) - 1, np.uint32(1)
        )
    if counts.any():
        stripes = [stripe.tobytes() for stripe in np.array_split(counts, _NUM_STRIPES)]
        yield pa.record_batch({"stripe": np.arange(_NUM_STRIPES), "counts": stripes})


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a stripe's partial counts and quantize each total to one byte on a log scale."""
    totals = 0
    for batch in batches:
        for counts in batch["counts"]:
            totals = totals + np.frombuffer(counts.as_buffer(), np.uint32).astype(
                np.float64
            )
    log_counts = np.minimum(5 * np.log2(1 + totals), 255).astype(np.uint8)
    yield pa.record_batch(
        {"stripe": batch["stripe"][:1], "counts": [log_counts.tobytes()]}
    )


def sketch_lines(
    rarity: Broadcast, t: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a sketch of each non-blank line: its text digest and the size, bitmap and prefix of its word set."""
    log_counts = rarity.value
    for doc_ids, positions, lines in _iter_line_batches(batches):
        hashes, n_words = hash_words(lines)
        hashes = hashes.view(np.int64) & (1 << _HASH_BITS) - 1
        # A single sort on a packed key orders by line, rarity and word, making a line's duplicate words adjacent.
        ranks = (
            np.repeat(np.arange(len(lines)) << _LEVEL_BITS, n_words)
            | log_counts[hashes & len(log_counts) - 1]
        )
        keys = np.sort(ranks << _HASH_BITS | hashes)
        keys = keys[run_start_mask(keys)]
        line_starts = np.flatnonzero(run_start_mask(keys >> _HASH_BITS + _LEVEL_BITS))
        sizes = np.diff(line_starts, append=len(keys))

        bit_masks = 1 << (keys & 63)
        bits_high = np.bitwise_xor.reduceat(bit_masks * (keys >> 6 & 1), line_starts)
        prefix_sizes = sizes - _multiply_ceil(sizes, t) + 1
        prefixes = (
            keys[expand_ranges(line_starts, prefix_sizes)[1]] >> _HASH_BITS - 32
        ).astype("<i4")
        has_words = n_words > 0
        sketches = {
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, lines.filter(has_words).to_numpy(False)),
                pa.binary(),
            ),
            "doc": doc_ids[has_words],
            "place": positions[has_words],
            "size": sizes.astype(np.int32),
            "bits_low": np.bitwise_xor.reduceat(bit_masks, line_starts) ^ bits_high,
            "bits_high": bits_high,
            "prefix": to_binary_array(
                prefixes, 4 * lengths_to_offsets(prefix_sizes)
            ).cast(pa.binary()),
        }
        yield pa.record_batch(sketches)


def count_postings(
    n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the prefix words in each cell (hash bucket)."""
    for batch in batches:
        cells, counts = np.unique(
            byte_view(batch["prefix"])[0].view("<i4") % n_cells, return_counts=True
        )
        yield pa.record_batch({"cell": cells.astype(np.int64), "postings": counts})


def pack_postings(
    n_cells: int, parts: Mapping[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack postings into one binary value per cell and part, which shuffles much faster than one row per posting."""
    buffer = []
    for batch in batches:
        data, offsets = byte_view(batch["prefix"])
        line_indices, word_positions = expand_ranges(
            np.zeros(len(batch), np.int64), np.diff(offsets) // 4
        )
        postings = np.empty(len(line_indices), _POSTING_DTYPE)
        for name, _ in _LINE_FIELDS:
            postings[name] = batch[name].to_numpy()[line_indices]
        postings["word"], postings["rest"] = (
            data.view("<i4"),
            postings["size"] - word_positions,
        )
        buffer.append(postings)
        if sum(map(len, buffer)) >= _POSTINGS_PER_BATCH:
            yield _pack_postings(np.concatenate(buffer), n_cells, parts)
            buffer = []
    if buffer:
        yield _pack_postings(np.concatenate(buffer), n_cells, parts)


def match_postings(t: Fraction, n_partners: int, packs: pa.Table) -> pa.Table:
    """Search one part of a cell for earlier lines that pass all filters.

    Each posting collects at most `n_partners` candidates, which keeps the work linear in large near-duplicate clusters.
    Postings that reach the limit or belong to a split cell are flagged `is_open`, as their candidates may be incomplete.
    Returns the postings that have candidates, are open, or fall within an open posting's search range.
    """
    postings = byte_view(packs["postings"].combine_chunks())[0].view(_POSTING_DTYPE)
    keys = postings["word"].astype(np.int64) << 32 | postings["size"]
    order = np.argsort(keys)
    keys, columns = keys[order], {
        name: postings[name][order] for name in _POSTING_DTYPE.names
    }
    sizes = columns["size"].astype(np.int64)
    suffix_sizes = columns["rest"].astype(np.int64)
    # Sorted by word and size, the candidates allowed by the length filter and the probe's position are contiguous.
    max_sizes = np.minimum(
        _multiply_floor(sizes, 1 / t), _multiply_floor(suffix_sizes, 1 + 1 / t) - sizes
    )
    starts = np.searchsorted(keys, keys - sizes + _multiply_ceil(sizes, t))
    ends = np.searchsorted(keys, keys - sizes + np.minimum(max_sizes, 2**31), "right")

    n_found = np.zeros(len(keys), np.int64)
    pairs = [np.empty((3, 0), np.int64)]
    active = np.flatnonzero(ends > starts)
    offset = 0
    stride = 32
    while len(active):
        widths = np.minimum(ends[active] - starts[active] - offset, stride)
        for chunk in chunks(widths, 1 << 18):
            probe_indices, candidate_indices = expand_ranges(
                starts[active[chunk]] + offset, widths[chunk]
            )
            new_pairs = _filter_candidate_pairs(
                columns, t, active[chunk][probe_indices], candidate_indices
            )
            new_pairs = new_pairs[
                :, n_found[new_pairs[0]] + positions_in_runs(new_pairs[0]) < n_partners
            ]
            np.add.at(n_found, new_pairs[0], 1)
            pairs.append(new_pairs)
        offset, stride = offset + stride, 2 * stride
        active = active[
            (n_found[active] < n_partners) & (starts[active] + offset < ends[active])
        ]

    is_open = (n_found == n_partners) | (packs["parts"][0].as_py() > 1)
    start_counts, end_counts = (
        np.bincount(bound[is_open], minlength=len(keys) + 1) for bound in (starts, ends)
    )
    output_indices = np.flatnonzero(
        (n_found > 0) | is_open | (np.cumsum(start_counts - end_counts)[:-1] > 0)
    )
    pairs = np.hstack(pairs)
    _, candidate_indices, distances = pairs[:, np.argsort(pairs[0], kind="stable")]
    candidates = pa.StructArray.from_arrays(
        [
            distances.astype(np.int32),
            columns["doc"][candidate_indices],
            columns["place"][candidate_indices],
        ],
        ["distance", "doc", "place"],
    )
    return pa.table(
        {name: values[output_indices] for name, values in columns.items()}
        | {
            name: pa.repeat(packs[name][0], len(output_indices))
            for name in ("part", "parts")
        }
        | {
            "is_open": is_open[output_indices],
            "partners": to_list_array(
                candidates, lengths_to_offsets(n_found[output_indices])
            ),
        }
    )


def _filter_candidate_pairs(
    columns: Mapping[str, np.ndarray], t: Fraction, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the pairs that pass the filters and where line `b` precedes line `a`, with their bitmap Hamming distances."""
    doc_ids, positions, sizes, suffix_sizes = (
        columns[name] for name in ("doc", "place", "size", "rest")
    )
    distance = np.bitwise_count(
        (columns["bits_low"][a] ^ columns["bits_low"][b]).view(np.uint64)
    )
    distance += np.bitwise_count(
        (columns["bits_high"][a] ^ columns["bits_high"][b]).view(np.uint64)
    )
    total_size = sizes[a].astype(np.int64) + sizes[b]
    min_overlap = _multiply_ceil(total_size, t / (1 + t))
    bitmap_matches = np.flatnonzero(distance <= total_size - 2 * min_overlap)
    a = a[bitmap_matches]
    b = b[bitmap_matches]
    distance = distance[bitmap_matches]
    min_overlap = min_overlap[bitmap_matches]
    is_earlier = (doc_ids[b] < doc_ids[a]) | (doc_ids[b] == doc_ids[a]) & (
        positions[b] < positions[a]
    )
    return np.stack([a, b, distance])[
        :, is_earlier & (np.minimum(suffix_sizes[a], suffix_sizes[b]) >= min_overlap)
    ]


def _pack_postings(
    postings: np.ndarray, n_cells: int, parts_by_cell: Mapping[int, int]
) -> pa.RecordBatch:
    cells = postings["word"].astype(np.int64) % n_cells
    skewed_indices = pc.index_in(
        cells, value_set=pa.array(list(parts_by_cell), pa.int64())
    )
    parts = (
        pa.array(list(parts_by_cell.values()), pa.int64())
        .take(skewed_indices)
        .fill_null(1)
        .to_numpy()
    )
    part_ids = (
        mix64(
            mix64(postings["doc"].view(np.uint64)) + postings["place"].view(np.uint64)
        ).view(np.int64)
        % parts
    )
    order = np.argsort(part_ids * n_cells + cells)
    group_starts = np.flatnonzero(
        run_start_mask(cells[order]) | run_start_mask(part_ids[order])
    )
    packed = to_binary_array(
        postings.take(order).view(np.uint8),
        _POSTING_DTYPE.itemsize * np.append(group_starts, len(order)),
    )
    group_columns = {"cell": cells, "part": part_ids, "parts": parts}
    return pa.record_batch(
        {name: values[order[group_starts]] for name, values in group_columns.items()}
        | {"postings": packed.cast(pa.binary())}
    )


def _iter_line_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield document ids, positions and line texts in chunks small enough for line indices to fit in the sort keys."""
    for batch in batches:
        lines_by_doc = pc.split_pattern(
            batch["text"].cast(pa.binary()).fill_null(b""), b"\n"
        )
        row_indices, positions = expand_ranges(
            batch["first_place"].to_numpy(), lines_by_doc.value_lengths().to_numpy()
        )
        doc_ids = batch["doc"].to_numpy()[row_indices]
        lines = lines_by_doc.flatten()
        for chunk in chunks(byte_lengths(lines) + 16, 1 << 19):
            yield doc_ids[chunk], positions[chunk], lines[chunk]


def _multiply_floor(numbers: np.ndarray, factor: Fraction) -> np.ndarray:
    return numbers * factor.numerator // factor.denominator


def _multiply_ceil(numbers: np.ndarray, factor: Fraction) -> np.ndarray:
    return (numbers * factor.numerator + factor.denominator - 1) // factor.denominator
