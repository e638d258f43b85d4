"""Find passages duplicated across pages using a suffix array over their concatenated words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendscope.llm.batches import (
    mix64,
    lengths_to_offsets,
    expand_ranges,
    run_start_mask,
    hash_words,
)
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)


class TokenStream:
    """A flat array of word hashes for a batch of pages, with a separator token before and after every block.

    A *passage* is `passage_tokens` consecutive tokens from one page. Any longer repeat is fully covered by
    overlapping repeated passages. Passages are identified by fingerprints that are stable across streams.
    """

    def __init__(
        self,
        block_texts: pa.Array,
        blocks_per_row: np.ndarray,
        page_keys: np.ndarray,
        passage_tokens: int,
    ):
        hashes, self.block_words = hash_words(block_texts)
        block_rows = np.repeat(np.arange(len(page_keys)), blocks_per_row)
        # Each row starts with a separator and each block ends with one. Separator tokens are left as zero.
        pad_lengths = np.maximum(passage_tokens - 2 - self.block_words, 0)
        block_offsets = lengths_to_offsets(self.block_words + pad_lengths + 1)
        block_starts = block_offsets[:-1] + block_rows + 1
        row_lengths = np.diff(block_offsets[lengths_to_offsets(blocks_per_row)]) + 1
        self.word_places = expand_ranges(block_starts, self.block_words)[1]
        self.tokens = np.zeros(row_lengths.sum() + passage_tokens, np.uint64)
        self.tokens[self.word_places] = hashes
        # Pad short blocks, such as "Share this", to a full passage with a token derived from their word hashes.
        pad_blocks, pad_positions = expand_ranges(
            block_starts + self.block_words, pad_lengths
        )
        self.tokens[pad_positions] = mix64(
            np.add.reduceat(hashes, lengths_to_offsets(self.block_words)[:-1])
        )[pad_blocks]

        unique_keys, page_indices = np.unique(page_keys, return_inverse=True)
        self.n_pages = len(unique_keys)
        self.pages = np.repeat(page_indices.astype(np.int32), row_lengths)
        self.passage_tokens = passage_tokens
        self.starts = expand_ranges(
            lengths_to_offsets(row_lengths)[:-1],
            np.maximum(row_lengths - passage_tokens + 1, 0),
        )[1]

    def shared_passages(self, min_pages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints and page counts of passages found on at least `min_pages` distinct pages."""
        starts, page_counts = self.shared_starts(min_pages)
        return self.fingerprints(starts), page_counts

    def shared_starts(self, min_pages: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `shared_passages`, but return one start position per passage instead of its fingerprint."""
        suffixes, intervals = self._suffix_intervals(min_pages)
        page_counts = self._count_pages(
            suffixes, intervals, intervals.max(initial=-1) + 1
        )
        is_representative = run_start_mask(intervals) & (
            page_counts[intervals] >= min_pages
        )
        return suffixes[is_representative], page_counts[intervals[is_representative]]

    def pages_with(self, passages: np.ndarray) -> np.ndarray:
        """Count the distinct pages that contain each of the given passages."""
        return self._count_pages(*self._find(passages), len(passages))

    def word_spread(self, passages: np.ndarray, page_counts: np.ndarray) -> np.ndarray:
        """Return, for each word, the maximum page count of the passages covering it, or 1 if there are none."""
        starts, passage_indices = self._find(passages)
        max_counts = np.ones(len(self.tokens), np.int64)
        for offset in range(self.passage_tokens):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], page_counts[passage_indices]
            )
        return max_counts[self.word_places]

    def _suffix_intervals(self, min_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and interval ids that group suffixes starting with the same passage.

        Uses prefix doubling (Manber and Myers, 1993), stopping at the passage length. Intervals can only shrink
        in later rounds, so those smaller than `min_size` are pruned immediately.
        """
        suffixes = np.arange(len(self.pages))
        keys = self.tokens[: len(self.pages)]
        depth = 1
        while True:
            order = np.argsort(keys)
            intervals = np.cumsum(run_start_mask(keys[order]))
            meets_min_size = np.bincount(intervals)[intervals] >= min_size
            suffixes = suffixes[order[meets_min_size]]
            intervals = intervals[meets_min_size]
            if depth == self.passage_tokens:
                within_page = np.isin(suffixes, self.starts, kind="table")
                return suffixes[within_page], intervals[within_page]
            ranks = np.zeros(len(self.tokens), np.int32)
            step = min(depth, self.passage_tokens - depth)
            ranks[suffixes] = intervals
            suffixes = np.flatnonzero((ranks[:-step] > 0) & (ranks[step:] > 0))
            keys = ranks[suffixes].astype(np.int64) << 32 | ranks[suffixes + step]
            depth = depth + step

    def fingerprints(self, starts: np.ndarray) -> np.ndarray:
        """Compute the fingerprints of the passages at the given start positions."""
        fingerprints = np.zeros(len(starts), np.uint64)
        for offset in range(self.passage_tokens):
            fingerprints *= np.uint64(0x100000001B3)
            fingerprints += self.tokens[offset:][starts]
        return mix64(fingerprints).view(np.int64)

    def _find(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each occurrence's start position and its index in `passages`, which must be distinct."""
        indices = pc.index_in(
            self.fingerprints(self.starts), value_set=pa.array(passages, pa.int64())
        )
        return self.starts[
            indices.is_valid().to_numpy(False)
        ], indices.drop_null().to_numpy().astype(np.int64)

    def _count_pages(
        self, starts: np.ndarray, labels: np.ndarray, n_labels: int
    ) -> np.ndarray:
        pairs = np.sort(labels << 32 | self.pages[starts])
        return np.bincount(pairs[run_start_mask(pairs)] >> 32, minlength=n_labels)
