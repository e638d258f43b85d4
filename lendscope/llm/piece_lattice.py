"""Lattice of all tokenizations of text segments into vocabulary pieces, with Viterbi and n-best search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lendscope.llm.batches import byte_view, lengths_to_offsets
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Costs are negative log-probabilities quantized to integer counts of this unit, so sums are exact in any order.
COST_UNIT = 1e-6
# A fallback byte costs this much more than the least likely piece, matching SentencePiece's unknown-character penalty.
_BYTE_PENALTY = 10.0
# Order partial paths by total cost, breaking ties in favor of the path closest to completion.
_PRIORITY_KEY = itemgetter(0, 1)


class Vocabulary:
    """The byte sequences and costs of the pieces in a SentencePiece model with byte fallback.

    Unigram scores are already log-probabilities. BPE scores are only ranks, so they are converted to
    log-probabilities using Zipf's law.
    """

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.pieces = [
            i
            for i in ids
            if not any(is_special(i) for is_special in special_token_checks)
        ]
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not processor.is_byte(int(self.byte_ids[0])):
            raise ValueError(
                "the model has no byte fallback, so it cannot encode every text"
            )
        self.prefix = b" " if processor.normalize("a") != "a" else b""

        surfaces = [
            processor.decode([i]).encode() if processor.is_unknown(i) else b""
            for i in ids
        ]
        for i in self.pieces:
            surfaces[i] = processor.id_to_piece(i).replace("▁", " ").encode()
        for byte, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.unknown_id = processor.unk_id()

        scores = np.array(processor.get_score(self.pieces))
        if (scores == scores.round()).all():
            ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
            scores = -np.log(ranks * math.fsum(1 / ranks))
        # The last entry is the cost of the sentinel id -1, which means no piece.
        self.costs = np.full(len(ids) + 1, np.inf)
        self.costs[self.pieces] = np.round(-scores / COST_UNIT)
        self.costs[self.byte_ids] = np.round((_BYTE_PENALTY - scores.min()) / COST_UNIT)


class Trie:
    """Byte-level trie of vocabulary pieces, stored in arrays for vectorized traversal from every text position."""

    def __init__(self, vocabulary: Vocabulary):
        surfaces = vocabulary.surfaces.take(vocabulary.pieces).to_pylist()
        prefixes = sorted(
            {surface[:end] for surface in surfaces for end in range(len(surface) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[surface] for surface in surfaces]] = vocabulary.pieces

        # Each node's row of children spans only its minimum to maximum byte label, and rows are stored contiguously.
        self.parents = np.array(
            [-1] + [nodes[prefix[:-1]] for prefix in prefixes[1:]], np.int32
        )
        labels = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_labels = np.full(len(nodes), 255)
        max_labels = np.full(len(nodes), -1)
        np.minimum.at(min_labels, self.parents[1:], labels)
        np.maximum.at(max_labels, self.parents[1:], labels)
        row_offsets = 256 + lengths_to_offsets(
            np.maximum(max_labels - min_labels + 1, 0)
        )
        self.bases = row_offsets[:-1] - min_labels
        self.children = np.zeros(row_offsets[-1] + 256, np.int32)
        self.children[self.bases[self.parents[1:]] + labels] = np.arange(1, len(nodes))

        # Mark byte pairs that occur within a piece. Every tokenization has a boundary between the bytes of any other pair.
        self.joins = np.zeros(1 << 16, bool)
        self.joins[
            [a << 8 | b for surface in surfaces for a, b in pairwise(surface)]
        ] = True
        self.joins.reshape(256, 256)[:, 0x80:0xC0] = True

    def step(
        self, nodes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's child for the given byte label, and a mask of which children exist."""
        children = self.children[self.bases[nodes] + labels]
        return children, self.parents[children] == nodes


class Lattice:
    """The candidate pieces in a batch of segments, with a forward Viterbi pass vectorized across the batch.

    `ending[d, i]` is the id of the piece of d + 1 bytes ending at byte i, or -1. `forward[i]` is the minimum cost
    from the segment start through byte i. `costs` holds each segment's best path cost, and `gaps` the cost
    difference to its second-best path.
    """

    def __init__(self, vocabulary: Vocabulary, trie: Trie, segments: pa.Array):
        self.piece_costs = vocabulary.costs
        data, self.offsets = byte_view(segments)
        self.lengths = np.diff(self.offsets)
        self.ending = self._match(trie, data)
        self._add_byte_fallback(data, vocabulary.byte_ids)
        self.forward, second_best, self.last_piece = self._viterbi(len(data))
        self.costs = self.forward[self.offsets[1:] - 1]
        self.gaps = second_best[self.offsets[1:] - 1] - self.costs

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of each segment's best path, and the segment offsets into that array."""
        ids = np.full(len(self.forward), -1, np.int32)
        pos = self.offsets[1:] - 1
        starts = self.offsets[:-1]
        while len(pos):
            ids[pos] = self.ending[self.last_piece[pos], pos]
            pos = pos - self.last_piece[pos] - 1
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        return ids[ids >= 0], lengths_to_offsets(ids >= 0)[self.offsets]

    def n_best(
        self, chain_offsets: np.ndarray, n: int
    ) -> Iterator[list[tuple[float, list[list[int]]]]]:
        """Yield the `n` lowest-cost paths through each chain of segments, as (cost, token ids per segment).

        Consecutive `chain_offsets` delimit a chain. The search is backward A* with the forward cost as an exact
        heuristic, so paths complete in cost order and the agenda can be pruned to the number of paths still needed.
        """
        cumulative_costs = np.concatenate([[0], np.cumsum(self.costs)])
        forward = [
            0.0,
            *(self.forward + np.repeat(cumulative_costs[:-1], self.lengths)).tolist(),
        ]
        end_positions, depths = np.nonzero(self.ending.T >= 0)
        ids = self.ending[depths, end_positions]
        edges = list(
            zip(
                (end_positions - depths).tolist(),
                ids.tolist(),
                self.piece_costs[ids].tolist(),
                strict=True,
            )
        )
        edge_offsets = np.searchsorted(end_positions, np.arange(len(forward))).tolist()
        offsets = self.offsets.tolist()

        for chain_start, chain_end in pairwise(chain_offsets.tolist()):
            paths = []
            agenda = [(0.0, offsets[chain_end], 0.0, None)]
            while agenda and len(paths) < n:
                _, pos, cost, tail = agenda.pop(0)
                if pos == offsets[chain_start]:
                    paths.append(
                        (
                            cost,
                            _split_by_segment(
                                tail, offsets[chain_start + 1 : chain_end + 1]
                            ),
                        )
                    )
                    continue
                for start, piece_id, piece_cost in edges[
                    edge_offsets[pos - 1] : edge_offsets[pos]
                ]:
                    agenda.append(
                        (
                            forward[start] + piece_cost + cost,
                            start,
                            piece_cost + cost,
                            (piece_id, pos, tail),
                        )
                    )
                agenda.sort(key=_PRIORITY_KEY)
                del agenda[n - len(paths) :]
            yield paths

    def _match(self, trie: Trie, data: np.ndarray) -> np.ndarray:
        has_next = np.ones(len(data), bool)
        has_next[self.offsets[1:] - 1] = False
        rows = []
        pos = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(pos) or not rows:
            nodes, exists = trie.step(nodes, data[pos])
            pos, nodes = pos[exists], nodes[exists]
            rows.append(np.full(len(data), -1, np.int32))
            rows[-1][pos] = trie.piece_at[nodes]
            pos, nodes = pos[has_next[pos]] + 1, nodes[has_next[pos]]
        return np.stack(rows)

    def _add_byte_fallback(self, data: np.ndarray, byte_ids: np.ndarray) -> None:
        """Add byte fallback edges for characters that have no single-character piece in the vocabulary."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_lengths = np.diff(char_starts, append=len(data))
        depths = np.minimum(char_lengths, len(self.ending))
        is_unknown = np.repeat(
            (char_lengths > depths)
            | (self.ending[depths - 1, char_starts + char_lengths - 1] < 0),
            char_lengths,
        )
        self.ending[0, is_unknown] = byte_ids[data[is_unknown]]

    def _viterbi(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        best = np.zeros(n_bytes)
        second_best = np.zeros(n_bytes)
        backpointers = np.zeros(n_bytes, np.int64)
        pos = self.offsets[:-1]
        ends = self.offsets[1:]
        step = 0
        while len(pos):
            depths = np.arange(min(step + 1, len(self.ending)))[:, None]
            piece_costs = self.piece_costs[self.ending[: len(depths), pos]]
            path_costs = piece_costs + best[pos - depths - 1] * (depths < step)
            best_index = path_costs.argmin(axis=0), np.arange(len(pos))
            best[pos], backpointers[pos] = path_costs[best_index], best_index[0]
            # The second-best path either ends with a different piece or extends the second-best prefix with this one.
            path_costs[best_index] = np.where(
                best_index[0] < step,
                piece_costs[best_index] + second_best[pos - best_index[0] - 1],
                np.inf,
            )
            second_best[pos] = path_costs.min(axis=0)
            pos, ends, step = pos[pos + 1 < ends] + 1, ends[pos + 1 < ends], step + 1
        return best, second_best, backpointers


def _split_by_segment(path: tuple | None, segment_ends: list[int]) -> list[list[int]]:
    segments = [[] for _ in segment_ends]
    for ids, end in zip(segments, segment_ends, strict=True):
        pos = None
        while pos != end:
            piece_id, pos, path = path
            ids.append(piece_id)
    return segments
