"""SentencePiece n-best encoding and decoding of full texts.

Each text is split into segments (mostly words) at boundaries that no piece can span. The forward Viterbi pass
runs once per distinct segment. A text's n-best paths can differ from its best path only in the n - 1 segments
with the smallest cost gap between best and second-best path, so the backward A* search is limited to those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, concat, reverse, size
from pyspark.sql.pandas.types import from_arrow_type

from lendscope.llm.batches import (
    SegmentCache,
    to_binary_array,
    byte_lengths,
    byte_view,
    chunks,
    split_at_offsets,
    to_list_array,
    lengths_to_offsets,
    broadcast_with_worker_cache,
)
from lendscope.llm.frames import expand_struct
from lendscope.llm.piece_lattice import COST_UNIT, Lattice, Trie, Vocabulary
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

_IDS_TYPE = pa.list_(pa.int32())
_EDITS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS_TYPE})
)
_ALTERNATIVES_TYPE = pa.list_(pa.struct({"score": pa.float64(), "edits": _EDITS_TYPE}))
_ENCODED_TYPE = pa.struct(
    {"ids": _IDS_TYPE, "score": pa.float64(), "alternatives": _ALTERNATIVES_TYPE}
)
_SEGMENT_TYPE = pa.struct({"ids": _IDS_TYPE, "cost": pa.float64(), "gap": pa.float64()})
_TEXT_BYTES, _LATTICE_BYTES = 3 << 20, 1 << 17


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    n_best: int = 4,
    text_col: str = "text",
    postprocess: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add the best segmentation's `ids` and `score` (log-probability), and the next best ones as `alternatives`.

    There are `n_best` - 1 alternatives unless the text has fewer, sorted by descending score with deterministic
    tie-breaking. Each is stored as a list of `edits` to the best ids; use `apply_edits` to reconstruct it. The
    model file is read once and broadcast. See `Vocabulary` for scoring details.

    Texts are not normalised and a literal `▁` uses byte fallback, so every segmentation decodes losslessly.
    Null text is treated as empty: no ids, score 0 and no alternatives. Rows are encoded independently.

    `postprocess` transforms the result struct before it is expanded into columns. Calling `decode_pieces` there
    lets Spark run both UDFs in one Python worker. Decoding the output `ids` column instead requires a second
    worker per task and serialises all ids to it.
    """
    get_segmenter = broadcast_with_worker_cache(
        docs.sparkSession, Segmenter, Path(model_path).read_bytes()
    )

    @arrow_udf(from_arrow_type(_ENCODED_TYPE))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(byte_lengths(texts), _TEXT_BYTES):
                yield get_segmenter().encode(texts[chunk], n_best)

    return expand_struct(
        docs, postprocess(encode(text_col)) if postprocess else encode(text_col)
    )


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's ids. Each edit replaces `length` ids at the zero-based `start` with its own."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["length"] + 1, size(acc))
        return concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(reverse(edits), ids, apply_edit)


def decode_pieces(
    spark: SparkSession,
    ids: Column | str,
    model_path: str,
    output_field: str | None = None,
) -> Column:
    """Decode an array of ids to text. A null array decodes to an empty string.

    Control ids are skipped, null or unknown ids decode to the model's unknown marker, and invalid bytes to U+FFFD.
    If `output_field` is set, `ids` must be the struct that `encode_pieces` passes to `postprocess`, and that
    struct is returned with the decoded text added under this name.
    """
    get_vocabulary = broadcast_with_worker_cache(
        spark, Vocabulary, Path(model_path).read_bytes()
    )
    fields = (
        [*_ENCODED_TYPE, pa.field(output_field, pa.string())] if output_field else []
    )

    @arrow_udf(from_arrow_type(pa.struct(fields) if output_field else pa.string()))
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_arrays = batch.field("ids") if output_field else batch
            for chunk in chunks(
                id_arrays.value_lengths().fill_null(0).to_numpy(), 1 << 18
            ):
                texts = _decode(get_vocabulary(), id_arrays[chunk])
                yield (
                    pa.StructArray.from_arrays(
                        [*batch[chunk].flatten(), texts], fields=fields
                    )
                    if output_field
                    else texts
                )

    return decode(ids)


class Segmenter:
    """Encodes batches of texts, caching the best path for each segment."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self.trie = Trie(self.vocabulary)
        self.best_paths = SegmentCache(self._best_paths)

    def encode(self, texts: pa.Array, n_best: int) -> pa.Array:
        segments, text_offsets = self._segments(texts)
        ids, costs, gaps = self.best_paths(segments).flatten()
        text_costs = np.diff(
            lengths_to_offsets(costs.to_numpy().astype(np.int64))[text_offsets]
        )
        alternatives = pa.array(
            self._alternatives(segments, text_offsets, ids, gaps, text_costs, n_best),
            _ALTERNATIVES_TYPE,
        )
        columns = [
            to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets]),
            -text_costs * COST_UNIT,
            alternatives,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_ENCODED_TYPE))

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = byte_view(texts)
        if self.vocabulary.prefix:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(non_empty)
        can_join = self.trie.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return split_at_offsets(data, offsets, np.flatnonzero(~can_join) + 1)

    def _best_paths(self, segments: pa.Array) -> pa.Array:
        results = [pa.array([], _SEGMENT_TYPE)]
        for chunk in chunks(byte_lengths(segments), _LATTICE_BYTES):
            lattice = Lattice(self.vocabulary, self.trie, segments[chunk])
            columns = [
                to_list_array(*lattice.best_paths()),
                lattice.costs,
                lattice.gaps,
            ]
            results.append(
                pa.StructArray.from_arrays(columns, fields=list(_SEGMENT_TYPE))
            )
        return pa.concat_arrays(results)

    def _alternatives(
        self,
        segments: pa.Array,
        text_offsets: np.ndarray,
        ids: pa.Array,
        gaps: pa.Array,
        costs: np.ndarray,
        n_best: int,
    ) -> Iterator[list[tuple]]:
        id_offsets = ids.offsets.to_numpy()
        candidates = _smallest_gap_indices(gaps.to_numpy(), text_offsets, n_best - 1)
        chain_offsets = np.searchsorted(candidates, text_offsets)
        n_best_paths = Lattice(
            self.vocabulary, self.trie, segments.take(candidates)
        ).n_best(chain_offsets, n_best)
        starts = id_offsets[candidates] - np.repeat(
            id_offsets[text_offsets[:-1]], np.diff(chain_offsets)
        )
        best_by_segment = list(
            zip(starts.tolist(), ids.take(candidates).to_pylist(), strict=True)
        )

        for paths, (lo, hi), cost in zip(
            n_best_paths, pairwise(chain_offsets.tolist()), costs.tolist(), strict=True
        ):
            best = best_by_segment[lo:hi]
            alternatives = []
            for path_cost, path in paths:
                edits = [
                    (start, len(old), new)
                    for (start, old), new in zip(best, path, strict=True)
                    if new != old
                ]
                if edits:
                    alternatives.append(
                        (-(cost + path_cost - paths[0][0]) * COST_UNIT, edits)
                    )
            yield alternatives[: n_best - 1]


def _smallest_gap_indices(
    gaps: np.ndarray, text_offsets: np.ndarray, n: int
) -> np.ndarray:
    """Return the sorted indices of each text's `n` smallest-gap segments, breaking ties by lowest index."""
    sizes = np.diff(text_offsets)
    starts = text_offsets[:-1][sizes > 0]
    sizes = sizes[sizes > 0]
    # Clamp the gaps so that infinity can be the sentinel for selected segments.
    gaps = np.minimum(gaps, np.finfo(float).max)
    for _ in range(min(n, sizes.max(initial=0))):
        min_indices = np.flatnonzero(
            gaps == np.repeat(np.minimum.reduceat(gaps, starts), sizes)
        )
        gaps[min_indices[np.searchsorted(min_indices, starts)]] = np.inf
    return np.flatnonzero(np.isinf(gaps))


def _decode(vocabulary: Vocabulary, id_arrays: pa.Array) -> pa.Array:
    ids = id_arrays.flatten().fill_null(-1).to_numpy()
    in_vocab = (ids >= 0) & (ids < len(vocabulary.surfaces))
    data, offsets = byte_view(
        vocabulary.surfaces.take(np.where(in_vocab, ids, vocabulary.unknown_id))
    )
    texts = to_binary_array(
        data,
        offsets[lengths_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy())],
    ).to_pylist()
    return pa.array(
        [
            text.removeprefix(vocabulary.prefix).decode(errors="replace")
            for text in texts
        ],
        pa.string(),
    )
