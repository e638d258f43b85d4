"""Batch text encoding with the Hugging Face `tokenizers` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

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
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BYTES_PER_BATCH = 6 << 20
_WORDS_PER_CALL = 128
# In UTF-8, every whitespace character starts with either a byte <= 0x20 or one of these lead bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PUNCTUATION = b".,;:!?"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return an encoder getter for use in tasks. The tokenizer file is broadcast, so executors need no local copy."""
    return broadcast_with_worker_cache(
        spark, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


class Encoder:
    """Encodes full texts to the same ids as `tokenizers`, without adding special tokens, truncating or padding.

    Byte-level BPE never merges across the space before a word, or between a letter and trailing punctuation.
    Texts are split at those boundaries so that each distinct word is encoded once and cached. Other tokenizer
    types fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.starts_word = np.arange(256) > 0x20
        self.starts_word[_UNICODE_SPACE_LEAD_BYTES] = False
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            self.starts_word[token["content"].encode()[0]] = False
            self.token_bytes[token["id"]] = len(token["content"].encode())
        self.marks = set(_PUNCTUATION).difference(
            *(token["content"].encode() for token in config["added_tokens"])
        )
        self.word_ids = (
            SegmentCache(self._encode_words) if _encodes_word_by_word(config) else None
        )

    def batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        """Slice record batches by the byte size of their `text` column and yield each slice with its token ids."""
        for batch in batches:
            for chunk in chunks(byte_lengths(batch["text"]), _BYTES_PER_BATCH):
                yield batch[chunk], self.encode(batch["text"][chunk])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Null text is treated as empty."""
        if self.word_ids is None:
            return pa.array(
                self._library_ids(texts.fill_null("")), pa.list_(pa.int32())
            )
        data, offsets = byte_view(texts)
        splits = np.concatenate(
            [
                self._word_starts(data, offsets),
                *(_find_punctuation_after_letters(data, punct) for punct in self.marks),
            ]
        )
        segments, text_offsets = split_at_offsets(data, offsets, splits)
        ids = self.word_ids(segments)
        return to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of spaces that are guaranteed to precede a word in the same string."""
        is_space = np.append(data == 0x20, False)
        is_space[offsets - 1] = False
        space_positions = np.flatnonzero(is_space)
        return space_positions[self.starts_word[data[space_positions + 1]]]

    def _encode_words(self, segments: pa.Array) -> pa.Array:
        """Encode words in concatenated runs to amortise call overhead, then split the ids by token byte length."""
        data, offsets = byte_view(segments)
        is_run_start = ~np.isin(offsets, self._word_starts(data, offsets), kind="table")
        is_run_start[::_WORDS_PER_CALL] = True
        runs = to_binary_array(data, offsets[is_run_start]).cast(pa.large_string())
        ids = np.fromiter(chain.from_iterable(self._library_ids(runs)), np.int32)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    def _library_ids(self, texts: pa.Array) -> Iterator[list[int]]:
        # Encode one text per call so the tokenizer does not parallelise beyond this task's core.
        for text in texts.to_pylist():
            yield self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


def append_end_id(ids: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each text's ids and return the flattened ids with per-text offsets."""
    lengths = ids.value_lengths().to_numpy()
    return np.insert(
        ids.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], end_id
    ), lengths_to_offsets(lengths + 1)


def _find_punctuation_after_letters(data: np.ndarray, punct: int) -> np.ndarray:
    """Return the positions where the byte `punct` directly follows an ASCII letter."""
    prev_positions = np.flatnonzero(data[1:] == punct)
    lowercased = data[prev_positions] | 0x20
    return prev_positions[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1


def _encodes_word_by_word(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type"), config["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
