"""Extract the main text of web pages by detecting content repeated across pages of the same host.

A suffix array over a host's pages finds passages (token n-grams) shared by many pages. Blocks covered by these
passages are boilerplate, while runs of unique text locate the article. Markup resolves the cases that repetition
alone gets wrong: reader comments are unique, and a paragraph quoted by a few articles is not.

Large hosts are split into shards, each with its own suffix array, but passage counts remain exact. Shards first
compare only hash *slots*, a few bits of each passage fingerprint. A passage with no slot collision cannot occur in
another shard, which prunes most passages. The rest are counted per shard and aggregated by full fingerprint, and
the totals for a repeated passage are sent back only to the shards that contain it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from lendscope.llm.batches import (
    byte_lengths,
    chunks,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from lendscope.llm.compact import (
    pack_blocks,
    pack_numbers,
    unpack_blocks,
    unpack_numbers,
)
from lendscope.llm.frames import repeat_rows, scratch, checkpoint_to_parquet
from lendscope.llm.page_blocks import Block, classify_tag, extract_blocks
from lendscope.llm.suffix_array import TokenStream
from lendscope.operators.hot_keys import broadcast_if_small
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_SHARD = ["host", "shard"]
_BUCKET = ["host", "bucket"]
# Identical rows are deduplicated before sharding if they would fill more than this fraction of a shard.
_SKEW_FRACTION = 1 / 8
_PARSED_PAGE_TYPE = pa.struct({"blocks": pa.binary(), "styles": pa.list_(pa.int64())})
# There is roughly one passage per word, so passages are shuffled as packed lists rather than individual rows.
_ORIGIN_FIELDS = {"host": pa.string(), "shard": pa.int64(), "layout": pa.int64()}
_SLOTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "slots": pa.binary(),
    }
)
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    _ORIGIN_FIELDS
    | {"bucket": pa.int64(), "passages": pa.list_(pa.int64()), "counts": pa.binary()}
)
_TOTAL_COUNTS_SCHEMA = pa.schema(_ORIGIN_FIELDS | {"counts": pa.binary()})
# A bucket holds about as many passages as a shard, giving a load factor of a few percent.
_SLOT_BITS = 24
# Sentinel fingerprint counted once for every page, so its totals are the page counts of the host and the layout.
_EVERY_PAGE = 1


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying a passage of `passage_tokens` tokens (words and block ends) as boilerplate.

    A passage is *repeated* if it occurs on at least `min_pages` pages of its host, regardless of host size. It is
    part of the *template* if it occurs on at least `template_pages` pages and a `template_share` fraction of pages,
    counted over either the host or the page's *layout*. Pages share a layout if their blocks, excluding those marked
    up as boilerplate, have the same set of container styles. A block is classified by the majority of its words.
    """

    passage_tokens: int = 6
    min_pages: int = 2
    template_pages: int = 5
    template_share: float = 0.6

    @property
    def repeated_from(self) -> int:
        return max(2, self.min_pages)

    def template_from(self, n_pages: int) -> int:
        return max(
            self.repeated_from,
            self.template_pages,
            math.ceil(self.template_share * n_pages),
        )


class _ScoredBlock(NamedTuple):
    """A block and its `weight`: its word count, with each word divided by the number of pages that share it."""

    block: Block
    weight: float
    is_repeated: bool
    is_template: bool

    @property
    def is_unique(self) -> bool:
        return not (self.is_repeated or self.block.is_links or self.block.is_furniture)


def extract_main_text(
    pages: DataFrame,
    repetition: BoilerplateConfig = BoilerplateConfig(),
    shard_pages: int = 1000,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and block counts for each input row of `page_id`, `url` and `html`.

    `text` is the retained blocks in document order, joined by newlines. Out of `n_blocks` blocks, `n_repeated` are
    repeated within the host and `n_kept` are retained. Blocks marked up as menus, ads, comments or similar are
    always dropped.

    The *body* is the marked-up article with the most unique text, falling back to the container with the most. Only
    template blocks are removed from it, and those are retained if no paragraph would remain. A marked-up article
    is extended with a unique heading directly above it. Any other body is extended with runs of unique blocks that
    are adjacent to it or share its style.

    Null or empty HTML produces empty text. Pages without a host are not compared with other pages. Duplicate rows
    count as one page. `shard_pages` and `shard_bytes` are approximate limits on the pages and HTML bytes per shard;
    neither affects the result.
    """
    host = coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias(
        "host"
    )
    keyed_pages = pages.select(
        "page_id",
        "url",
        "html",
        host,
        xxhash64("page_id", "url", "html").alias("page_key"),
    )
    large_hosts, hot_keys = _find_skewed_groups(keyed_pages, shard_pages, shard_bytes)
    if hot_keys.isEmpty():
        return _extract_sharded_texts(keyed_pages, large_hosts, repetition).drop(
            "page_key"
        )

    hot_keys = broadcast_if_small(hot_keys)
    deduplicated = keyed_pages.join(hot_keys, "page_key", "anti").union(
        keyed_pages.join(hot_keys, "page_key", "semi").distinct()
    )
    texts = (
        _extract_sharded_texts(deduplicated, large_hosts, repetition)
        .join(hot_keys, "page_key", "left")
        .fillna({"copies": 1})
    )
    return repeat_rows(texts, "copies", shard_pages).drop("page_key")


def _find_skewed_groups(
    df: DataFrame, shard_pages: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the hosts that need multiple `shards` and the page keys with enough `copies` to skew a shard."""

    def size_in_shards(n_pages: Column, n_bytes: Column) -> Column:
        return greatest(n_pages / shard_pages, n_bytes / shard_bytes)

    copies, size = col("copies"), col("size")
    is_hot_key = (copies > 1) & (size_in_shards(copies, copies * size) > _SKEW_FRACTION)
    shuffled_copies = when(is_hot_key, 1).otherwise(copies)
    required_shards = ceil(
        size_in_shards(F.sum(shuffled_copies), F.sum(shuffled_copies * size))
    ).alias("shards")
    with scratch(df.sparkSession, "page-sizes") as checkpoint:
        by_page = df.groupBy("host", "page_key", octet_length("html").alias("size"))
        page_stats = checkpoint(by_page.agg(count("*").alias("copies")))
        large_hosts = (
            page_stats.groupBy("host")
            .agg(count("*").alias("host_pages"), required_shards)
            .where("shards > 1")
        )
        hot_keys = page_stats.where(is_hot_key).select("page_key", "copies")
        return checkpoint_to_parquet(large_hosts, "large-hosts"), checkpoint_to_parquet(
            hot_keys, "crowded-pages"
        )


def _extract_sharded_texts(
    df: DataFrame, large_hosts: DataFrame, repetition: BoilerplateConfig
) -> DataFrame:
    """Shard the pages, count repeated passages across each host's shards, and extract the main text."""
    df = df.join(broadcast_if_small(large_hosts), "host", "left").fillna({"shards": 1})
    df = df.withColumns(
        {"shard": pmod("page_key", "shards"), "parsed": _parse_page("html")}
    )
    df = df.withColumns(
        {"blocks": col("parsed.blocks"), "layout": xxhash64("parsed.styles")}
    )
    # All passes below reuse the same exchange, so pages are parsed and shuffled only once.
    shards = df.drop("html", "parsed").groupBy(*_SHARD)

    occupied_slots = shards.applyInArrow(
        lambda shard: _find_occupied_slots(shard, repetition),
        from_arrow_schema(_SLOTS_SCHEMA),
    )
    shared_slots = occupied_slots.groupBy(*_BUCKET).applyInArrow(
        _find_shared_slots, from_arrow_schema(_SLOTS_SCHEMA)
    )
    partial_counts = shards.cogroup(shared_slots.groupBy(*_SHARD)).applyInArrow(
        lambda shard, slots: _count_shard_passages(shard, slots, repetition),
        from_arrow_schema(_PARTIAL_COUNTS_SCHEMA),
    )
    buckets = partial_counts.groupBy(*_BUCKET)
    total_counts = buckets.applyInArrow(
        lambda bucket: _merge_partial_counts(bucket, repetition),
        from_arrow_schema(_TOTAL_COUNTS_SCHEMA),
    )
    return shards.cogroup(total_counts.groupBy(*_SHARD)).applyInArrow(
        lambda shard, totals: _extract_shard_text(shard, totals, repetition),
        "page_key long, page_id long, url string, text string, n_blocks int, n_repeated int, n_kept int",
    )


def _parse_page(html_col: str) -> Column:
    """Parse HTML into packed `blocks` and the distinct `styles` of the blocks not marked up as boilerplate."""

    @arrow_udf(from_arrow_type(_PARSED_PAGE_TYPE))
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = lru_cache(maxsize=4096)(classify_tag)
        compressor = zstandard.ZstdCompressor()

        def parse_page(page: str | None) -> tuple[bytes, list[int]]:
            blocks = extract_blocks(page or "", classify)
            return pack_blocks(blocks, compressor), sorted(
                {block.style for block in blocks if not block.is_furniture}
            )

        for pages in batches:
            for chunk in chunks(byte_lengths(pages), 4 << 20):
                yield pa.array(
                    [parse_page(page) for page in pages[chunk].to_pylist()],
                    _PARSED_PAGE_TYPE,
                )

    return parse(html_col)


def _group_by_layout(table: pa.Table, *sort_cols: str) -> dict[int, pa.Table]:
    if not len(table):
        return {}
    table = table.sort_by([(name, "ascending") for name in ("layout", *sort_cols)])
    layouts = table["layout"].to_numpy()
    bounds = [*np.flatnonzero(run_start_mask(layouts)).tolist(), len(table)]
    return {int(layouts[start]): table[start:end] for start, end in pairwise(bounds)}


def _iter_layout_streams(
    shard: pa.Table, repetition: BoilerplateConfig
) -> Iterator[tuple[pa.Table, TokenStream]]:
    """Yield the pages and token stream for each layout in a shard. Token positions are stable across passes."""
    for group in _group_by_layout(shard, "page_key").values():
        blocks = unpack_blocks(group["blocks"])
        texts = blocks.flatten().field("text")
        page_keys = group["page_key"].to_numpy()
        stream = TokenStream(
            texts,
            blocks.value_lengths().to_numpy(),
            page_keys,
            repetition.passage_tokens,
        )
        yield group.drop_columns("blocks").append_column("blocks", blocks), stream


def _has_sibling_shards(shard: pa.Table) -> bool:
    """Return whether this shard's host has other shards to compare against."""
    return (
        len(shard) > 0
        and shard["shards"][0].as_py() > 1
        and shard["host"][0].as_py() != ""
    )


def _assign_slots(fingerprints: np.ndarray, shard: pa.Table) -> np.ndarray:
    """Map each fingerprint to a bucket (high bits) and slot (low bits), using as many buckets as shards."""
    return (
        fingerprints % shard["shards"][0].as_py() << _SLOT_BITS
        | fingerprints >> 64 - _SLOT_BITS & (1 << _SLOT_BITS) - 1
    )


def _find_occupied_slots(shard: pa.Table, repetition: BoilerplateConfig) -> pa.Table:
    """Return the slots occupied by a shard's passages, grouped by bucket. A slot appears once per layout using it."""
    if not _has_sibling_shards(shard):
        return _SLOTS_SCHEMA.empty_table()
    slots_by_layout = (
        np.sort(_assign_slots(stream.fingerprints(stream.starts), shard))
        for _, stream in _iter_layout_streams(shard, repetition)
    )
    occupied = np.sort(
        np.concatenate([slots[run_start_mask(slots)] for slots in slots_by_layout])
    )
    buckets, slots = np.divmod(occupied, 1 << _SLOT_BITS)
    is_bucket_start = run_start_mask(buckets)
    key_columns = [pa.repeat(shard[name][0], is_bucket_start.sum()) for name in _SHARD]
    return pa.table(
        [
            *key_columns,
            buckets[is_bucket_start],
            pack_numbers(np.cumsum(is_bucket_start) - 1, is_bucket_start.sum(), slots),
        ],
        schema=_SLOTS_SCHEMA,
    )


def _find_shared_slots(bucket: pa.Table) -> pa.Table:
    """Filter each shard's slots to those that occur more than once in the bucket."""
    row_indices, slots = unpack_numbers(bucket["slots"], 1)
    sorted_slots = np.sort(slots)
    is_shared = _is_in(slots, sorted_slots[~run_start_mask(sorted_slots)])
    return bucket.drop_columns("slots").append_column(
        "slots", pack_numbers(row_indices[is_shared], len(bucket), slots[is_shared])
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _count_shard_passages(
    shard: pa.Table, shared_slots: pa.Table, repetition: BoilerplateConfig
) -> pa.Table:
    """Return a shard's partial passage counts, or an empty table if it has no sibling shards."""
    if not _has_sibling_shards(shard):
        return _PARTIAL_COUNTS_SCHEMA.empty_table()
    row_indices, slots = unpack_numbers(shared_slots["slots"], 1)
    slots |= shared_slots["bucket"].to_numpy()[row_indices] << _SLOT_BITS
    return pa.concat_tables(
        _count_layout_passages(*layout_stream, slots)
        for layout_stream in _iter_layout_streams(shard, repetition)
    ).combine_chunks()


def _count_layout_passages(
    group: pa.Table, stream: TokenStream, shared_slots: np.ndarray | None = None
) -> pa.Table:
    """Return a layout group's passages by bucket, each with the 1-based position of one occurrence and a page count.

    If `shared_slots` is given, single-page passages in other slots are pruned, since no other page contains them.
    """
    if not group["host"][0].as_py():
        return _PARTIAL_COUNTS_SCHEMA.empty_table()
    starts, page_counts = stream.shared_starts(1)
    fingerprints = stream.fingerprints(starts)
    if shared_slots is not None:
        may_repeat = (page_counts > 1) | _is_in(
            _assign_slots(fingerprints, group), shared_slots
        )
        fingerprints = fingerprints[may_repeat]
        starts = starts[may_repeat]
        page_counts = page_counts[may_repeat]
    fingerprints, positions, page_counts = np.column_stack(
        [(_EVERY_PAGE, 0, stream.n_pages), (fingerprints, starts + 1, page_counts)]
    )
    buckets, row_indices = np.unique(
        fingerprints % group["shards"][0].as_py(), return_inverse=True
    )
    order = np.argsort(row_indices << 32 | positions)
    key_columns = [pa.repeat(group[name][0], len(buckets)) for name in _ORIGIN_FIELDS]
    counts = pack_numbers(
        row_indices[order], len(buckets), positions[order], page_counts[order]
    )
    return pa.table(
        [
            *key_columns,
            buckets,
            to_list_array(
                fingerprints[order], lengths_to_offsets(np.bincount(row_indices))
            ),
            counts,
        ],
        schema=_PARTIAL_COUNTS_SCHEMA,
    )


def _merge_partial_counts(
    partial_counts: pa.Table, repetition: BoilerplateConfig
) -> pa.Table:
    """Return the positions of each input row's repeated passages, with total page counts per host and layout."""

    def sum_over_groups(labels: np.ndarray, pages: np.ndarray) -> np.ndarray:
        return np.bincount(labels, pages).astype(np.int64)[labels]

    def factorize(keys: np.ndarray) -> np.ndarray:
        return np.unique(keys, return_inverse=True)[1]

    row_indices, positions, page_counts = unpack_numbers(partial_counts["counts"], 2)
    passage_labels = factorize(
        partial_counts["passages"].combine_chunks().flatten().to_numpy()
    )
    host_counts = sum_over_groups(passage_labels, page_counts)
    is_repeated = host_counts >= repetition.repeated_from
    layout_labels = factorize(partial_counts["layout"].to_numpy())[
        row_indices[is_repeated]
    ]
    layout_counts = sum_over_groups(
        factorize(passage_labels[is_repeated] << 32 | layout_labels),
        page_counts[is_repeated],
    )
    counts = pack_numbers(
        row_indices[is_repeated],
        len(partial_counts),
        positions[is_repeated],
        host_counts[is_repeated],
        layout_counts,
    )
    return pa.table(
        [*(partial_counts[name] for name in _ORIGIN_FIELDS), counts],
        schema=_TOTAL_COUNTS_SCHEMA,
    )


def _extract_shard_text(
    shard: pa.Table, totals: pa.Table, repetition: BoilerplateConfig
) -> pa.Table:
    layout_streams = list(_iter_layout_streams(shard, repetition))
    if layout_streams and shard["shards"][0].as_py() == 1:
        totals = _merge_partial_counts(
            pa.concat_tables(
                _count_layout_passages(*layout_stream)
                for layout_stream in layout_streams
            ),
            repetition,
        )
    totals_by_layout = _group_by_layout(totals)
    texts = []
    block_counts = []
    for group, stream in layout_streams:
        for scored_blocks in _score_blocks(
            group,
            stream,
            totals_by_layout.get(group["layout"][0].as_py(), totals[:0]),
            repetition,
        ):
            main_blocks = _select_main_blocks(scored_blocks)
            texts.append("\n".join(block.text for block in main_blocks))
            block_counts.append(
                (
                    len(scored_blocks),
                    sum(scored.is_repeated for scored in scored_blocks),
                    len(main_blocks),
                )
            )
    pages = pa.concat_tables([group for group, _ in layout_streams] or [shard])
    columns = [
        pages["page_key"],
        pages["page_id"].cast(pa.int64()),
        pages["url"],
        pa.array(texts, pa.string()),
    ]
    names = ["page_key", "page_id", "url", "text", "n_blocks", "n_repeated", "n_kept"]
    return pa.table(
        [*columns, *np.array(block_counts, np.int32).reshape(-1, 3).T], names=names
    )


def _score_blocks(
    group: pa.Table,
    stream: TokenStream,
    totals: pa.Table,
    repetition: BoilerplateConfig,
) -> Iterator[Sequence[_ScoredBlock]]:
    """Yield each row's blocks, scored by how much of their text is covered by the host's repeated passages."""
    blocks = group["blocks"].combine_chunks()
    _, positions, host_counts, layout_counts = unpack_numbers(totals["counts"], 3)
    fingerprints = np.where(
        positions > 0, stream.fingerprints(positions - 1), _EVERY_PAGE
    )
    n_host_pages = host_counts[fingerprints == _EVERY_PAGE].max(initial=stream.n_pages)
    n_layout_pages = layout_counts[fingerprints == _EVERY_PAGE].max(
        initial=stream.n_pages
    )
    word_page_counts = stream.word_spread(fingerprints, host_counts)
    is_template = host_counts >= repetition.template_from(n_host_pages)
    is_template |= layout_counts >= repetition.template_from(n_layout_pages)
    is_template_word = (
        stream.word_spread(fingerprints[is_template], host_counts[is_template]) > 1
    )
    block_starts = lengths_to_offsets(stream.block_words)[:-1]

    def majority_vote(word_mask: np.ndarray) -> list[bool]:
        return (
            2 * np.add.reduceat(word_mask, block_starts) > stream.block_words
        ).tolist()

    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in blocks.flatten().flatten()
    )
    weights = np.add.reduceat(1 / word_page_counts, block_starts).tolist()
    scored_blocks = list(
        map(
            _ScoredBlock,
            map(Block, *fields),
            weights,
            majority_vote(word_page_counts > 1),
            majority_vote(is_template_word),
        )
    )
    return (
        scored_blocks[start:end]
        for start, end in pairwise(
            lengths_to_offsets(blocks.value_lengths().to_numpy()).tolist()
        )
    )


def _select_main_blocks(scored_blocks: Sequence[_ScoredBlock]) -> list[Block]:
    body_indices = _find_body_indices(scored_blocks)
    if not body_indices:
        return []
    first_block = scored_blocks[body_indices[0]].block
    if first_block.article or first_block.container:
        selected = {i for i in body_indices if not scored_blocks[i].is_template}
    else:
        # Top-level text has no container separating it from boilerplate, so keep only its unique blocks.
        selected = {i for i in body_indices if scored_blocks[i].is_unique}
    if all(scored_blocks[i].block.is_heading for i in selected):
        selected = set(body_indices)

    if first_block.article:
        prev_index = body_indices[0] - 1
        selected |= (
            {prev_index}
            if prev_index >= 0
            and scored_blocks[prev_index].is_unique
            and scored_blocks[prev_index].block.is_heading
            else set()
        )
    else:
        for is_unique, indices in groupby(
            range(len(scored_blocks)), lambda i: scored_blocks[i].is_unique
        ):
            run = list(indices)
            is_adjacent = (
                run[0] <= body_indices[-1] + 1 and run[-1] >= body_indices[0] - 1
            )
            selected |= {
                i
                for i in run
                if is_unique
                and (is_adjacent or scored_blocks[i].block.style == first_block.style)
            }
    return [scored_blocks[i].block for i in sorted(selected)]


def _find_body_indices(scored_blocks: Sequence[_ScoredBlock]) -> list[int]:
    """Return the block indices of the highest-weight article, falling back to the highest-weight container."""
    articles = defaultdict(list)
    containers = defaultdict(list)
    for i, (block, *_) in enumerate(scored_blocks):
        if not block.is_furniture:
            (
                articles[block.article]
                if block.article
                else containers[block.container]
            ).append(i)

    def sum_weights(indices: Sequence[int]) -> float:
        return sum(
            scored_blocks[i].weight
            for i in indices
            if not scored_blocks[i].block.is_links
        )

    return max((articles or containers).values(), key=sum_weights, default=[])
