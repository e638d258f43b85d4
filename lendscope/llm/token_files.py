"""Read and write token ids as ORC files sorted by document id.

A corpus directory contains `tokens` (one file per shard of consecutive documents) and `manifest` (one row per
shard). ORC stores the ids with integer run-length encoding, in stripes that tasks read in parallel.
Stripe statistics, row indexes and a Bloom filter on `doc_id` let a lookup skip nearly all stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from lendscope.llm.batches import to_list_array, lengths_to_offsets
from lendscope.llm.token_ids import broadcast_encoder, append_end_id
from lendscope.operators.hot_keys import broadcast_if_small
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode each text in full, append `end_id`, and write the corpus to `path`, which must not already exist.

    Null text is treated as empty and produces only `end_id`. No rows are dropped: rows sharing an id are
    adjacent and sorted by text hash, and null ids sort last. The manifest is written last, so its presence
    marks the corpus as complete.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, encoded in get_encoder().batches(batches):
            ids, offsets = append_end_id(encoded, end_id)
            shard = np.full(len(batch), TaskContext.get().partitionId(), np.int32)
            columns = [
                batch["doc_id"],
                shard,
                tokens_written + offsets[:-1],
                np.diff(offsets),
                to_list_array(ids, offsets),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "shard", "shard_start", "n_tokens", "ids"]
            )
            tokens_written += len(ids)

    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(row_index_stride, 10_000),
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    # Use the source partition id as a tiebreaker so that duplicate rows can be split across shards.
    texts = texts.withColumn("origin", spark_partition_id())
    # Sort before encoding, because texts are smaller than their token ids.
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text"), col("origin")
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, TOKENS_SCHEMA)
    )
    shards.write.options(**options).orc(f"{path}/tokens")

    shard_stats = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", start_offset).write.orc(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes.
    """
    manifest = (
        spark.read.schema(MANIFEST_SCHEMA)
        .orc(f"{path}/manifest")
        .select("shard", "start")
    )
    tokens = _read_tokens(spark, path).join(broadcast_if_small(manifest), "shard")
    return tokens.select(
        "doc_id", (col("start") + col("shard_start")).alias("start"), "n_tokens", "ids"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of an array of ids, serialised as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def compute_checksums(id_arrays: pa.Array) -> pa.Array:
        values = id_arrays.flatten().to_numpy().astype("<i4", copy=False)
        offsets = lengths_to_offsets(
            id_arrays.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return compute_checksums(ids)


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens")
