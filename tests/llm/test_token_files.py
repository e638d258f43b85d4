import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when
from tokenizers import Tokenizer
from lendscope.llm.token_files import read_token_files, write_token_files
from lendscope.llm.token_ids import Encoder, resolve_tokenizer_path
from lendscope.session import configured
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    BYTE_BPE_PATH,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)

TOKENIZER = Tokenizer.from_file(BYTE_BPE_PATH)
ENCODER = Encoder(Path(BYTE_BPE_PATH).read_text(encoding="utf-8"))
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    " ",
    "a",
    "the",
    "'s",
    "é",
    "1",
    "!",
    "🙂",
    "<|endoftext|>",
]
FRAGMENTS += [".", "...", ",", "?", ":", "'", "Z", "@", "["]


def encode_text(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_text(text) for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_when_cache_is_full(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if encoder.word_ids:
        encoder.word_ids.max_bytes = 100
    for _ in range(2):
        assert encoder.encode(pa.array(EDGE_CASE_TEXTS)).to_pylist() == [
            encode_text(text, tokenizer) for text in EDGE_CASE_TEXTS
        ]


def test_added_token_is_not_split_on_punctuation():
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    text = "Use node.js, or node. js!"
    tokenizer.add_tokens(["node.js"])
    assert Encoder(tokenizer.to_str()).encode(pa.array([text])).to_pylist() == [
        encode_text(text, tokenizer)
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, out_dir):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)], start=-3),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    docs_df = create_documents_df(spark, reversed(rows)).withColumns(
        {"ids": lit("own"), "shard": lit("own")}
    )
    write_token_files(docs_df, out_dir, BYTE_BPE_PATH, end_id=7)
    actual = read_token_files(spark, out_dir).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, [*encode_text(text), 7]) for doc_id, text in rows
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual[:-1]]
    ).tolist()


def test_heavily_duplicated_rows_are_spread_across_shards(spark, out_dir):
    skewed_id = when(col("id") % 10 == 0, col("id")).otherwise(805)
    docs_df = spark.range(1600, numPartitions=16).select(
        skewed_id.alias("doc_id"), lit("same").alias("text")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(docs_df, out_dir, BYTE_BPE_PATH, end_id=2)
    token_ids = [*encode_text("same"), 2]
    sorted_doc_ids = sorted(row.doc_id for row in docs_df.collect())
    expected = [
        (doc_id, i * len(token_ids), len(token_ids), token_ids)
        for i, doc_id in enumerate(sorted_doc_ids)
    ]
    assert_same_rows(read_token_files(spark, out_dir).collect(), expected)
    assert (
        max(shard.n_docs for shard in spark.read.orc(f"{out_dir}/manifest").collect())
        < 400
    )


def test_empty_input_writes_empty_corpus(spark, out_dir):
    write_token_files(create_documents_df(spark, []), out_dir, BYTE_BPE_PATH, end_id=2)
    assert read_token_files(spark, out_dir).collect() == []


def test_orc_files_use_stripes_rle_row_indexes_and_bloom_filter_pruning(spark, out_dir):
    docs_df = spark.range(0, 60_000, 2).select(
        col("id").alias("doc_id"), md5(F.hex("id")).alias("text")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs_df, out_dir, BYTE_BPE_PATH, end_id=2, stripe_bytes=200_000
        )
    (orc_path,) = Path(out_dir, "tokens").glob("*.orc")
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(orc_path)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )

    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        n_partitions = (
            read_token_files(spark, out_dir)
            .select(spark_partition_id())
            .distinct()
            .count()
        )
        assert 2 < n_partitions <= len(reader.getStripes())
        # The missing odd-numbered ID is within a row group's min/max range, so only the Bloom filter can prune the group.
        for doc_id, expected_count, max_scanned_rows in [
            (30_100, 1, 1000),
            (30_101, 0, 0),
        ]:
            lookup_df = read_token_files(spark, out_dir).filter(col("doc_id") == doc_id)
            assert len(lookup_df.collect()) == expected_count
            scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert scan.metrics().apply("numOutputRows").value() <= max_scanned_rows
