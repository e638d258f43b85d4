"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from its most frequent words. A document
compresses best with the dictionary of its own language. All words are compressed in order, so each
language is weighted by its share of the text. Symbols and letter case carry no signal and are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendscope.llm.batches import broadcast_with_worker_cache
from lendscope.llm.frames import expand_struct
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# Longer runs of letters, as in scripts without spaces, are split into multiple tokens.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,31}"
_PREDICTION_TYPE = pa.struct({"best_language": pa.string(), "margin": pa.float64()})
# Limit the frame size, or a long text would mostly compress against itself and all languages would score alike.
_FRAME_BYTES = 4096
# Zstandard skips match finding near the end of a frame, which without padding could cover all of a short text.
_PADDING = bytes(32)


def train_dictionaries(
    labelled_docs: DataFrame,
    sample_rows: int = 800,
    dictionary_words: int = 16_000,
    max_languages: int = 256,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Train one dictionary per language from rows that have a language label and at least one letter.

    Up to `sample_rows` distinct texts per language are sampled by hash, so row order and duplicates don't affect
    the sample. Each dictionary holds the top `dictionary_words` words by document frequency, excluding those over
    twice as frequent in another language, such as words from quotations. Raises `ValueError` if there are more than
    `max_languages` labels, which bounds the data that is collected and broadcast.
    """
    texts = labelled_docs.select(
        col(lang_col).alias("lang"), col(text_col).alias("text")
    )
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(_WORD_PATTERN))
    sample = _sample_per_language(texts, sample_rows, max_languages)

    doc_words = sample.select(
        "lang", "n_texts", explode(array_distinct(_extract_words("text"))).alias("word")
    )
    doc_frequencies = doc_words.groupBy("lang", "n_texts", "word").agg(
        (count("*") / col("n_texts")).alias("share")
    )
    is_native_word = 2 * col("share") >= F.max("share").over(Window.partitionBy("word"))
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("is_own"), desc("share"), "word")
    )
    ranked = (
        doc_frequencies.withColumn("is_own", is_native_word)
        .withColumn("rank", rank)
        .filter(col("rank") <= dictionary_words)
    )
    # Put the most frequent words last, where match offsets are cheapest to encode.
    sorted_words = sort_array(
        collect_list(when(col("is_own"), struct("rank", "word"))), asc=False
    )
    contents = (
        ranked.groupBy("lang").agg(concat_ws(" ", sorted_words["word"])).collect()
    )
    return {language: f" {content} ".encode() for language, content in sorted(contents)}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    text_col: str = "text",
) -> DataFrame:
    """Add `best_language`, `margin` and `language` (the best language, or `und` if the margin is below `min_margin`).

    All words of each text are compressed with every dictionary. The margin, from 0 to 1, is the relative reduction in
    compressed size over the runner-up. Ties go to the language that sorts first, with margin 0. A single language is
    compared with an empty-dictionary baseline. If there are no dictionaries, or the text is null or has no letters,
    both language columns are `und` and the margin is 0. Each row is classified independently, using only its text.
    """
    get_compressors = broadcast_with_worker_cache(
        docs.sparkSession, _build_compressors, dict(dictionaries)
    )

    @arrow_udf("best_language string, margin double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_predict_language(text.as_py(), *get_compressors()) for text in texts],
            _PREDICTION_TYPE,
        )

    predictions = expand_struct(
        docs, predict(concat_ws(" ", _extract_words(text_col)).cast("binary"))
    )
    language = when(col("margin") >= min_margin, col("best_language")).otherwise(
        UNDETERMINED
    )
    return predictions.withColumn("language", language)


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(_WORD_PATTERN), 0)


def _sample_per_language(
    texts: DataFrame, sample_rows: int, max_languages: int
) -> DataFrame:
    """Sample the texts with the lowest hashes per language, prefiltering by approximate counts to rank fewer rows."""
    hashed = texts.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1) / 2.0**63)
    counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw").alias("size"))
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    with_counts = hashed.join(
        broadcast(texts.sparkSession.createDataFrame(counts)), "lang"
    )
    candidates = with_counts.filter(
        col("draw") * col("size") < 1.5 * sample_rows + 30
    ).dropDuplicates(["lang", "draw"])
    language_window = Window.partitionBy("lang")
    ranked = candidates.withColumn(
        "rank", row_number().over(language_window.orderBy("draw"))
    )
    return ranked.filter(col("rank") <= sample_rows).withColumn(
        "n_texts", count("*").over(language_window)
    )


def _build_compressors(
    contents: Mapping[str, bytes],
) -> tuple[dict[str, zstandard.ZstdCompressor], zstandard.ZstdCompressor]:
    return {
        language: _build_compressor(content) for language, content in contents.items()
    }, _build_compressor(b"")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Use the same search parameters for every dictionary, with a four-byte minimum match and minimal frame overhead.
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=4,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.center(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    words: bytes,
    compressors: Mapping[str, zstandard.ZstdCompressor],
    baseline: zstandard.ZstdCompressor,
) -> tuple[str, float]:
    if not words or not compressors:
        return UNDETERMINED, 0.0
    payload = b" %s " % words
    frames = [
        payload[start : start + _FRAME_BYTES] + _PADDING
        for start in range(0, len(payload), _FRAME_BYTES)
    ]

    def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(len(compressor.compress(frame)) for frame in frames)

    (best_size, best_language), *others = sorted(
        (compressed_size(compressor), language)
        for language, compressor in compressors.items()
    )
    return best_language, max(
        0.0, 1 - best_size / (others[0][0] if others else compressed_size(baseline))
    )
