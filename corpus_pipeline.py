"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its output is
checkpointed to Parquet, so losing an executor never triggers recomputation of earlier stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from lendscope.llm import jobs
from lendscope.llm.credentials import redact, scan_secrets
from lendscope.llm.frames import WORD_PATTERN, ensure_parallelism, checkpoint_to_parquet
from lendscope.llm.line_dedup import dedupe_lines
from lendscope.llm.quality import apply_quality_rules
from lendscope.llm.simhash import drop_near_duplicates
from lendscope.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return _restore_columns(
        apply_quality_rules(_nest_passthrough_columns(docs)).filter("kept"), docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words as a result."""
    text_changed = size("removed_lines") > 0
    return _restore_columns(
        dedupe_lines(_nest_passthrough_columns(docs)).filter(
            ~text_changed | col("text").rlike(WORD_PATTERN)
        ),
        docs,
        text_changed,
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Documents with a null ID are retained."""
    return _restore_columns(
        drop_near_duplicates(_nest_passthrough_columns(docs), **jobs.SIMHASH), docs
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated identifiers and endpoints. No documents are dropped."""
    redacted_df = scan_secrets(_nest_passthrough_columns(docs)).withColumn(
        "text", redact(col("text"), col("spans"))
    )
    return _restore_columns(redacted_df, docs, size("spans") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and pack all documents, returning each chunk's position in its sequence."""
    return jobs.packing_index(ensure_parallelism(docs, "doc_id"))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Their results are kept under `spark.checkpoint.dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in PIPELINE_STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting passthrough columns in a struct to avoid collisions with operator output."""
    passthrough = struct(
        *(_quoted_col(name) for name in docs.columns if name != "text")
    )
    return ensure_parallelism(docs, "doc_id").select(
        "doc_id", "text", passthrough.alias("others")
    )


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, text_changed: Column | None = None
) -> DataFrame:
    """Restore the original columns of `docs`, recomputing `n_chars` where `text_changed` is true."""
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if text_changed is not None and "n_chars" in columns:
        columns["n_chars"] = when(text_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    return result_df.select(*(column.alias(name) for name, column in columns.items()))


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
