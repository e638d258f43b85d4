from collections import Counter

import pytest
from pyspark.sql.functions import col, greatest, lit, md5, spark_partition_id, when

from lendscope.operators import hot_keys, joins
from lendscope.operators.records import expand_pages
from lendscope.session import configured
from tests.helpers import assert_same_rows, get_executed_plan

# Lower Spark's size thresholds so that small test datasets trigger skew join handling.
LOW_JOIN_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, hot_key):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        join_key, md5(col("id").cast("string"))
    )
    versions_df = spark.range(120_000).select((col("id") % 60_000).alias("key"), "id")
    with configured(spark, LOW_JOIN_THRESHOLDS):
        joined_df = joins.attach_details(
            skewed_df, joins.dedupe_keep_last(versions_df, ["key"], ["id"]), "key"
        )
        assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.filter(col("id").eqNullSafe(col("key") + 60_000)).count() == 60_000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, monkeypatch, how
):
    monkeypatch.setattr(hot_keys, "BROADCAST_BYTES", 0)
    join_key = when(col("id") % 3 < 2, col("id") % 3).when(col("id") > 100, col("id"))
    skewed_df = spark.range(60_000).select(join_key.alias("key"), "id")
    lookup_df = spark.range(0, 60_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_rows = (
            hot_keys.salted_join(skewed_df, lookup_df, "key", how)
            .select("*", spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [row[:-1] for row in joined_rows],
        skewed_df.join(lookup_df, "key", how).collect(),
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < 60_000 / 5


@pytest.mark.parametrize("sizes", [(30_000, 2), (2, 30_000), (300, 300)])
def test_grid_join_matches_plain_join_and_handles_skew_on_either_side(spark, sizes):
    left_df, right_df = (
        spark.range(-n_hot_rows, 100).select(
            greatest("id", lit(-1)).alias("key"), col("id").alias(name)
        )
        for name, n_hot_rows in zip("ab", sizes, strict=True)
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_rows = (
            hot_keys.grid_join(left_df, right_df, ["key"], cell_rows=20)
            .select("*", spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [row[:-1] for row in joined_rows], left_df.join(right_df, "key").collect()
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < len(joined_rows) / 4


def test_only_small_tables_are_broadcastable(spark):
    assert hot_keys.fits_broadcast(spark.range(1000)) and not hot_keys.fits_broadcast(
        spark.range(10**12)
    )


def test_null_join_keys_do_not_match(spark):
    df = spark.createDataFrame([(None,), (1,)], "key int")
    details_df = spark.createDataFrame(
        [(None, "no"), (1, "yes")], "key int, value string"
    )
    assert_same_rows(
        joins.attach_details(df, details_df, "key").collect(),
        [(None, None), (1, "yes")],
    )
    assert joins.delete_matching(df, details_df, "key").collect() == [(None,)]


def test_dedupe_keeps_entire_selected_row_including_nulls(spark):
    versions = [(1, 1, 9, "a"), (1, 2, 0, "b"), (1, 2, 1, None)]
    df = spark.createDataFrame(versions, "key int, i int, j int, value string")
    assert joins.dedupe_keep_last(df, ["key"], ["i", "j"]).collect() == [
        (1, 2, 1, None)
    ]
    assert joins.dedupe_keep_first(df, ["key"], ["i", "j"]).collect() == [
        (1, 1, 9, "a")
    ]


def test_lookup_trims_whitespace_skips_nulls_and_uses_last_entry(spark):
    entries = [(1, "a", "old"), (2, " a", "new "), (3, "a", None), (4, None, "none")]
    lookup_df = spark.createDataFrame(
        entries, "line int, name string, translation string"
    )
    words_df = spark.createDataFrame([("a",), ("b",), (None,)], "word string")
    translated_df = joins.map_lookup(words_df, "word", lookup_df, "full")
    assert_same_rows(translated_df.collect(), [("a", "new"), ("b", "b"), (None, None)])


def test_only_failed_rows_are_patched(spark):
    base_df = spark.createDataFrame(
        [(1, "good"), (2, None), (3, None)], "key int, value string"
    )
    retries_df = spark.createDataFrame(
        [(1, "other"), (2, "patched")], "key int, value string"
    )
    patched_df = joins.patch_failed_rows(
        base_df, retries_df, "key", col("value").isNull()
    )
    assert_same_rows(patched_df.collect(), [(1, "good"), (2, "patched"), (3, None)])


def test_conform_to_schema_renames_casts_and_adds_missing_columns(spark):
    df = spark.createDataFrame(
        [("x", "7", "n/a")], "extra string, Months string, rate string"
    )
    conformed_df = joins.conform_to_schema(
        df, "rate double, term int, title string", {"term": "Months"}
    )
    assert (conformed_df.columns, conformed_df.collect()) == (
        ["rate", "term", "title"],
        [(None, 7, None)],
    )


def test_expand_pages_emits_every_page_for_large_page_counts(spark):
    parents_df = spark.createDataFrame(
        [("a", 25_001), ("b", 1), ("c", 0), ("d", -1), ("e", None)], "url string, n int"
    )
    pages = expand_pages(parents_df, "n").drop("n").collect()
    assert_same_rows(pages, [("b", 1), *(("a", k) for k in range(1, 25_002))])
