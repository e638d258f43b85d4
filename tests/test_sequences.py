import random
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lendscope.operators import sequences
from lendscope.operators.hot_keys import split_large_groups
from lendscope.operators.running import RowOrder, running_maxima, running_sums
from lendscope.session import configured
from tests.helpers import assert_same_rows, get_executed_plan

BY_ID = RowOrder(["key"], ["id"], drop_copies=True)


@pytest.fixture(scope="module")
def groups():
    """Return sorted (id, value) rows by key for a hot key, a hot null key and small groups, with heavily skewed ids."""
    rng = random.Random(7)
    sizes = {
        "hot": 3000,
        None: 1500,
        "one": 1,
        "two": 2,
        **{f"k{i}": rng.randint(1, 60) for i in range(60)},
    }
    return {
        key: [
            (i**3 - 10**6, rng.choice([None, *range(-5, 500)]))
            for i in sorted(rng.sample(range(10**5), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def table(spark, groups):
    rows = [(key, *row) for key, group_rows in groups.items() for row in group_rows]
    rows += rows[::7] + rows[:1] * 2000
    random.Random(8).shuffle(rows)
    return spark.createDataFrame(rows, "key string, id bigint, value int")


@pytest.mark.parametrize("partitions", ["1", "8", "50"])
def test_running_sums_are_exact_for_any_partition_count(
    spark, groups, table, partitions
):
    expected = []
    for key, rows in groups.items():
        sums = list(accumulate((value or 0 for _, value in rows), initial=0))
        expected += [
            (key, *row, preceding_sum, sums[-1])
            for row, preceding_sum in zip(rows, sums, strict=False)
        ]
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_same_rows(
            running_sums(table, BY_ID, {"sum": coalesce("value", lit(0))}).collect(),
            expected,
        )


def test_running_maxima(groups, table):
    def null_safe_max(a, b):
        return max((value for value in (a, b) if value is not None), default=None)

    expected = []
    for key, rows in groups.items():
        maxima = [None, *accumulate((value for _, value in rows), null_safe_max)]
        expected += [
            (key, *row, preceding_max, maxima[-1])
            for row, preceding_max in zip(rows, maxima, strict=False)
        ]
    assert_same_rows(
        running_maxima(table, BY_ID, {"top": col("value")}).collect(), expected
    )


def test_group_splits_are_smaller_than_average_partition(spark):
    key = when(col("id") < 100_000, -1).otherwise(col("id") % 999)
    skewed_df = spark.range(300_000).withColumn("key", key)
    split_sizes_df = (
        split_large_groups(skewed_df, ["key"], ["id"], like=skewed_df)
        .groupBy("key", "_piece")
        .count()
    )
    max_split_size = split_sizes_df.agg(F.max("count")).first()[0]
    assert max_split_size < 300_000 / 8


def test_global_row_numbering_avoids_nested_loop_join(groups, table):
    numbered_df = sequences.number_rows(
        table.select("id"), RowOrder([], ["id"], drop_copies=True)
    )
    ids = sorted({row[0] for rows in groups.values() for row in rows})
    assert "NestedLoop" not in get_executed_plan(numbered_df)
    assert_same_rows(numbered_df.select("pos", "id").collect(), enumerate(ids))


def test_number_rows_handles_empty_input(table):
    assert sequences.number_rows(table.limit(0), RowOrder([], ["id"])).collect() == []


@pytest.mark.parametrize(("page", "size"), [(1, 2), (3, 500)])
def test_paginate_with_small_and_large_offsets(groups, table, page, size):
    expected = [
        (key, *row, pos)
        for key, rows in groups.items()
        for pos, row in enumerate(rows)
        if pos // size == page - 1
    ]
    assert_same_rows(sequences.paginate(table, BY_ID, page, size).collect(), expected)


@pytest.mark.parametrize("n", [0, 2, 1400])
def test_nth_from_last(groups, table, n):
    expected = [(key, *rows[-n]) for key, rows in groups.items() if 1 <= n <= len(rows)]
    assert_same_rows(sequences.nth_from_last(table, BY_ID, n).collect(), expected)


def test_small_top_n_filters_rows_before_shuffle(table):
    downstream_plan, upstream_plan = get_executed_plan(
        sequences.nth_from_last(table, BY_ID, 3)
    ).split("3, Partial")
    assert (
        downstream_plan.count("hashpartitioning") == 1
        and "hashpartitioning" not in upstream_plan
    )


def test_intervals_merge_only_when_overlapping(spark):
    def to_dates(*offsets):
        return [date(2017, 1, 1) + timedelta(offset) for offset in offsets]

    spans = [(2, 43), (3, 10), (1, 10), (20, 21), (43, 49), (50, 51), (50, 50)]
    intervals_df = spark.createDataFrame(
        [(1, *to_dates(*span)) for span in spans], "key int, start date, end date"
    )
    merged_df = sequences.merge_intervals(intervals_df, ["key"], "start", "end")
    assert_same_rows(
        merged_df.collect(), [(1, *to_dates(1, 49), 5), (1, *to_dates(50, 51), 2)]
    )


def test_missing_id_ranges_include_leading_trailing_and_large_gaps(spark):
    max_id = 2**31 - 1
    rows = [
        (1, 3, True),
        (1, 3, False),
        (1, 4, None),
        (1, max_id, False),
        (2, 1, True),
        (3, -4, True),
        (4, 2, False),
    ]
    ids_df = spark.createDataFrame(rows, "key int, number int, here boolean")
    gaps_df = sequences.find_missing_id_ranges(ids_df, ["key"], "number", col("here"))
    assert_same_rows(
        gaps_df.collect(), [(1, 1, 2, 2), (1, 4, max_id, max_id - 3), (4, 1, 2, 2)]
    )


def test_plan_stays_small_with_many_shuffle_partitions(spark, table):
    def get_plan_size(partitions):
        with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
            return len(
                sequences.number_rows(table, BY_ID)
                ._jdf.queryExecution()
                .optimizedPlan()
                .toString()
            )

    assert get_plan_size("20000") < 4 * get_plan_size("8")
