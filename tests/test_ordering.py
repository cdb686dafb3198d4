"""Tests that slicing a skewed group preserves window function results and spreads its rows across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_physical_plan
from tripgrid.operators import ordering
from tripgrid.operators.ordering import order_rows
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.spreading import (
    broadcast_if_small,
    expand_range,
    skew_join,
    shard_large_groups,
)
from tripgrid.settings import BROADCAST_BYTES, SHARD_ROWS, SLICE_ROWS
from tripgrid.sources.storage import materialize


@pytest.mark.parametrize("slice_rows", [1, 60, 100_000])
def test_window_functions_match_python_reference(spark, configure, slice_rows):
    configure({SLICE_ROWS: slice_rows})
    rng = random.Random(slice_rows)
    group_sizes = {"hot": 500, "warm": 90, "small": 3, "single": 1}
    # Keep non-null marks sparse so that some slices contain only nulls.
    rows = [
        (key, t, t if rng.random() < 0.04 else None)
        for key in group_sizes
        for t in rng.sample(range(9999), group_sizes[key])
    ]
    ordered = order_rows(
        spark.createDataFrame(rows, "key string, t int, mark int"), ["key"], ["t"]
    )
    assert ordered.is_sliced == (slice_rows < 500)

    expected = []
    for key, group in groupby(sorted(rows), lambda row: row[0]):
        _, times, marks = zip(*group)
        padded_marks = [None, None, *(mark for mark in marks if mark is not None), None]
        for i, (t, mark) in enumerate(zip(times, marks)):
            neighbours = [
                (
                    None
                    if mark is None
                    else padded_marks[padded_marks.index(mark) + offset]
                )
                for offset in (-2, 1)
            ]
            sums = sum(times[: i + 1]), sum(times)
            expected.append(
                (
                    key,
                    t,
                    times[i - 1] if i else None,
                    t == times[-1],
                    *sums,
                    *neighbours,
                )
            )
    result = (
        ordered.with_previous()
        .with_running_total("so_far", F.col("t"), total="total")
        .with_neighbours({"earlier": ("mark", -2), "later": ("mark", 1)})
    )
    assert_rows_equal(
        result.rows.select(
            "key", "t", "prev_t", "is_last", "so_far", "total", "earlier", "later"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("time", "place"),
    [("id", "0"), ("0", "id"), ("0", "0")],
    ids=["many times", "stuck clock", "copies"],
)
def test_skewed_group_is_sorted_in_bounded_slices(spark, configure, time, place):
    configure({SLICE_ROWS: 500})
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id div 50) AS key", f"{time} AS t", f"{place} AS x"
    )
    ordered = order_rows(df, ["key"], ["t", "x"])
    slice_sizes_df = ordered.rows.groupBy(*ordered.part).agg(
        F.count("*").alias("n"), F.sum("copies").alias("copies")
    )
    max_slice_rows, total_rows = slice_sizes_df.agg(F.max("n"), F.sum("copies")).first()
    assert max_slice_rows <= 3 * 500
    assert total_rows == 60_000


def test_slice_count_is_bounded_by_max_sample_size(spark, configure, monkeypatch):
    configure({SLICE_ROWS: 20})
    monkeypatch.setattr(ordering, "MAX_SAMPLE_ROWS", 160)
    ordered = order_rows(
        spark.range(20_000).withColumn("key", F.col("id") % 2), ["key"], ["id"]
    )
    assert 4 <= ordered.slices.count() <= 160 // ordering.SAMPLES_PER_SLICE + 2
    assert ordered.with_position().rows.where("pos != id div 2").isEmpty()


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(0, 90_000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id div 9) AS key", "md5(string(id)) AS v"
    )
    joined_df = (
        skew_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("v"), F.max("count").alias("n"))
    )
    assert max(row.n for row in joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_shards_are_bounded_and_listed_in_shard_index(spark, configure, adaptive):
    configure({SHARD_ROWS: 100, "spark.sql.adaptive.enabled": adaptive})
    materialized_df = materialize(
        spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id)")
    )
    sharded_df, shard_index_df = shard_large_groups(
        materialized_df.toDF("member", "key"), ["key"], F.col("member")
    )
    shard_sizes_df = (
        sharded_df.join(shard_index_df, ["key", "shard"])
        .groupBy("key", "shard")
        .count()
    )
    max_shard_rows, total_rows = shard_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_shard_rows < 200
    assert total_rows == 9000


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k_per_group(
            spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 2
        )
    )
    assert plan.index("Exchange") < plan.index("row_number(), 2, Partial")


def test_only_tables_within_size_threshold_are_broadcast(spark, configure):
    configure({BROADCAST_BYTES: 10})
    small_plan, large_plan = (
        get_physical_plan(
            spark.range(99).join(broadcast_if_small(spark.range(n), n), "id")
        )
        for n in (10, 11)
    )
    assert "BroadcastHashJoin" in small_plan
    assert "Broadcast" not in large_plan


def test_long_ranges_are_expanded_in_blocks(spark, configure):
    configure({SLICE_ROWS: 4})
    ranges_df = spark.createDataFrame(
        [(0, 0), (-3, 8), (5, 9)], "first bigint, last bigint"
    )
    expected = [
        (first, last, n)
        for first, last in ranges_df.collect()
        for n in range(first, last + 1)
    ]
    assert_rows_equal(
        expand_range(ranges_df, "n", F.col("first"), F.col("last")), expected
    )
