"""Sliced windows must match native Spark windows for any slice boundaries and split skewed groups across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    lag,
    last,
    lead,
    lit,
    nullif,
    rank,
    row_number,
    spark_partition_id,
)

from tests.comparing import rows
from tillbook.operators import windows
from tillbook.session import create_literal_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None, None, "a", "b", "c"]
    values = [None] * 12 + [-2, 0, 1, 1, 7]
    records = [
        (rng.choice(groups), position, rng.choice(values))
        for position in [None, *range(300)]
    ]
    return create_literal_df(spark, records, "name string, place int, value long")


@pytest.mark.parametrize("slices", [1, 4, 37])
@pytest.mark.parametrize("partition_by", [[], ["name"]])
def test_sliced_window_functions_match_native_window(
    spark, readings, slices, partition_by
):
    spark.conf.set("spark.sql.shuffle.partitions", slices)
    value = col("value")
    sliced_df = windows.sliced_window(
        readings,
        partition_by,
        ["place"],
        running=windows.running_sum(value),
        number=windows.row_number(),
        size=windows.group_size(),
        lowest=windows.partition_aggregate(F.min, value),
        latest=windows.latest(value),
        before=windows.lag(value),
        after=windows.lead(value),
    )
    partition_window = Window.partitionBy(*partition_by)
    ordered_window = partition_window.orderBy("place")
    expected = readings.select(
        "*",
        F.sum(value).over(ordered_window),
        row_number().over(ordered_window),
        count("*").over(partition_window),
        F.min(value).over(partition_window),
        last(value, ignorenulls=True).over(ordered_window),
        lag(value).over(ordered_window),
        lead(value).over(ordered_window),
    )
    assert rows(sliced_df) == rows(expected.toDF(*sliced_df.columns))


@pytest.mark.parametrize("partition_by", [[], ["name"]])
def test_descending_cumulative_sum_matches_rank_functions(readings, partition_by):
    window = Window.partitionBy(*partition_by).orderBy(desc("value"))
    inclusive = windows.with_descending_cumulative_sum(
        readings, partition_by, "value", lit(1), include_ties=True
    )
    assert rows(inclusive, "place", "cumulative") == rows(
        readings.select("place", dense_rank().over(window).alias("r"))
    )
    exclusive = windows.with_descending_cumulative_sum(
        readings, partition_by, "value", count("*"), include_ties=False
    )
    expected = readings.select(
        "place", nullif(rank().over(window) - 1, lit(0)).alias("r")
    )
    assert rows(exclusive, "place", "cumulative") == rows(expected)


def test_result_is_unchanged_after_shuffle_output_and_cache_loss(spark, readings):
    result = windows.sliced_window(
        readings, [], ["place"], running=windows.running_sum(col("value"))
    )
    before = result.collect()
    spark.catalog.clearCache()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(result.collect()) == set(before)


def test_row_number_splits_identical_rows_across_tasks(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    duplicates_df = spark.range(32_000, numPartitions=32).select(
        lit(1).alias("name"), lit(2).alias("place")
    )
    numbered_df = windows.sliced_window(
        duplicates_df, ["name"], ["place"], number=windows.row_number()
    )
    partitions = (
        numbered_df.groupBy(spark_partition_id())
        .agg(collect_list("number").alias("numbers"))
        .collect()
    )
    assert sorted(
        number for partition in partitions for number in partition.numbers
    ) == list(range(1, 32_001))
    assert max(len(partition.numbers) for partition in partitions) < 32_000 / 4
