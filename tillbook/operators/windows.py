"""Window functions for groups that are too large for one task.

A standard window sends each group to one task: all customers for a global ranking, or every order of a large reseller.
Here the rows are range-partitioned by group and sort key into slices of about equal size, so a large group spans many
slices. Each slice computes its own window, and a summary row per slice carries state across slice boundaries.

Windows whose size is bounded by the calendar, such as one row per day, do not need this.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.joins import null_safe_join
from tillbook.session import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class WindowMeasure(NamedTuple):
    """A window function decomposed into four steps so that it can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    """Compute the local value over the rows of one slice."""
    summary: Callable[[Column], Column]
    """Aggregate a slice into the state that other slices need, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carryover from the summaries of its group."""
    merge: Callable[[Column, Column], Column]
    """Combine the local value with the carryover, which is null if the group fits in one slice."""


def running_sum(value: Column) -> WindowMeasure:
    """Return the sum of ``value`` up to and including the current row; null until a non-null value occurs."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, 0)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_FIRST, -1)
        ),
        merge=lambda local, carryover: coalesce(local + carryover, local, carryover),
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a long."""
    return running_sum(lit(1))


def partition_aggregate(
    aggregate: Callable[[Column], Column], value: Column
) -> WindowMeasure:
    """Return ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the row's entire group."""
    return WindowMeasure(
        within=lambda window: aggregate(value).over(window.rowsBetween(_FIRST, _LAST)),
        summary=lambda sort_key: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        merge=lambda local, carryover: coalesce(carryover, local),
    )


def group_size() -> WindowMeasure:
    """Return the number of rows in the row's group."""
    return partition_aggregate(F.sum, lit(1))


def latest(value: Column) -> WindowMeasure:
    """Return the last non-null ``value`` at or before the current row (forward fill)."""
    return WindowMeasure(
        within=lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(_FIRST, 0)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            window.rowsBetween(_FIRST, -1)
        ),
        merge=coalesce,
    )


def lag(value: Column) -> WindowMeasure:
    """Return ``value`` from the previous row, or null for the first row."""
    return _offset_measure(value, F.lag, max_by)


def lead(value: Column) -> WindowMeasure:
    """Return ``value`` from the next row, or null for the last row."""
    return _offset_measure(value, F.lead, min_by)


def _offset_measure(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    wrapped = struct(value.alias("value"))
    return WindowMeasure(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        merge=lambda local, carryover: coalesce(local, carryover)["value"],
    )


def descending_sort_keys(name: str) -> list[Column]:
    """Return ascending sort keys that put a numeric column in descending order, nulls last."""
    return [col(name).isNull(), -col(name)]


def sliced_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, equivalent to a window over ``partition_by`` (which may be empty) and ``order_by``.

    The sort order is ascending with nulls first. Tied rows must be interchangeable, as they may be split across slices.
    """
    # Hashes compress only when equal values are adjacent, so omit them from the first shuffle and sort for the second.
    group_hash = xxhash64(lit(0), *partition_by)
    # Range bounds are sampled, so materialize the slices: every later step must see the same boundaries.
    sliced = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(group_hash, *order_by, "_origin")
        .select(
            *df.columns,
            group_hash.alias("_group"),
            spark_partition_id().alias("_slice"),
        )
        .sortWithinPartitions("_group")
    )
    bounds = sorted(
        sliced.groupBy("_slice")
        .agg(F.min("_group").alias("low"), F.max("_group").alias("high"))
        .collect()
    )
    split_groups = sorted(
        {prev.high for prev, curr in pairwise(bounds) if prev.high == curr.low}
    )

    slice_keys = ["_group", "_slice", *partition_by]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    # The window's default hash partitioning could assign several slices of a large group to one task.
    repartitioned = (
        sliced.repartitionById(bounds[-1]["_slice"] + 1, "_slice")
        if len(bounds) > 1
        else sliced
    )
    result = repartitioned.withColumns(
        {name: measure.within(slice_window) for name, measure in measures.items()}
    )
    if split_groups:
        carryover = _compute_slice_carryover(
            sliced.filter(col("_group").isin(split_groups)),
            slice_keys,
            order_by,
            measures,
        )
        # Only a slice's first and last groups can be split, so this broadcasts at most two rows per shuffle partition.
        result = null_safe_join(result, broadcast(carryover), slice_keys, "left")

    def merge_carryover(name: str) -> Column:
        return (
            measures[name]
            .merge(col(name), col("_carried")[name] if split_groups else lit(None))
            .alias(name)
        )

    return result.select(*df.columns, *map(merge_carryover, measures))


def _compute_slice_carryover(
    df: DataFrame,
    slice_keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Return a ``_carried`` struct per slice of a split group, with each measure's carryover from the other slices."""
    sort_key = struct(*order_by)
    summaries = df.groupBy(*slice_keys).agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(
        *(key for key in slice_keys if key != "_slice")
    ).orderBy("_slice")
    carryover = struct(
        *(
            measure.across(col(name), window).alias(name)
            for name, measure in measures.items()
        )
    )
    return summaries.select(*slice_keys, carryover.alias("_carried"))


def with_descending_cumulative_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    value_col: str,
    weight: Column,
    *,
    include_ties: bool,
) -> DataFrame:
    """Add ``cumulative`` (the total weight of larger values in the row's group) and ``overall`` (the group total).

    ``weight`` aggregates the rows that share a value, so ties get the same result; ``include_ties`` adds their own
    weight. Null is the smallest value. A marker row holds each value's weight and is sorted just before or just after
    the rows with that value, so tied rows need not be processed by the same task.
    """
    df = materialize(df)
    markers = df.groupBy(*partition_by, value_col).agg(
        weight.alias("_weight"), lit(True).alias("_marker")
    )
    combined = df.withColumn("_marker", lit(False)).unionByName(
        markers, allowMissingColumns=True
    )
    is_marker = col("_marker")
    summed = sliced_window(
        combined,
        partition_by,
        [*descending_sort_keys(value_col), ~is_marker if include_ties else is_marker],
        cumulative=running_sum(col("_weight")),
        overall=partition_aggregate(F.sum, col("_weight")),
    )
    return summed.filter(~is_marker).drop("_weight", "_marker")
