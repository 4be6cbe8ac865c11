"""Helpers for joins on potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def build_lookup(
    df: DataFrame, *columns: Column | str, **aggregates: Column
) -> DataFrame:
    """Group by ``columns`` and compute the named aggregates to build the lookup side of a many-to-one join.

    Duplicates are combined before the shuffle. The columns are deliberately grouped as a single struct: a side that
    is already partitioned by the join key runs in the same stage as the join, which prevents adaptive query execution
    (AQE) from splitting a hot key on the other side across tasks.
    """
    grouped = df.groupBy(struct(*columns).alias("row"))
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())).select(
        "row.*", *aggregates
    )


def select_distinct_keys(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct rows of ``columns``, like ``build_lookup`` without aggregates."""
    return df.select(struct(*columns).alias("row")).distinct().select("row.*")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key appears in the materialized ``keys_df``, using a left semi join.

    Depending on the measured size of ``keys_df``, Spark either broadcasts it and filters at the scan, or shuffles.
    """
    return df.join(keys_df.select(key), key, "left_semi").select(*df.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def repartition_for_fanout(
    df: DataFrame, *keys: str, max_partitions: int | None = None
) -> DataFrame:
    """Repartition ahead of a fan-out, using the configured shuffle partition count capped at ``max_partitions``.

    AQE would otherwise size partitions by the input and run the entire fan-out in a few tasks.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        min(shuffle_partitions, max_partitions or shuffle_partitions), *keys
    )
