"""Min/max file pruning for directories whose files are range-partitioned by an integer key."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, from_json, get, lit, when

# A Bucket is (file name, min key, max key). A Span is an inclusive (min key, max key) range to look up.
Bucket = tuple[str, int, int]
Span = tuple[int, int]


def describe_buckets(df: DataFrame, key: Column) -> list[Bucket] | None:
    """Return per-file key ranges for a freshly read DataFrame, or None if it has too few files (under two) to prune."""
    if len(df.inputFiles()) < 2:
        return None
    return list(
        map(
            tuple,
            df.groupBy("_metadata.file_name").agg(F.min(key), F.max(key)).collect(),
        )
    )


def compute_key_spans(
    keys_df: DataFrame, key: Column, buckets: Sequence[Bucket]
) -> list[Span]:
    """Return sorted spans covering the keys, split at bucket lower bounds, so at most ``len(buckets) + 1`` spans."""
    lower_bounds = sorted({min_key for _, min_key, _ in buckets})
    bounds_array = from_json(lit(json.dumps(lower_bounds)), "array<long>")
    strides = lit(
        [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
    )

    def binary_search_step(offset: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, offset + stride - 1) <= key, offset + stride
        ).otherwise(offset)

    bucketed_df = keys_df.select(
        key.alias("key"), aggregate(strides, lit(0), binary_search_step).alias("place")
    )
    return sorted(
        map(
            tuple,
            bucketed_df.groupBy("place")
            .agg(F.min("key"), F.max("key"))
            .drop("place")
            .collect(),
        )
    )


def find_overlapping_files(
    buckets: Sequence[Bucket], spans: Sequence[Span]
) -> list[str]:
    """Return the names of the files whose key range overlaps any of ``spans``, which must be sorted."""

    def overlaps_any_span(min_key: int, max_key: int) -> bool:
        index = bisect_left(spans, min_key, key=lambda span: span[1])
        return index < len(spans) and spans[index][0] <= max_key

    return [
        name
        for name, min_key, max_key in buckets
        if overlaps_any_span(min_key, max_key)
    ]
