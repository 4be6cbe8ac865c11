"""Distributed nearest-neighbour search over sharded LSH tables.

Buckets are partitioned into shards by key. Each vector is sent once to every shard that holds one of its buckets, and
each query once to every shard it probes. A shard keeps its vectors in memory, streams through the queries, scores each
probed bucket exactly, and emits only the top-k results per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
)

from tillbook.llm.multiprobe import LshTables

# Vector components per shard (32 MB), rows hashed or searched per batch, and scores computed per batch.
SHARD_VALUES = 1 << 22
_STEP_ROWS = 512
_STEP_SCORES = 1 << 21
_ROUTED = "shard int, is_query boolean, id long, vector {}, buckets array<long>"
_FOUND = "query long, id long, score double"


class _ShardLayout(NamedTuple):
    """Bucket-to-shard assignment. Skewed buckets (``crowded``) are split into ``parts`` across consecutive shards."""

    shards: int
    crowded: np.ndarray
    parts: np.ndarray

    def parts_of(self, buckets: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.ones_like(buckets)
        idx = self.crowded.searchsorted(buckets) % len(self.crowded)
        return np.where(self.crowded[idx] == buckets, self.parts[idx], 1)


def search_tables(
    vectors: DataFrame, size: int, queries: DataFrame, tables: LshTables, count: int
) -> DataFrame:
    """Return ``query, id, score`` for each query's top ``count`` inner products within its probed buckets.

    Both inputs must have a unique ``id`` and a ``vector`` of the same type and dimension. ``size`` is the row count of
    ``vectors``.
    """
    layout = _plan_shard_layout(vectors, size, tables)

    def route_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _route(rows, tables.buckets(_to_matrix(rows["vector"])), layout, False)
            for rows in _slice_batches(batches)
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _route(rows, tables.probes(_to_matrix(rows["vector"])), layout, True)
            for rows in _slice_batches(batches)
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector_batches, shard = [], None
        for batch in batches:
            num_vectors = batch["is_query"].false_count
            vector_batches += [batch.slice(0, num_vectors)] if num_vectors else []
            for rows in _slice_batches(
                [batch.slice(num_vectors)] if vector_batches else []
            ):
                shard = shard or _Shard(pa.concat_batches(vector_batches))
                yield shard.nearest(rows, count)

    schema = _ROUTED.format(vectors.schema["vector"].dataType.simpleString())
    routed = vectors.mapInArrow(route_vectors, schema).union(
        queries.mapInArrow(route_queries, schema)
    )
    by_shard = routed.repartitionById(layout.shards, "shard").sortWithinPartitions(
        "is_query"
    )
    return _top_k_per_query(
        by_shard.mapInArrow(search_partition, _FOUND).repartition("query").distinct(),
        count,
    )


def brute_force_search(vectors: DataFrame, queries: pa.Table, count: int) -> DataFrame:
    """Run an exact search for a small set of queries, with the same output schema as ``search_tables``.

    The queries are sent to every task, so the vectors are not shuffled.
    """

    def assign_single_bucket(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.append_column("buckets", pa.repeat([0], len(rows)))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches = [
            assign_single_bucket(rows)
            for rows in _slice_batches(queries.combine_chunks().to_batches())
        ]
        shards = (
            _Shard(assign_single_bucket(batch)) for batch in batches if len(batch)
        )
        return (
            shard.nearest(rows, count) for shard in shards for rows in query_batches
        )

    return _top_k_per_query(vectors.mapInArrow(search_partition, _FOUND), count)


def _top_k_per_query(candidates: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= count).drop("rank")


def _plan_shard_layout(
    vectors: DataFrame, size: int, tables: LshTables
) -> _ShardLayout:
    """Choose the number of shards and find the skewed buckets to split.

    A bucket is skewed if it exceeds half a shard, so at most two buckets per shard are collected to the driver.
    """

    @arrow_udf("array<long>")
    def hash_to_buckets(column: pa.Array) -> pa.Array:
        keys = tables.buckets(_to_matrix(column))
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, keys.shape[1]), keys.ravel()
        )

    num_entries = size * len(tables.shifts)
    min_shards = math.ceil(num_entries * len(tables.directions) / SHARD_VALUES)
    num_shards = max(min_shards, vectors.sparkSession.sparkContext.defaultParallelism)
    num_parts = least(
        ceil(col("count") / math.ceil(num_entries / num_shards / 2)), lit(num_shards)
    )
    bucket_sizes = (
        vectors.select(explode(hash_to_buckets("vector")).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    skewed_buckets = sorted(
        bucket_sizes.filter(num_parts > 1).select("bucket", num_parts).collect()
    )
    return _ShardLayout(
        num_shards, *np.array(skewed_buckets, np.int64).reshape(-1, 2).T
    )


def _route(
    rows: pa.RecordBatch, keys: np.ndarray, layout: _ShardLayout, is_query: bool
) -> pa.RecordBatch:
    """Emit each row once per shard that its bucket ``keys`` map to.

    A vector is assigned to one part of a split bucket, while a query is replicated to every part.
    """
    row_idx = np.arange(len(rows)).repeat(keys[0].size)
    keys = keys.ravel()
    num_parts = layout.parts_of(keys)
    if is_query:
        row_idx = row_idx.repeat(num_parts)
        keys = keys.repeat(num_parts)
        part_idx = _concat_ranges(num_parts)
    else:
        part_idx = (
            rows["id"].to_numpy()[row_idx] * 0x2545F4914F6CDD1D >> 32
        ) % num_parts
    routing_keys = (
        row_idx * layout.shards + (keys % layout.shards + part_idx) % layout.shards
    )
    order = routing_keys.argsort()
    routing_keys, offsets = np.unique(routing_keys[order], return_index=True)
    row_idx, shard_ids = np.divmod(routing_keys, layout.shards)
    buckets = pa.ListArray.from_arrays(np.append(offsets, len(keys)), keys[order])
    columns = [
        shard_ids.astype(np.int32),
        np.full(len(routing_keys), is_query),
        rows["id"].take(row_idx),
    ]
    return pa.record_batch(
        [*columns, rows["vector"].take(row_idx), buckets],
        "shard is_query id vector buckets".split(),
    )


class _Shard:
    """An in-memory index over a subset of the buckets from all tables, along with their vectors."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.ids = rows["id"].to_numpy()
        self.vectors = _to_matrix(rows["vector"])
        self.max_norm = np.linalg.norm(self.vectors, axis=1).max()
        self.members = _group_rows_by_bucket(rows["buckets"])
        self.keys = np.fromiter(self.members, np.int64)

    def nearest(self, rows: pa.RecordBatch, count: int) -> pa.RecordBatch:
        """Return each query's top ``count`` candidates across all tables, breaking ties by smallest id."""
        queries = _to_matrix(rows["vector"])
        queries_by_bucket = _group_rows_by_bucket(rows["buckets"], self.keys)
        pairs = np.unique(
            np.concatenate(
                [
                    np.empty(0, np.int64),
                    *self._contenders(queries, queries_by_bucket, count),
                ]
            )
        )
        query_idx, vector_idx = np.divmod(pairs, len(self.ids))
        # Sum in component order so that a pair's score is bit-identical in every shard.
        scores = np.empty(len(pairs))
        chunk_size = _STEP_SCORES // queries.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(pairs), chunk_size)
        ):
            scores[chunk] = (
                queries[query_idx[chunk]] * self.vectors[vector_idx[chunk]]
            ).cumsum(axis=1)[:, -1]
        order = np.lexsort([self.ids[vector_idx], -scores, query_idx])
        top_k = order[_concat_ranges(np.bincount(query_idx)) < count]
        columns = [
            rows["id"].take(query_idx[top_k]),
            self.ids[vector_idx[top_k]],
            scores[top_k],
        ]
        return pa.record_batch(columns, ["query", "id", "score"])

    def _contenders(
        self, queries: np.ndarray, queries_by_bucket: dict[int, np.ndarray], count: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate (query, vector) index pairs, each encoded as a single integer.

        A pair is pruned if ``count`` vectors in one bucket outscore it by more than the floating-point tolerance.
        """
        thresholds = np.full(len(queries), -np.inf)
        tolerance = 1e-12 * self.max_norm * np.linalg.norm(queries, axis=1)
        for key in sorted(queries_by_bucket, key=lambda key: -len(self.members[key])):
            vector_idx = self.members[key]
            vectors = self.vectors[vector_idx].T
            chunk_size = _STEP_SCORES // len(vector_idx) + 1
            for start in range(0, len(queries_by_bucket[key]), chunk_size):
                query_idx = queries_by_bucket[key][start : start + chunk_size]
                scores = queries[query_idx] @ vectors
                if len(vector_idx) >= count:
                    thresholds[query_idx] = np.maximum(
                        thresholds[query_idx],
                        np.partition(scores, -count)[:, -count] - tolerance[query_idx],
                    )
                row, column = np.nonzero(scores >= thresholds[query_idx, None])
                yield query_idx[row] * len(self.ids) + vector_idx[column]


def _group_rows_by_bucket(
    buckets: pa.ListArray, allowed_keys: np.ndarray | None = None
) -> dict[int, np.ndarray]:
    keys = buckets.flatten().to_numpy()
    row_idx = np.arange(len(buckets)).repeat(buckets.value_lengths())
    selected_idx = (
        np.arange(len(keys))
        if allowed_keys is None
        else np.flatnonzero(np.isin(keys, allowed_keys))
    )
    order = selected_idx[keys[selected_idx].argsort()]
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(row_idx[order], offsets[1:])))


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - (lengths.cumsum() - lengths).repeat(lengths)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(np.float64, copy=False)
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _STEP_ROWS)
        for batch in batches
        for start in range(0, len(batch), _STEP_ROWS)
    )
