"""Exact Hamming-distance search over 64-bit fingerprints, implemented as a range join on a popcount grid.

Embedding: a fingerprint is split into 32 two-bit segments, and each segment's popcount is one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Longer segments give a much weaker bound because their popcounts
concentrate around the mean.

Range join: with a single grid over all axes, a point would have to probe about 200,000 cells to cover a radius of
four. However, points within radius r differ on at most r axes. The axes are therefore split into r + k groups, and a
grid of unit cells is built for every combination of k groups, so nearby points share a cell in at least one grid.
Candidate pairs within a cell are filtered by Manhattan distance, then verified by exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.llm.lookups import salted_lookup_join
from tillbook.operators.joins import repartition_for_fanout

AXES = tuple(0b11 << shift for shift in range(0, 64, 2))
_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount.
_AXIS_MATCH_PROBABILITY = 3 / 8
# Cells up to this size are compared by brute force; for larger cells, a finer grid is cheaper.
_MAX_BRUTE_FORCE_POINTS = 128


def embed_fingerprint(fingerprint: Column) -> Column:
    """Embed a fingerprint as a point packed into a long, replacing each segment with its unary popcount (00, 01, 11).

    With this encoding, the Manhattan distance between two points equals the number of bits in which they differ.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, block_size: int = 50_000
) -> DataFrame:
    """Return ``node, other`` edges that form the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be materialized and distinct. Cells with more than ``block_size`` points are split into
    blocks, and each pair of blocks gets its own tile, so no task holds an unbounded cell. A tile emits at most one edge
    per point, regardless of how many pairs match. The number of grids scales with the input to keep cells small.
    Neither the block size nor the number of grids affects the resulting components.
    """
    if not 0 <= radius < len(AXES) // 2:
        raise ValueError(
            f"The bit distance must be from 0 to {len(AXES) // 2 - 1}, not {radius}"
        )
    masks = _grid_masks(
        AXES, radius, _choose_groups_per_grid(fingerprints.count(), radius, block_size)
    )
    points = fingerprints.toDF("node").withColumn(
        "point", embed_fingerprint(col("node"))
    )
    cells = points.withColumn(
        "mask", explode(array(*(lit(int(mask)) for mask in masks)))
    ).select(
        "node", xxhash64("mask", col("point").bitwiseAND(col("mask"))).alias("cell")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, nodes, embeddings in _rebatch_by_tile(batches):
            yield pa.record_batch(
                _spanning_forest(tiles, nodes, embeddings, radius), ["node", "other"]
            )

    tiled = repartition_for_fanout(
        _assign_tiles(cells, block_size), "tile"
    ).sortWithinPartitions("tile")
    return tiled.select("tile", "node", embed_fingerprint(col("node"))).mapInArrow(
        build_edges, "node long, other long"
    )


def _choose_groups_per_grid(num_points: int, radius: int, block_size: int) -> int:
    """Return the fewest groups, capped at four, that keep a random point's expected cell size to a tenth of a block."""
    for num_groups in range(1, 4):
        if (
            num_points
            * _AXIS_MATCH_PROBABILITY
            ** (len(AXES) * num_groups / (radius + num_groups))
            <= block_size / 10
        ):
            return num_groups
    return 4


def _grid_masks(axes: Sequence[int], radius: int, groups_per_grid: int) -> np.ndarray:
    """Return one bitmask per grid, selecting the bits of a point that form its cell key."""
    groups = [
        sum(axes[start :: radius + groups_per_grid])
        for start in range(radius + groups_per_grid)
    ]
    return np.array(
        [sum(subset) for subset in combinations(groups, groups_per_grid)], np.uint64
    ).view(np.int64)


def _assign_tiles(cells: DataFrame, block_size: int) -> DataFrame:
    """Return ``tile, node`` rows, with one tile per normal cell and one per pair of blocks in a skewed cell."""
    cell_sizes = cells.groupBy(col("cell").alias("key")).agg(
        F.count("*").alias("key_rows")
    )
    skewed_cells = cell_sizes.withColumn(
        "blocks", ceil(col("key_rows") / block_size)
    ).filter(col("blocks") > 2)
    num_blocks = coalesce("blocks", lit(2))
    return (
        salted_lookup_join(cells, col("cell"), skewed_cells, col("node"))
        .withColumn("own", pmod(xxhash64("node", "cell"), num_blocks))
        .withColumn(
            "partner",
            explode(array_remove(sequence(lit(0), num_blocks - 1), col("own"))),
        )
        .select(
            xxhash64("cell", least("own", "partner"), greatest("own", "partner")).alias(
                "tile"
            ),
            "node",
        )
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile so that no tile spans batches, yielding arrays with one row per input column."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [pending, np.array([column.to_numpy() for column in batch.columns])]
        )
        complete, pending = np.hsplit(
            columns, [np.searchsorted(columns[0], columns[0, -1])]
        )
        yield complete
    yield pending


def _spanning_forest(
    tiles: np.ndarray, nodes: np.ndarray, points: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Return an edge from each non-root fingerprint to its root, the smallest in its component within these tiles."""
    nodes, first_indices, members = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    points = points[first_indices]
    roots = np.arange(len(nodes))
    for left, right in _iter_candidate_pairs(members, tiles, points, radius):
        in_range = _hamming_distance(points[left], points[right]) <= radius
        left, right = left[in_range], right[in_range]
        is_match = _hamming_distance(nodes[left], nodes[right]) <= radius
        _union_pairs(roots, left[is_match], right[is_match])
    is_non_root = nodes != nodes[roots]
    return [nodes[is_non_root], nodes[roots[is_non_root]]]


def _iter_candidate_pairs(
    members: np.ndarray, cells: np.ndarray, points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of member pairs that share a cell, recursively subdividing large cells on the axes that vary."""
    order = np.argsort(cells, kind="stable")
    members, cells = members[order], cells[order]
    _, starts, sizes = np.unique(cells, return_index=True, return_counts=True)
    ends = np.repeat(starts + sizes, sizes)
    for start in starts[sizes > _MAX_BRUTE_FORCE_POINTS]:
        bucket = members[start : ends[start]]
        varying = int(np.bitwise_or.reduce(points[bucket] ^ points[bucket[0]]))
        subgrids = [
            points[bucket] & mask
            for mask in _grid_masks(
                [axis for axis in AXES if axis & varying], radius, 1
            )
        ]
        if (
            sum((np.unique_counts(grid).counts ** 2).sum() for grid in subgrids)
            < len(bucket) ** 2 / 2
        ):
            ends[start : ends[start]] = 0
            for grid in subgrids:
                yield from _iter_candidate_pairs(bucket, grid, points, radius)
    indices = np.arange(len(members))
    for offset in count(1):
        indices = indices[indices + offset < ends[indices]]
        if not len(indices):
            return
        yield members[indices], members[indices + offset]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every entry of ``roots`` points directly to a root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
