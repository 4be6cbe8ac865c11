"""Multi-probe LSH with 2-stable projections (Datar et al. 2004; Lv et al. 2007) for maximum inner product search.

Vectors are scaled into the unit ball and mapped onto the unit sphere by appending a coordinate; queries are normalised
and padded with a zero (Neyshabur and Srebro 2015). Maximising the inner product is then equivalent to minimising the
Euclidean distance, which these hashes preserve.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

# Tuning grid: slot widths as multiples of the 90th-percentile neighbour distance, and hashes per table.
_WIDTHS = (2.5, 4.0)
_HASH_COUNTS = range(2, 34, 2)
# A probe costs about as much as scoring this many candidates.
_PROBE_COST = 20


class LshTables(NamedTuple):
    """LSH tables that bucket a vector by its slots ``floor((a · v + b) / width)`` along Gaussian directions a.

    A linear hash combines the slots and the table index into one long, so the adjacent bucket along any direction can
    be computed with a single addition.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    max_norm: float

    @classmethod
    def draw(
        cls,
        dimensions: int,
        max_norm: float,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
    ) -> LshTables:
        """Generate tables deterministically from these parameters. With zero hashes, all vectors share one bucket."""
        rng = np.random.default_rng([tables, hashes])
        directions = rng.standard_normal((dimensions + 1, tables * hashes)) / width
        multipliers = rng.integers(-(2**62), 2**62, (tables, hashes + 1))
        return cls(
            directions,
            rng.random((tables, hashes)),
            multipliers,
            probe_sequence(hashes, probes),
            max_norm,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table."""
        return self._mix(
            np.floor(self._project(project_vectors_to_sphere(vectors, self.max_norm)))
        )

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query and table, most promising first."""
        projected = self._project(project_queries_to_sphere(queries))
        slots = np.floor(projected)
        boundary_distances = np.concatenate(
            [projected - slots, slots + 1 - projected], axis=2
        )
        bucket_deltas = np.concatenate(
            [-self.multipliers[:, 1:], self.multipliers[:, 1:]], axis=1
        )[None]
        sorted_deltas = np.take_along_axis(
            bucket_deltas, boundary_distances.argsort(axis=2), axis=2
        )
        return self._mix(slots)[:, :, None] + sorted_deltas @ self.perturbations.T

    def _project(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.directions).reshape(
            len(points), *self.shifts.shape
        ) + self.shifts

    def _mix(self, slots: np.ndarray) -> np.ndarray:
        return self.multipliers[:, 0] + (
            slots.astype(np.int64) * self.multipliers[:, 1:]
        ).sum(axis=2)


def project_vectors_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map indexed vectors onto the unit sphere by scaling them and appending a coordinate."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def project_queries_to_sphere(queries: np.ndarray) -> np.ndarray:
    """Map queries onto the unit sphere by normalising them and appending a zero."""
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


def probe_sequence(hashes: int, probes: int) -> np.ndarray:
    """Return the first ``probes`` perturbation sets as rows of 0/1 flags, by decreasing success probability.

    Column j flags crossing the query's j-th nearest slot boundary. The probability that a neighbour lies beyond a set
    of boundaries decreases with the sum of their squared distances, whose expected values are query-independent. A
    heap yields the sets by increasing sum. A set cannot cross both boundaries of one slot (columns j and
    2 * hashes - 1 - j).
    """
    rank = np.arange(1, hashes + 1)
    near_scores = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_scores = np.concatenate(
        [near_scores, (1 - rank / (hashes + 1) + near_scores)[::-1]]
    ).tolist()
    sets = [()]
    heap = [(expected_scores[0], (0,))] if hashes else []
    while heap and len(sets) < probes:
        _, crossed = heapq.heappop(heap)
        if not any(2 * hashes - 1 - boundary in crossed for boundary in crossed):
            sets.append(crossed)
        if (next_boundary := crossed[-1] + 1) < 2 * hashes:
            for successor in (
                (*crossed[:-1], next_boundary),
                (*crossed, next_boundary),
            ):
                heapq.heappush(
                    heap,
                    (
                        sum(expected_scores[boundary] for boundary in successor),
                        successor,
                    ),
                )
    return np.array(
        [[boundary in crossed for boundary in range(2 * hashes)] for crossed in sets],
        np.int64,
    )


def tune_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    num_vectors: int,
    max_norm: float,
    tables: int,
    max_probes: int,
    recall: float,
) -> LshTables:
    """Grid-search for the cheapest tables and probe count that reach the target ``recall``.

    Row i of ``neighbours`` is a true neighbour of row i of ``queries``. The candidate count is estimated from a random
    ``sample`` of the ``num_vectors`` indexed vectors. Falls back to exhaustive search if no configuration reaches the
    target.
    """
    dimensions = queries.shape[1]
    distances = np.linalg.norm(
        project_queries_to_sphere(queries)
        - project_vectors_to_sphere(neighbours, max_norm),
        axis=1,
    )
    radius = max(np.quantile(distances, 0.9), 1e-6)
    queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    best = LshTables.draw(dimensions, max_norm, 1, 0, 1.0, 1)
    best_cost = np.inf
    for width in _WIDTHS:
        for hashes in _HASH_COUNTS:
            lsh = LshTables.draw(
                dimensions, max_norm, tables, hashes, width * radius, max_probes
            )
            probed = lsh.probes(queries)
            hits = (probed[query_indices] == lsh.buckets(neighbours)[:, :, None]).any(
                axis=1
            )
            meets_recall = np.maximum.accumulate(hits, axis=1).mean(axis=0) >= recall
            if not meets_recall[-1]:
                break
            probed = probed[:, :, : meets_recall.argmax() + 1]
            sample_buckets = np.sort(lsh.buckets(sample), axis=None)
            num_candidates = (
                sample_buckets.searchsorted(probed, "right")
                - sample_buckets.searchsorted(probed)
            ).sum()
            if (
                cost := num_candidates * num_vectors / len(sample)
                + _PROBE_COST * probed.size
            ) < best_cost:
                best = lsh._replace(perturbations=lsh.perturbations[: probed.shape[2]])
                best_cost = cost
    return best
