"""Plan which combinations of lengths to pack together, using only the length histogram.

The method is non-negative least-squares histogram packing (Krell, Kosec, Perez and Fitzgibbon 2021). Its cost depends
on the capacity of a sequence, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

# Offsets added to the fitted repeat counts before rounding down. Lower offsets leave more short pieces to fill the
# gaps between leftover pieces, which helps when there are few pieces of each length.
_ROUNDINGS = (0.5, 1e-6, -0.5, -1.0)
_MAX_PENDING_UPDATES = 32


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences to build for each length pattern, so that every piece is packed exactly once.

    ``histogram[n]`` is the number of pieces of n tokens, and its last index is the capacity. Repeat counts of the
    exact-fit patterns are fitted to the histogram, and the rounding that needs the fewest sequences is chosen. Counts
    are capped by the available pieces, and leftover pieces are packed with best-fit decreasing.
    """
    patterns = enumerate_exact_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    plans = (
        _complete_plan(patterns, repeats + offset, histogram) for offset in _ROUNDINGS
    )
    return min(plans, key=Counter.total)


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    remaining = histogram.astype(np.int64)
    plan: Counter[Pattern] = Counter()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats >= 1)]:
        pattern = tuple(int(length) for length in patterns[index] if length)
        if count := min(
            int(repeats[index]),
            *(int(remaining[length]) // pattern.count(length) for length in pattern),
        ):
            plan[pattern] = count
            np.subtract.at(remaining, list(pattern), count)
    return plan + best_fit_decreasing(remaining)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all exact-fit patterns of up to three observed lengths, each sorted longest first and zero-padded."""
    capacity = len(histogram) - 1
    usable = np.append(True, histogram[1:] > 0)
    patterns = [np.empty((0, 3), np.int64)]
    for longest in np.flatnonzero(usable)[1:]:
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[usable[middle] & usable[remaining - middle]]
        patterns.append(
            np.column_stack([np.full_like(middle, longest), middle, remaining - middle])
        )
    return np.concatenate(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are lengths, so rounding has little
    effect. It stops once every gradient is below half a piece, as further gains would be lost in rounding.
    """
    target = histogram.astype(float)
    first, second, third = np.ascontiguousarray(patterns.T)
    active = _ActiveSet(patterns, target)
    values = np.empty(0)
    error = np.inf
    while len(patterns):
        residual = active.residual(values)
        gradient = residual[first] + residual[second] + residual[third]
        previous_error, error = error, residual @ residual
        if (
            error >= previous_error
            or gradient.max() < 0.5
            or not active.add(int(gradient.argmax()))
        ):
            break
        values = np.append(values, 0.0)
        while (negative := np.flatnonzero((solution := active.solve(values)) < 0)).size:
            steps = values[negative] / (values[negative] - solution[negative])
            values = active.remove(
                negative[steps.argmin()], values + steps.min() * (solution - values)
            )
        values = solution
    repeats = np.zeros(len(patterns))
    repeats[active.chosen] = values
    return repeats


class _ActiveSet:
    """The active patterns and the incrementally maintained inverse of their Gram matrix.

    Each change is a rank-one update. Applying one rewrites the whole matrix, so updates are buffered and batched.
    Products use single-threaded ``einsum`` because they are too small to justify the BLAS threading overhead.
    """

    def __init__(self, patterns: np.ndarray, target: np.ndarray) -> None:
        self.patterns, self.wanted = patterns, target
        self.chosen = np.empty(0, np.int64)
        self._inverse = np.zeros((len(target), len(target)))
        self._directions = np.zeros((_MAX_PENDING_UPDATES, len(target)))
        self._scales = np.empty(0)

    def residual(self, values: np.ndarray) -> np.ndarray:
        """Return the number of pieces of each length left unpacked by these repeat counts, ignoring padding."""
        residual = self.wanted - np.bincount(
            self.patterns[self.chosen].ravel(), values.repeat(3), len(self.wanted)
        )
        residual[0] = 0
        return residual

    def solve(self, values: np.ndarray) -> np.ndarray:
        """Return the unconstrained optimum, computed as a correction to ``values`` to limit rounding error buildup."""
        return values + self._inverse_times(
            self.residual(values)[self.patterns[self.chosen]].sum(axis=1)
        )

    def add(self, index: int) -> bool:
        """Add a pattern unless it is a linear combination of the active ones. Return whether it was added."""
        column = np.bincount(self.patterns[index], minlength=len(self.wanted)).astype(
            float
        )
        column[0] = 0
        inner_products = column[self.patterns[self.chosen]].sum(axis=1)
        coefficients = self._inverse_times(inner_products)
        if (schur_complement := column @ column - inner_products @ coefficients) < 1e-9:
            return False
        position = len(self.chosen)
        self.chosen = np.append(self.chosen, index)
        self._inverse[position, :] = self._inverse[:, position] = self._directions[
            :, position
        ] = 0
        self._update(np.append(coefficients, -1.0), 1 / schur_complement)
        return True

    def remove(self, position: int, values: np.ndarray) -> np.ndarray:
        """Remove the pattern at ``position``, replacing it with the last one. Return ``values`` in the new order."""
        last = len(self.chosen) - 1
        row = self._inverse_times(np.eye(1, last + 1, position)[0])
        self._update(row, -1 / row[position])
        for array in (
            self._inverse,
            self._inverse.T,
            self._directions.T,
            self.chosen,
            values,
        ):
            array[position] = array[last]
        self.chosen = self.chosen[:last]
        return values[:last]

    def _inverse_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply by the inverse Gram matrix. Vectors are sparse apart from rounding noise, so few rows are read."""
        nonzero = np.flatnonzero(np.abs(vector) > 1e-7)
        pending = self._directions[: len(self._scales), : len(vector)]
        weights = self._scales * np.einsum("ij,j", pending[:, nonzero], vector[nonzero])
        return np.einsum(
            "i,ij", vector[nonzero], self._inverse[nonzero, : len(vector)]
        ) + np.einsum("i,ij", weights, pending)

    def _update(self, direction: np.ndarray, scale: float) -> None:
        size = len(direction)
        pending = self._directions[:, :size]
        pending[len(self._scales)] = direction
        self._scales = np.append(self._scales, scale)
        if len(self._scales) == _MAX_PENDING_UPDATES:
            self._inverse[:size, :size] += np.einsum(
                "ik,kj", np.ascontiguousarray(pending.T * self._scales), pending
            )
            self._scales = np.empty(0)


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing on a histogram, filling sequences with the same pattern in bulk."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in map(int, np.flatnonzero(histogram)[::-1]):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (
                    space
                    for space in range(length, capacity)
                    if by_free_space.get(space)
                ),
                capacity,
            )
            pattern, num_sequences = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, num_filled)
            )
            if pattern and num_filled < num_sequences:
                by_free_space[free_space].append((pattern, num_sequences - num_filled))
            remaining -= num_filled * per_sequence
    plan: Counter[Pattern] = Counter()
    for group in by_free_space.values():
        for pattern, num_sequences in group:
            plan[pattern] += num_sequences
    return plan
