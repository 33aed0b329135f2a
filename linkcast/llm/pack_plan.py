"""Plan sequence packing patterns and their repeat counts from the length histogram alone.

Patterns of up to three lengths that fill a sequence exactly are fitted to the histogram by
non-negative least squares (Krell et al., 2021, "Efficient sequence packing without
cross-contamination"). The cost depends on the sequence length, not on the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# Stop fitting when a pattern search reduces the squared error by less than this fraction.
_MIN_IMPROVEMENT = 0.02
_STEP_TOLERANCE = 1e-4


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times, with ``parts`` as ``(length, copies)`` pairs."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that exactly cover ``histogram``, whose last index is the sequence length."""
    remaining = histogram.astype(np.int64)
    fitted_patterns = _round_repeats(*fit_repeats(histogram), remaining)
    return fitted_patterns + best_fit_decreasing(remaining)


def fit_repeats(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return exact-fill patterns as rows of three lengths (0 if unused), and their fitted repeats.

    Uses an active-set method: search all patterns for those that would reduce the error most,
    fit the repeat counts of the selected patterns, and drop any whose count falls to zero.
    """
    target = histogram.astype(float)
    patterns = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    residual = target
    while True:
        prev_error = residual @ residual
        candidates = np.concatenate(
            [patterns, _steepest_patterns(residual, histogram > 0)]
        )
        patterns, first_indices = np.unique(candidates, axis=0, return_index=True)
        initial_repeats = np.pad(repeats, (0, len(candidates) - len(repeats)))[
            first_indices
        ]
        repeats = _fit_least_squares(patterns, target, initial_repeats)
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
        residual = target - _count_used_pieces(patterns, repeats, len(target))
        if not 0.25 < residual @ residual < (1 - _MIN_IMPROVEMENT) * prev_error:
            return patterns, repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, updating all identical sequences in one step."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[PackingPattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(free_space: int, pattern: PackingPattern) -> None:
        if pattern.repeats and pattern.parts:
            by_free_space[free_space].append(pattern)
            insort(free_spaces, free_space)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_idx = bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(best_idx) if best_idx < len(free_spaces) else capacity
            )
            parts, repeats = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else PackingPattern((), remaining)
            )
            copies = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // copies)
            add_pattern(free_space, PackingPattern(parts, repeats - n_filled))
            add_pattern(
                free_space - copies * length,
                PackingPattern((*parts, (length, copies)), n_filled),
            )
            remaining -= n_filled * copies
    return [pattern for patterns in by_free_space.values() for pattern in patterns]


def _steepest_patterns(residual: np.ndarray, is_present: np.ndarray) -> np.ndarray:
    """For each length, find the exact-fill pattern containing it with the largest total residual."""
    capacity = len(residual) - 1
    gain = np.where(is_present, residual, -np.inf)
    gain[0] = 0
    selected = []
    for length in np.flatnonzero(is_present)[::-1].tolist():
        free_space = capacity - length
        pair_gain = gain[: free_space + 1] + gain[free_space::-1]
        second_length = int(pair_gain.argmax())
        slope = gain[length] + pair_gain[second_length]
        if slope > 0:
            selected.append(
                sorted(
                    (length, second_length, free_space - second_length), reverse=True
                )
            )
            # Discount this pattern's gains so later lengths don't all pair with the same length.
            gain[selected[-1]] -= slope / 3
            gain[0] = 0
    return np.array(selected, np.int64).reshape(-1, 3)


def _count_used_pieces(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    counts = np.bincount(patterns.ravel(), np.repeat(repeats, 3), size)
    counts[0] = 0
    return counts


def _fit_least_squares(
    patterns: np.ndarray, target: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """Fit repeats by accelerated projected gradient descent, with a safe step size per pattern."""
    first, second, third = patterns.T.copy()
    step = 1 / _count_used_pieces(patterns, np.ones(len(patterns)), len(target))[
        patterns
    ].sum(axis=1)
    lookahead, momentum_steps = repeats, 0
    while True:
        residual = target - _count_used_pieces(patterns, lookahead, len(target))
        updated = np.maximum(
            lookahead + step * (residual[first] + residual[second] + residual[third]), 0
        )
        if np.abs(updated - lookahead).sum() <= _STEP_TOLERANCE * updated.sum():
            return updated
        momentum_steps = (
            momentum_steps + 1 if (updated - lookahead) @ (updated - repeats) > 0 else 0
        )
        lookahead = updated + momentum_steps / (momentum_steps + 3) * (
            updated - repeats
        )
        repeats = updated


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> list[PackingPattern]:
    """Round the repeats, capped by the available pieces, and decrement ``remaining`` in place."""
    rounded = []
    for i in np.argsort(-repeats, kind="stable"):
        parts = tuple(Counter(filter(None, patterns[i].tolist())).items())
        count = min(
            round(repeats[i]),
            *(remaining[length] // copies for length, copies in parts)
        )
        if count:
            rounded.append(PackingPattern(parts, int(count)))
            for length, copies in parts:
                remaining[length] -= count * copies
    return rounded
