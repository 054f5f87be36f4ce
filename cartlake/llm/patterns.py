"""Plan sequence packing from the length histogram alone (Krell et al. 2021).

The plan's size and cost depend on the capacity of a sequence, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

from cartlake.llm.blocks import find_run_starts

PackingPlan = Counter[tuple[int, ...]]

_TOLERANCE = 0.02
_MAX_EXTENSIONS = 60
_STEPS_PER_EXTENSION = 150


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Return the number of sequences to build from each length pattern to pack all pieces.

    ``histogram[n]`` is the number of pieces of length n, up to the capacity. Counts for patterns
    that fill a sequence exactly are fitted to the histogram, rounded down and capped by the
    available pieces. The remaining pieces are packed with best-fit decreasing.

    The fit runs twice, weighting errors by pieces and by tokens; the latter works better when
    short pieces are scarce. The plan with fewer sequences is returned.
    """
    patterns = enumerate_exact_patterns(histogram)
    lengths = np.arange(len(histogram))
    weightings = (np.sign(lengths), lengths / lengths[-1])
    plans = [
        _round_to_plan(patterns, fit_pattern_counts(patterns, histogram, w), histogram)
        for w in weightings
    ]
    return min(plans, key=Counter.total)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill a sequence exactly.

    Each pattern is sorted in descending order and padded with zeros.
    """
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    patterns = [np.zeros((0, 3), np.int64)]
    for longest in np.flatnonzero(histogram):
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[is_present[middle] & is_present[remaining - middle]]
        patterns.append(
            np.column_stack([np.full_like(middle, longest), middle, remaining - middle])
        )
    return np.concatenate(patterns)


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern counts to the histogram using non-negative least squares.

    ``weights`` scales each length's squared error and must be 0 for length 0. The problem is
    solved on a small active set of patterns. Each iteration adds the pattern with the highest gain
    for each longest length and drops those with a zero count, until no pattern would reduce the
    error. This keeps the solution sparse, which limits rounding error.
    """
    counts = np.zeros(len(patterns))
    active_set = np.zeros(0, np.int64)
    for _ in range(_MAX_EXTENSIONS):
        residual = _residual_histogram(
            patterns[active_set], counts[active_set], histogram
        )
        gains = (weights * residual)[patterns].sum(axis=1)
        candidates = np.flatnonzero(gains > _TOLERANCE)
        if not len(candidates):
            break
        candidates = candidates[
            np.lexsort((-gains[candidates], patterns[candidates, 0]))
        ]
        active_set = np.union1d(
            active_set, candidates[find_run_starts(patterns[candidates, 0])]
        )
        counts[active_set] = _run_projected_gradient(
            patterns[active_set], counts[active_set], histogram, weights
        )
        active_set = active_set[counts[active_set] > 0]
    return counts


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Run best-fit decreasing bin packing, grouping sequences that share a pattern."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, tuple[int, ...], int]] = []
    for length in map(int, np.flatnonzero(histogram)[::-1]):
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(groups, (length,))
            fits_existing = index < len(groups)
            free_space, pattern, count = (
                groups.pop(index) if fits_existing else (capacity, (), remaining)
            )
            pieces_per_sequence = min(free_space // length, remaining)
            num_sequences = min(count, remaining // pieces_per_sequence)
            insort(
                groups,
                (
                    free_space - pieces_per_sequence * length,
                    pattern + (length,) * pieces_per_sequence,
                    num_sequences,
                ),
            )
            if fits_existing and num_sequences < count:
                insort(groups, (free_space, pattern, count - num_sequences))
            remaining -= pieces_per_sequence * num_sequences
    plan = Counter()
    for _, pattern, count in groups:
        plan[pattern] += count
    return plan


def _round_to_plan(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> PackingPlan:
    plan = Counter()
    remaining = histogram.astype(np.int64)
    rounded = np.floor(counts + 2 * _TOLERANCE)
    for index in np.lexsort((-rounded, -patterns[:, 0], rounded == 0))[
        : np.count_nonzero(rounded)
    ]:
        lengths = tuple(int(length) for length in patterns[index] if length)
        max_sequences = min(
            remaining[length] // n for length, n in Counter(lengths).items()
        )
        plan[lengths] = num_sequences = int(min(rounded[index], max_sequences))
        np.subtract.at(remaining, list(lengths), num_sequences)
    return plan + best_fit_decreasing(remaining)


def _residual_histogram(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    return histogram - np.bincount(
        patterns.ravel(), np.repeat(counts, 3), len(histogram)
    )


def _run_projected_gradient(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent on the pattern counts.

    A pattern's step size is smaller the more patterns share its lengths.
    """
    step_sizes = 1 / (weights * np.bincount(patterns.ravel(), minlength=len(weights)))[
        patterns
    ].sum(1)
    lookahead = counts
    for n in range(_STEPS_PER_EXTENSION):
        gains = (weights * _residual_histogram(patterns, lookahead, histogram))[
            patterns.T
        ].sum(axis=0)
        previous = counts
        counts = np.maximum(lookahead + step_sizes * gains, 0)
        lookahead = counts + n / (n + 3) * (counts - previous)
    return counts
