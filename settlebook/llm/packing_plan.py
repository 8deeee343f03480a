"""Build a bin-packing plan from a length histogram using linear grouping (Fernandez de la Vega and Lueker 1981).

1. Sort the large lengths, split them into equal-count groups, and round each up to its group's maximum.
2. Solve a small linear program over the rounded sizes to find the best mix of sequence configurations.
3. Replace the rounded sizes with actual lengths, which frees some capacity.
4. Pack the small pieces, and the few large ones left after rounding the solution down, with best-fit decreasing.

Identical sequences are planned together, so time and memory depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import attrgetter

import numpy as np

_TOLERANCE = 1e-7
_OPTIMALITY_GAP = 1e-4
_MAX_PIVOTS = 500

LengthQueue = deque[tuple[int, int]]


@dataclass(frozen=True)
class SequenceLayout:
    """A layout shared by ``sequences`` identical sequences. ``contents`` holds ordered (length, count) pairs."""

    sequences: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(
        self, num_sequences: int, length: int, copies: int = 1
    ) -> SequenceLayout:
        return SequenceLayout(
            num_sequences,
            self.room - length * copies,
            (*self.contents, (length, copies)),
        )


def find_best_plan(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_thresholds: Sequence[float],
) -> list[SequenceLayout]:
    """Return the plan with the fewest sequences, trying each of ``small_thresholds`` as the small/large cutoff.

    A high threshold works best when short pieces are common: fewer lengths are rounded, and more are left to fill
    gaps. A low one works best when they are rare. Stops early once a plan's waste is within the rounding overhead.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = {}
    for small_threshold in small_thresholds:
        plan = plan_layouts(histogram, capacity, num_groups, small_threshold)
        plans.setdefault(sum(layout.sequences for layout in plan), plan)
        if min(plans) <= lower_bound * (1 + 1 / num_groups):
            break
    return plans[min(plans)]


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_threshold: float
) -> list[SequenceLayout]:
    """Return layouts that hold exactly the pieces in ``histogram``, a mapping from length to count."""
    if not histogram:
        return []
    # Pieces too long to share a sequence need no planning, and would only make the grouping coarser.
    max_shareable_length = capacity - min(histogram)
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_threshold * capacity < length <= max_shareable_length
    }
    queues = build_linear_groups(large_counts, num_groups)
    sizes = np.array([queue[0][0] for queue in queues], int)
    demands = np.array([sum(count for _, count in queue) for queue in queues], float)

    layouts = []
    for configuration, num_sequences in solve_cutting_stock(sizes, demands, capacity):
        filled_layouts = [SequenceLayout(num_sequences, capacity)]
        for group in np.repeat(np.arange(len(sizes)), configuration):
            filled_layouts = [
                updated
                for layout in filled_layouts
                for updated in _fill_slot(layout, queues[group])
            ]
        layouts += [layout for layout in filled_layouts if layout.contents]

    remaining_counts = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for queue in queues:
        for length, count in queue:
            remaining_counts[length] += count
    return pack_best_fit_decreasing(layouts, remaining_counts, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> list[LengthQueue]:
    """Split pieces, longest first, into equal-count groups, each a queue of (length, count) pairs.

    Groups that round up to the same size are merged.
    """
    remaining = deque(sorted(histogram.items(), reverse=True))
    pieces_per_group = -(-sum(histogram.values()) // num_groups)
    by_size: dict[int, LengthQueue] = {}
    while remaining:
        by_size.setdefault(remaining[0][0], deque()).extend(
            _take_lengths(remaining, pieces_per_group)
        )
    return list(by_size.values())


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the LP relaxation and return each configuration (a count per size) with its sequence count rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory 1961). Every iteration is a feasible
    solution, so the solver can stop once it is within the optimality gap or reaches the pivot limit.
    """
    if not len(sizes):
        return []
    simplex = _Simplex(demands)
    while (initial_rows := np.flatnonzero(simplex.is_initial)).size:
        simplex.pivot(
            _build_greedy_configuration(sizes, initial_rows, capacity), initial_rows
        )

    candidates = simplex.configurations[:1]
    lower_bound = (sizes * demands).sum() / capacity
    for _ in range(_MAX_PIVOTS):
        dual_prices = simplex.inverse.sum(axis=0)
        if (
            values := np.einsum("cs,s->c", candidates, dual_prices)
        ).max() <= 1 + _OPTIMALITY_GAP:
            candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
            values = np.einsum("cs,s->c", candidates, dual_prices)
            lower_bound = max(lower_bound, simplex.uses.sum() / values.max())
        if simplex.uses.sum() <= (1 + _OPTIMALITY_GAP) * lower_bound:
            break
        simplex.pivot(candidates[values.argmax()], np.arange(len(sizes)))
    sequence_counts = (simplex.uses + 1e-3).astype(int).tolist()
    return [
        (configuration.astype(int), count)
        for configuration, count in zip(simplex.configurations, sequence_counts)
        if count > 0
    ]


def pack_best_fit_decreasing(
    layouts: list[SequenceLayout], histogram: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one if there is none."""
    by_free_space = attrgetter("room")
    layouts = sorted(layouts, key=by_free_space)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(layouts, length, key=by_free_space)
            layout = (
                layouts.pop(best_fit_index)
                if best_fit_index < len(layouts)
                else SequenceLayout(count, capacity)
            )
            # The selected sequence remains the best fit as long as another piece of this length fits.
            copies = min(layout.room // length, count)
            num_sequences = min(layout.sequences, count // copies)
            count -= num_sequences * copies
            insort(
                layouts, layout.adding(num_sequences, length, copies), key=by_free_space
            )
            if layout.contents and num_sequences < layout.sequences:
                insort(
                    layouts,
                    replace(layout, sequences=layout.sequences - num_sequences),
                    key=by_free_space,
                )
    return layouts


class _Simplex:
    """A simplex basis of configurations whose ``uses`` meet the demands, initialized with one piece per sequence."""

    def __init__(self, demands: np.ndarray) -> None:
        self.configurations = np.eye(len(demands))
        self.inverse = np.eye(len(demands))
        self.is_initial = np.ones(len(demands), bool)
        # Equal demands make most pivots degenerate, so perturb them slightly to avoid stalling.
        self.uses = demands * (1 + 1e-7 * np.random.default_rng(0).random(len(demands)))

    def pivot(self, entering: np.ndarray, eligible_rows: np.ndarray) -> None:
        """Bring ``entering`` into the basis, choosing the leaving row from ``eligible_rows`` by the ratio test."""
        nonzero = np.flatnonzero(entering)
        direction = (self.inverse[:, nonzero] * entering[nonzero]).sum(axis=1)
        decreasing_rows = eligible_rows[direction[eligible_rows] > _TOLERANCE]
        changed_rows = np.flatnonzero(direction)
        leaving = decreasing_rows[
            (self.uses[decreasing_rows] / direction[decreasing_rows]).argmin()
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self.inverse[leaving] / direction[leaving]
        self.uses -= step * direction
        self.inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        self.uses[leaving], self.inverse[leaving], self.configurations[leaving] = (
            step,
            pivot_row,
            entering,
        )
        self.is_initial[leaving] = False


def _build_greedy_configuration(
    sizes: np.ndarray, allowed_indices: np.ndarray, capacity: int
) -> np.ndarray:
    """Fill a sequence by repeatedly adding the longest allowed size that fits. Used to warm-start the solver."""
    configuration = np.zeros(len(sizes))
    free_space = capacity
    while len(candidates := allowed_indices[sizes[allowed_indices] <= free_space]):
        longest = candidates[sizes[candidates].argmax()]
        configuration[longest], free_space = divmod(free_space, sizes[longest])
    return configuration


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, via an unbounded knapsack on the space left."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_values[remaining] + dual_prices, 0
        )
        best_values[capacities] = candidate_values.max(axis=1).clip(min=0)
        last_added[capacities] = np.where(
            best_values[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_added[capacities] >= 0)):
        size_indices = last_added[capacities[active_rows]]
        configurations[active_rows, size_indices] += 1
        capacities[active_rows] -= sizes[size_indices]
    return configurations


def _fill_slot(layout: SequenceLayout, queue: LengthQueue) -> Iterator[SequenceLayout]:
    """Fill the next slot in each sequence with an actual length from ``queue``, until the queue is empty."""
    num_unfilled = layout.sequences
    for length, count in _take_lengths(queue, layout.sequences):
        num_unfilled -= count
        yield layout.adding(count, length)
    if num_unfilled:
        yield replace(layout, sequences=num_unfilled)


def _take_lengths(queue: LengthQueue, num_pieces: int) -> list[tuple[int, int]]:
    taken = []
    while queue and num_pieces:
        length, count = queue.popleft()
        if count > num_pieces:
            queue.appendleft((length, count - num_pieces))
        taken.append((length, min(count, num_pieces)))
        num_pieces -= taken[-1][1]
    return taken
