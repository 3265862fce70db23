"""Plan bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

All functions operate on counts of identical items. A plan has at most a few layouts per possible length, so its size
and cost depend on the capacity and not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 30


class Layout(NamedTuple):
    """A layout shared by ``copies`` sequences, with ``slots`` given as ``(length, count)`` pairs."""

    slots: tuple[tuple[int, int], ...]
    copies: int

    @property
    def used(self) -> int:
        """The number of tokens in one sequence with this layout."""
        return sum(length * count for length, count in self.slots)


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, large_share: float, groups: int
) -> list[Layout]:
    """Return layouts with exactly one slot per item in ``histogram``, a mapping of length to count.

    Items longer than ``large_share`` of the capacity are split into ``groups`` groups of equal cardinality and
    rounded up to their group's maximum length. A linear programme finds the best configurations of the rounded
    sizes. The actual lengths are then substituted back, and all other items are packed by best fit.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    large_items = {
        length: count
        for length, count in histogram.items()
        if large_share * capacity < length < capacity
    }
    groups_by_size = build_linear_groups(large_items, groups)
    sizes = np.array(list(groups_by_size), np.int64)
    demand = np.array(
        [sum(count for _, count in group) for group in groups_by_size.values()],
        np.int64,
    )
    layouts = [
        layout
        for configuration, copies in solve_configuration_lp(sizes, demand, capacity)
        for layout in _expand_configuration(
            [groups_by_size[size] for size in np.repeat(sizes, configuration).tolist()],
            copies,
        )
    ]
    remaining = dict(histogram)
    for layout in layouts:
        for length, count in layout.slots:
            remaining[length] -= count * layout.copies
    return pack_best_fit(layouts, remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded-up length to its ``(length, count)`` pairs, merging groups with the same rounded length."""
    queue = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // groups)
    groups_by_size: dict[int, deque[tuple[int, int]]] = {}
    while queue:
        groups_by_size.setdefault(queue[0][0], deque()).extend(
            _take(queue, cardinality)
        )
    return groups_by_size


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield configurations (counts per size) and their copy counts, leaving at most a few items per size unassigned.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal-sized groups cause many ties, so perturb the demand to avoid stalling on degenerate pivots.
    perturbed_demand = demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if entering @ dual_prices <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = rows[(inverse[rows] @ perturbed_demand / direction[rows]).argmin()]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    solution = inverse @ demand + 1e-6
    remaining = demand.copy()
    rounded_down = [(row, int(value)) for row, value in enumerate(solution)]
    rounded_up = [
        (row, 1) for row in np.argsort(-(solution % 1)) if solution[row] % 1 > 1e-3
    ]
    for row, target_copies in rounded_down + rounded_up:
        is_used = basis[row] > 0
        if (
            copies := min(
                target_copies, int((remaining[is_used] // basis[row, is_used]).min())
            )
        ) > 0:
            remaining -= copies * basis[row]
            yield basis[row], copies


def pack_best_fit(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack items into ``layouts`` by best-fit decreasing, opening a new sequence when an item fits in none."""
    by_free_space = sorted((capacity - layout.used, layout) for layout in layouts)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(by_free_space, length, key=lambda entry: entry[0])
            free_space, layout = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else (capacity, Layout((), count))
            )
            # The chosen sequence remains the best fit after each item, so add as many as fit at once.
            per_sequence = min(free_space // length, count)
            copies = min(layout.copies, count // per_sequence)
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    Layout((*layout.slots, (length, per_sequence)), copies),
                ),
            )
            if layout.slots and copies < layout.copies:
                insort(
                    by_free_space,
                    (free_space, Layout(layout.slots, layout.copies - copies)),
                )
            count -= per_sequence * copies
    return [layout for _, layout in by_free_space]


def _take(queue: deque[tuple[int, int]], n_items: int) -> deque[tuple[int, int]]:
    taken: deque[tuple[int, int]] = deque()
    while queue and n_items:
        length, count = queue.popleft()
        if count > n_items:
            queue.appendleft((length, count - n_items))
        taken.append((length, min(count, n_items)))
        n_items -= taken[-1][1]
    return taken


def _expand_configuration(
    slot_groups: list[deque[tuple[int, int]]], copies: int
) -> Iterator[Layout]:
    """Fill ``copies`` of a configuration with actual lengths, pairing the longest items to consolidate free space."""
    slots = [_take(group, copies) for group in slot_groups]
    while slots[0]:
        layout_copies = min(slot[0][1] for slot in slots)
        yield Layout(
            tuple((_take(slot, layout_copies)[0][0], 1) for slot in slots),
            layout_copies,
        )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the configuration with the highest total price. Capacities are solved in batches of ``sizes.min()``."""
    step = int(sizes.min())
    padded = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + step + 1)])
    values = padded[capacity:]
    windows = sliding_window_view(padded, step)
    for free_space in range(step, capacity + 1, step):
        is_eligible = (sizes < free_space + step) & (prices > 0)
        candidates = (
            windows[capacity + free_space - sizes[is_eligible]]
            + prices[is_eligible, None]
        )
        values[free_space : free_space + step] = candidates.max(axis=0, initial=0)
    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while values[free_space] > 0:
        best_index = (padded[capacity + free_space - sizes] + prices).argmax()
        configuration[best_index] += 1
        free_space -= sizes[best_index]
    return configuration
