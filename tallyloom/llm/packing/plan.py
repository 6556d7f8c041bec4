"""Plan sequence packing using only the histogram of piece lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The cutting-stock linear
program minimizes the fractional number of configurations needed to cover the histogram (Gilmore and
Gomory, 1961). Each length has a dual price, updated multiplicatively: it rises while the length is
under-covered and falls while it is over-covered. A knapsack solver generates the highest-value
configurations at those prices.

The histogram has at most ``capacity`` entries, so the cost is independent of corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]

_FIRST_PRICINGS = 24
_LATER_PRICINGS = 4
_ROUNDINGS = 8
_UPDATES_PER_PRICING = 25
_PRICE_STEP = 0.03

# Initial usage of a new configuration, as a fraction of the maximum that demand allows.
_TRIAL_USE = 0.001

# Stop early once a packing is within this factor of the lower bound.
_OPTIMALITY_RATIO = 1.00002


class PackingPlan(NamedTuple):
    """The sequence count per configuration, and a lower bound on the total for any packing."""

    sequences: Counter[Configuration]
    lower_bound: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Find configurations that exactly cover a histogram of piece lengths.

    The linear program is solved and rounded, then solved again for the residual demand. After each
    rounding, best-fit decreasing packs the remainder, and the best of these packings is returned.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    demand = np.zeros(capacity + 1, dtype=np.int64)
    demand[list(histogram)] = list(histogram.values())
    lower_bound = -(-int(demand @ np.arange(capacity + 1)) // capacity)
    program = _LinearProgram(capacity)
    selected = Counter()
    best = Counter()
    for iteration in range(_ROUNDINGS):
        if not demand.any() or 0 < best.total() <= lower_bound * _OPTIMALITY_RATIO:
            break
        bound = program.solve(demand, _LATER_PRICINGS if iteration else _FIRST_PRICINGS)
        lower_bound = max(lower_bound, math.ceil(bound * (1 - 1e-9)))
        selected += program.take_rounded(demand)
        packing = _pack_best_fit_decreasing(selected, demand)
        if not best or packing.total() < best.total():
            best = packing
    return PackingPlan(best, lower_bound)


class _LinearProgram:
    """Column generation solver tracking a price per length and fractional usage per configuration."""

    def __init__(self, capacity: int):
        self._prices = np.arange(capacity + 1) / capacity
        self._uses: dict[Configuration, float] = {}
        self._random = np.random.default_rng(0)

    def solve(self, demand: np.ndarray, pricing_rounds: int) -> float:
        """Improve the solution for ``demand`` and return a lower bound on the optimum."""
        demand_counts, bound = demand.tolist(), 0.0
        self._uses = {
            lengths: usage
            for lengths, usage in self._uses.items()
            if _count_fillable_sequences(lengths, demand_counts)
        }
        # Warm start: any packing makes the program feasible, and a good one saves pricing rounds.
        for lengths, count in _pack_best_fit_decreasing(Counter(), demand).items():
            self._uses.setdefault(lengths, float(count))
        prices = self._prices
        for _ in range(pricing_rounds):
            candidates, max_value = _solve_knapsack(prices, demand, self._random)
            bound = max(bound, prices @ demand / max_value)
            for lengths in candidates:
                if lengths not in self._uses and (
                    max_usage := _count_fillable_sequences(lengths, demand_counts)
                ):
                    self._uses[lengths] = _TRIAL_USE * max_usage
            prices = self._update(demand)
        return bound

    def _update(self, demand: np.ndarray) -> np.ndarray:
        """Scale prices by the demand-to-coverage ratio, and usage by each configuration's new value."""
        configs, usage = list(self._uses), np.array(list(self._uses.values()))
        config_indices = np.repeat(np.arange(len(configs)), list(map(len, configs)))
        lengths = np.fromiter(chain.from_iterable(configs), dtype=np.int64)
        for _ in range(_UPDATES_PER_PRICING):
            coverage = np.bincount(lengths, usage[config_indices], len(demand))
            demand_ratio = np.where(
                demand > 0, demand / np.maximum(coverage, 1e-9), 1
            ).clip(1e-3, 1e3)
            prices = self._prices * demand_ratio
            usage *= np.bincount(config_indices, prices[lengths])
            self._prices = (
                self._prices * demand_ratio.clip(0.5, 2) ** _PRICE_STEP
            ).clip(1e-9, 1)
        coverage_share = np.bincount(
            config_indices, usage[config_indices] / np.maximum(coverage[lengths], 1e-9)
        )
        self._uses = {
            configs[index]: usage[index]
            for index in np.flatnonzero(coverage_share > 1e-3)
        }
        return prices

    def take_rounded(self, demand: np.ndarray) -> Counter[Configuration]:
        """Round usage counts, largest first, and subtract the packed pieces from ``demand`` in place."""
        selected = Counter()
        remaining_demand = demand.tolist()
        ranked = sorted(self._uses.items(), key=lambda entry: -entry[1])
        remaining_quota = sum(self._uses.values()) / 3
        for lengths, usage in ranked:
            count = min(
                max(int(usage), remaining_quota > 0),
                _count_fillable_sequences(lengths, remaining_demand),
            )
            if count:
                selected[lengths] += count
                remaining_quota -= count
                for length in lengths:
                    remaining_demand[length] -= count
        demand[:] = remaining_demand
        return selected


def _count_fillable_sequences(lengths: Configuration, demand: list[int]) -> int:
    """Count how many sequences of this configuration can be filled from ``demand``."""
    return min([demand[length] // lengths.count(length) for length in set(lengths)])


def _solve_knapsack(
    prices: np.ndarray, demand: np.ndarray, rng: np.random.Generator
) -> tuple[list[Configuration], float]:
    """Return candidate configurations with value at least 1, and the maximum achievable value.

    Copies of each length are bundled in sizes 1, 2, 4 and so on, reducing bounded knapsack to 0/1
    knapsack. The DP table holds the best solution for every capacity and prefix of the bundles.
    Each length is completed from a random prefix so candidates don't all compete for the same pieces.
    """
    capacity = len(demand) - 1
    active_lengths = np.flatnonzero(demand)
    bundles = [()]
    for length in rng.permutation(active_lengths).tolist():
        remaining = min(int(demand[length]), capacity // length)
        copies = 1
        while remaining > 0:
            bundles.append((length,) * min(copies, remaining))
            remaining, copies = remaining - copies, 2 * copies

    # last_bundle[b, c] is the last bundle in the best solution for capacity c using bundles 1 to b.
    best_value = np.zeros(capacity + 1)
    last_bundle = np.zeros(
        (len(bundles), capacity + 1), dtype=np.min_scalar_type(len(bundles))
    )
    for index, bundle in enumerate(bundles[1:], start=1):
        size = sum(bundle)
        with_bundle = best_value[:-size] + prices[bundle[0]] * len(bundle)
        last_bundle[index] = last_bundle[index - 1]
        last_bundle[index, size:][with_bundle > best_value[size:]] = index
        np.maximum(best_value[size:], with_bundle, out=best_value[size:])

    candidates = []
    prefix_sizes = np.ceil(
        len(bundles) ** rng.uniform(0.5, 1, len(active_lengths))
    ).astype(int)
    price_by_length = prices.tolist()
    for lengths, index in [
        ([], len(bundles)),
        *zip(active_lengths[:, None].tolist(), prefix_sizes.tolist()),
    ]:
        free_space = capacity - sum(lengths)
        while index := last_bundle.item(index - 1, free_space):
            lengths += bundles[index]
            free_space -= sum(bundles[index])
        if sum(price_by_length[length] for length in lengths) >= 1:
            candidates.append(tuple(sorted(lengths, reverse=True)))
    return candidates, best_value[capacity]


def _pack_best_fit_decreasing(
    initial_packing: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Add the remaining pieces to ``initial_packing`` using best-fit decreasing.

    Identical sequences are processed together, so the running time is independent of their counts.
    """
    capacity = len(demand) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, count)
        for lengths, count in initial_packing.items()
    )
    groups.append((capacity, (), int(demand.sum())))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space, lengths, count = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining)
            filled = min(count, remaining // copies)
            insort(
                groups,
                (free_space - copies * length, lengths + (length,) * copies, filled),
            )
            if filled < count:
                insort(groups, (free_space, lengths, count - filled))
            remaining -= filled * copies
    packing = Counter()
    for _, lengths, count in groups:
        if lengths:
            packing[lengths] += count
    return packing
