"""BagMinHash (Ertl, 2018): signatures for estimating weighted Jaccard similarity.

Weights are discretised into levels 1, 2, 3 and so on. Each level of each element has its own
Poisson process of rate 1, whose points are assigned to random signature entries. An entry is the
time of the earliest point among the levels covered by the bag's weights. Two bags match on an entry
if and only if the earliest point of their union comes from a level that both cover, which happens
with probability ``sum(min(a, b)) / sum(max(a, b))``.

The levels are never enumerated. One process represents a range of levels, and is split in half
only while its first point is early enough to affect the signature. Times are integer ticks, so a
signature does not depend on the other bags in the same batch.
"""

import math

import numpy as np

from exosift.llm.arrays import combine_hashes, counts_to_offsets, concat_ranges

_TIME_SCALE = 2.0**40
_INFINITE_TIME = np.iinfo(np.int64).max


def compute_bag_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_bags: int,
    num_hashes: int,
) -> np.ndarray:
    """Return a signature of `num_hashes` entries for each of `num_bags` non-empty bags.

    Bag ``bag_ids[i]`` contains the hash ``elements[i]`` with positive integer weight ``weights[i]``.
    """
    signatures = np.full((num_bags, num_hashes), _INFINITE_TIME)
    # Most bags fill every entry by this time horizon. The rest are retried with a longer one.
    horizons = (
        _TIME_SCALE
        * num_hashes
        * (math.log(num_hashes) + 2)
        / np.bincount(bag_ids, weights, num_bags)
    )
    while len(bag_ids):
        element_idx, seeds, times = _find_first_points(
            elements, weights, horizons[bag_ids]
        )
        _update_signatures(signatures, bag_ids[element_idx], seeds, times, horizons)
        needs_retry = (signatures.max(axis=1) > horizons)[bag_ids]
        bag_ids = bag_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        horizons = horizons * 1.5
    return signatures.view(np.uint64)


def _to_waiting_times(draws: np.ndarray, rates: np.ndarray | int = 1) -> np.ndarray:
    """Convert the upper 40 bits of random draws to exponentially distributed waiting times."""
    uniform = ((draws >> 24).view(np.int64) + 0.5) * 2.0**-40
    return (np.log(uniform) * (-_TIME_SCALE / rates)).astype(np.int64)


def _find_first_points(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the individual levels within each element's weight that have a point by the horizon.

    The initial processes cover the levels (0, 1], (1, 2], (2, 4], (4, 8] and so on. When one is
    split, a uniformly chosen half inherits its first point, and the other adds a new waiting time.
    Returns the element index, the seed and the time of the first point for each level found.
    """
    range_counts = np.frexp(weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(weights)), range_counts)
    lower_bounds = (1 << concat_ranges(0, range_counts)) >> 1
    widths = np.maximum(lower_bounds, 1)
    times, inherits_point = 0, False
    first_points = []
    while len(element_idx):
        seeds = combine_hashes(elements[element_idx], 2 * lower_bounds + widths)
        times = times + np.where(inherits_point, 0, _to_waiting_times(seeds, widths))
        is_active = (times <= horizons[element_idx]) & (
            lower_bounds < weights[element_idx]
        )
        leaf_idx = np.flatnonzero(is_active & (widths == 1))
        first_points.append((element_idx[leaf_idx], seeds[leaf_idx], times[leaf_idx]))
        parent_idx = np.repeat(np.flatnonzero(is_active & (widths > 1)), 2)
        is_upper_half = np.arange(len(parent_idx)) % 2
        inherits_point = (seeds[parent_idx] & 1) == is_upper_half
        element_idx = element_idx[parent_idx]
        times = times[parent_idx]
        widths = widths[parent_idx] // 2
        lower_bounds = lower_bounds[parent_idx] + is_upper_half * widths
    return tuple(map(np.concatenate, zip(*first_points)))


def _update_signatures(
    signatures: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Generate each level's points up to the horizon and update the signature minima in place."""
    num_hashes = signatures.shape[1]
    draw_counts = np.zeros(len(seeds), np.int64)
    while len(seeds):
        counts = ((horizons[bag_ids] - times) / _TIME_SCALE).astype(np.int64) + 1
        offsets = counts_to_offsets(counts)
        draws = combine_hashes(
            np.repeat(seeds, counts), concat_ranges(draw_counts, counts)
        )
        elapsed = counts_to_offsets(_to_waiting_times(draws))
        base_times = times - elapsed[offsets[:-1]]
        entry_idx = (draws & 0xFFFFFF).view(np.int64) * num_hashes >> 24
        entry_idx += np.repeat(bag_ids * num_hashes, counts)
        np.minimum.at(
            signatures.reshape(-1),
            entry_idx,
            np.repeat(base_times, counts) + elapsed[:-1],
        )
        times = base_times + elapsed[offsets[1:]]
        draw_counts = draw_counts + counts
        active = np.flatnonzero(times <= horizons[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = times[active]
        draw_counts = draw_counts[active]
