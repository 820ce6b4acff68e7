"""Shared NumPy helpers for task code: hashing, ragged arrays and union-find."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

_MATRIX_CELLS = 1 << 22


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Combine each hash with an integer salt to derive a new hash."""
    return mix(hashes + np.atleast_1d(salts).astype(np.uint64) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` over all starts and counts."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of groups of consecutive rows that match on all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def intersection_sizes(
    hashes: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for a few sets of distinct 64-bit hashes."""
    # Replace each hash's low bits with its set ID, so that a single sort orders by both.
    set_id_mask = (1 << int(num_sets).bit_length()) - 1
    hashes = np.sort(hashes.view(np.int64) & ~set_id_mask | set_ids)
    set_ids = hashes & set_id_mask
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = (hashes[1:] ^ hashes[:-1]).view(np.uint64) > set_id_mask
    duplicate_idx = np.flatnonzero(~(is_first[:-1] & is_first[1:]))
    set_sizes = np.bincount(set_ids, minlength=num_sets)
    set_ids = set_ids[duplicate_idx]
    hash_ids = np.cumsum(is_first[duplicate_idx]) - 1
    intersections = np.diag(
        set_sizes - np.bincount(set_ids, minlength=num_sets)
    ).astype(float)
    start = 0
    while start < len(hash_ids):
        stop = np.searchsorted(
            hash_ids, hash_ids[start] + _MATRIX_CELLS // num_sets, "right"
        )
        local_hash_ids = hash_ids[start:stop] - hash_ids[start]
        incidence = np.zeros((local_hash_ids[-1] + 1, num_sets), np.float32)
        incidence.reshape(-1)[local_hash_ids * num_sets + set_ids[start:stop]] = 1
        intersections += incidence.T @ incidence
        start = stop
    return intersections


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each of `size` nodes."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parent
