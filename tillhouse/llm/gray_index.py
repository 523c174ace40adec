"""A Gray-ordered hierarchical index of 64-bit fingerprints, for Hamming search within one task.

Based on Tang, Yu, Aref, Malluhi and Ouzzani (EDBT 2015). Neighbours in Gray order share most of
their bits. Each node covers a contiguous range and stores the bits common to that range as a
``pattern`` and a ``mask``. A child's mask is a superset of its parent's, so the Hamming distance
between two nodes never decreases with depth, and pairs that exceed the threshold can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PAIRS_PER_STEP = 1 << 15
_SHIFTS = (1, 2, 4, 8, 16, 32)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray sequence."""
    for shift in _SHIFTS:
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A binary tree over one or more distinct ``uint64`` fingerprints, stored as parallel arrays.

    Node ``n`` covers ``size[n]`` sorted ``fingerprints`` starting at ``start[n]``. The children
    of an internal node are ``child[n]`` and ``child[n] + 1``.
    """

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        levels = list(_iter_levels(gray_rank(self.fingerprints)))
        self.start = np.concatenate([start for start, _ in levels])
        self.size = np.concatenate([end - start for start, end in levels])
        self.child = 2 * np.cumsum(self.size > 1) - 1

        self.pattern = self.fingerprints[self.start]
        self.mask = ~np.zeros_like(self.pattern)
        level_ends = np.cumsum([len(start) for start, _ in levels])
        for level in reversed(np.split(np.arange(level_ends[-1]), level_ends[:-1])):
            parents = level[self.size[level] > 1]
            left = self.child[parents]
            right = self.child[parents] + 1
            matching_bits = ~(self.pattern[left] ^ self.pattern[right])
            self.mask[parents] = self.mask[left] & self.mask[right] & matching_bits
        self.pattern &= self.mask

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each pair within Hamming distance ``max_distance`` once, in batches.

        Depth-first traversal keeps the stack small regardless of the total number of pairs.
        """
        left_children = self.child[self.size > 1]
        stack = [(left_children, left_children + 1)]
        while stack:
            a, b = stack.pop()
            if len(a) > PAIRS_PER_STEP:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            diff_bits = (
                (self.pattern[a] ^ self.pattern[b]) & self.mask[a] & self.mask[b]
            )
            candidates = np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance)
            a, b = a[candidates], b[candidates]
            larger = np.where(self.size[a] >= self.size[b], a, b)
            smaller = a + b - larger
            is_leaf_pair = self.size[larger] == 1
            if is_leaf_pair.any():
                yield self.start[a[is_leaf_pair]], self.start[b[is_leaf_pair]]
            if not is_leaf_pair.all():
                left = self.child[larger[~is_leaf_pair]]
                stack.append(
                    (np.append(left, left + 1), np.tile(smaller[~is_leaf_pair], 2))
                )

    def representatives(self, max_distance: int) -> np.ndarray:
        """Map each of the ``fingerprints`` to the first in its connected component of close pairs."""
        parent = np.arange(len(self.fingerprints))
        for a, b in self.close_pairs(max_distance):
            while len(a):
                a = _find_roots(parent, a)
                b = _find_roots(parent, b)
                roots_differ = a != b
                a, b = a[roots_differ], b[roots_differ]
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        return self.fingerprints[_find_roots(parent, np.arange(len(parent)))]


def _iter_levels(ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each level's ranges from the root down, splitting on the highest differing rank bit."""
    start, end = np.array([0]), np.array([len(ranks)])
    while len(start):
        yield start, end
        is_splittable = end - start > 1
        start = start[is_splittable]
        end = end[is_splittable]
        suffix_mask = ranks[start] ^ ranks[end - 1]
        for shift in _SHIFTS:
            suffix_mask |= suffix_mask >> shift
        split = np.searchsorted(ranks, ranks[end - 1] & ~(suffix_mask >> 1))
        start = np.stack([start, split], 1).ravel()
        end = np.stack([split, end], 1).ravel()


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes
