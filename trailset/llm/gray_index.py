"""Hierarchical index of fingerprints in Gray code order, for finding all pairs within a small Hamming distance.

Based on the HA-Index of Tang, Yu, Aref, Malluhi and Ouzzani (EDBT 2015). Neighbours in Gray order share many bits.
Each node stores the bits that are common to all its fingerprints and not already stored by an ancestor. A search
accumulates the distance as it descends, compares each bit once, and prunes a subtree as soon as it exceeds the limit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trailset.llm.arrays import (
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    slices_by_weight,
)

FAN_OUT = 4
# Queries are batched so that each batch visits at most this many nodes, even with no pruning.
MAX_FRONTIER = 500_000


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ (fingerprints >> shift)
    return fingerprints


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one tree depth, with the child index range of each node in the parent level."""

    first_member: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


class GrayIndex:
    """Index with one tree per bucket. ``fingerprints`` are stored sorted by bucket and Gray rank."""

    def __init__(self, buckets: np.ndarray, fingerprints: np.ndarray) -> None:
        sort_order = np.lexsort((gray_rank(fingerprints), buckets))
        self.fingerprints = fingerprints[sort_order]
        parent_starts, bucket_sizes = find_runs(buckets[sort_order])
        self.bucket = counts_to_group_ids(bucket_sizes)
        self.place = concat_ranges(0, bucket_sizes)

        spans = [1]
        while spans[-1] < bucket_sizes.max(initial=0):
            spans.append(spans[-1] * FAN_OUT)
        self.levels = []
        ancestor_mask = np.zeros(len(parent_starts), np.uint64)
        for span in reversed(spans):
            node_starts = np.flatnonzero(self.place % span == 0)
            common_ones = np.bitwise_and.reduceat(self.fingerprints, node_starts)
            common_mask = common_ones | ~np.bitwise_or.reduceat(
                self.fingerprints, node_starts
            )
            first_child = np.searchsorted(node_starts, parent_starts)
            child_counts = np.diff(first_child, append=len(node_starts))
            mask = common_mask & ~np.repeat(ancestor_mask, child_counts)
            self.levels.append(
                TreeLevel(
                    node_starts, mask, common_ones & mask, first_child, child_counts
                )
            )
            parent_starts = node_starts
            ancestor_mask = common_mask

    def earlier_neighbours(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(query, neighbour)`` indices for preceding same-bucket fingerprints within ``max_distance``."""
        nodes = self.bucket[queries]
        distances = np.zeros(len(queries), np.uint8)
        for level in self.levels:
            child_counts = level.children[nodes]
            nodes = concat_ranges(level.first_child[nodes], child_counts)
            queries = np.repeat(queries, child_counts)
            level_distances = np.bitwise_count(
                (self.fingerprints[queries] & level.mask[nodes]) ^ level.pattern[nodes]
            )
            distances = np.repeat(distances, child_counts) + level_distances
            is_candidate = (distances <= max_distance) & (
                level.first_member[nodes] < queries
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
        return queries, nodes

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return forest edges with the same connected components as all same-bucket pairs within ``max_distance``."""
        positions = np.arange(len(self.fingerprints))
        roots = positions.copy()
        for batch in slices_by_weight(self.place + FAN_OUT, MAX_FRONTIER):
            _union_sets(roots, *self.earlier_neighbours(positions[batch], max_distance))
        is_non_root = roots != positions
        return self.fingerprints[is_non_root], self.fingerprints[roots[is_non_root]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
