"""Set similarity search within one task, using an R-tree over count vectors followed by exact verification."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lumenfold.llm.arrays import group_rows, lengths_to_segment_ids

FAN_OUT = 8
PAIRS_PER_BATCH = 1 << 14
BITS_PER_SLAB = 1 << 12


class TreeLevel(NamedTuple):
    """One tree level: each node's upper bounding box corner, and the minimum and maximum set size in its subtree."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class TokenSets:
    """Sets of integer tokens, given as a flat token array and the length of each set."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        self._tokens = tokens
        self._owners = lengths_to_segment_ids(lengths)
        self._n_sets = len(lengths)

    def count_vectors(self, n_buckets: int) -> np.ndarray:
        """Count the tokens of each set in each of ``n_buckets`` hash buckets."""
        counts = np.bincount(
            self._owners * n_buckets + self._tokens % n_buckets,
            minlength=self._n_sets * n_buckets,
        )
        return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, n_buckets)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size for each pair of sets."""
        overlaps = np.zeros(len(left), np.int64)
        for slab in self._bit_sets() if len(left) and len(self._tokens) else ():
            in_slab = slab.any(axis=1)
            pairs = np.flatnonzero(in_slab[left] & in_slab[right])
            for start in range(0, len(pairs), PAIRS_PER_BATCH):
                batch = pairs[start : start + PAIRS_PER_BATCH]
                overlaps[batch] += np.bitwise_count(
                    slab[left[batch]] & slab[right[batch]]
                ).sum(axis=1, dtype=np.int64)
        return overlaps

    def _bit_sets(self) -> Iterator[np.ndarray]:
        """Yield a bitset per set, one slab of tokens at a time. Only tokens in two or more sets need a bit."""
        token_ids = group_rows([self._tokens])[1]
        is_shared = np.bincount(token_ids) > 1
        shared_indices = np.flatnonzero(is_shared[token_ids])
        sort_keys = (np.cumsum(is_shared) - 1)[
            token_ids[shared_indices]
        ] * self._n_sets + self._owners[shared_indices]
        bits, set_ids = np.divmod(np.sort(sort_keys), self._n_sets)
        slab_bounds = np.searchsorted(
            bits, range(0, np.count_nonzero(is_shared) + BITS_PER_SLAB, BITS_PER_SLAB)
        )
        for start, stop in zip(slab_bounds, slab_bounds[1:]):
            bit_offsets = bits[start:stop] - bits[start]
            slab = np.zeros((self._n_sets, bit_offsets[-1] // 64 + 1), np.uint64)
            word_indices = set_ids[start:stop] * slab.shape[1] + (bit_offsets >> 6)
            np.add.at(
                slab.reshape(-1),
                word_indices,
                (1 << (bit_offsets & 63)).view(np.uint64),
            )
            yield slab


class CountTree:
    """A packed R-tree over the count vectors of sets.

    The intersection size of two sets is at most the sum of the element-wise minima of their vectors. The same sum
    over the upper corners of two bounding boxes is an upper bound for every pair of sets in those subtrees.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        self._members = _bulk_load_order(points, sizes, members)
        self._levels = [
            TreeLevel(points[self._members], sizes[self._members], sizes[self._members])
        ]
        while len((level := self._levels[-1]).corners) > 1:
            starts = np.arange(0, len(level.corners), FAN_OUT)
            corners = np.maximum.reduceat(level.corners, starts)
            max_sizes = np.maximum.reduceat(level.largest, starts)
            self._levels.append(
                TreeLevel(
                    corners, np.minimum.reduceat(level.smallest, starts), max_sizes
                )
            )

    def candidates(
        self, other: "CountTree", threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct member pairs of the two trees whose Jaccard upper bound reaches ``threshold_pct``."""
        root = np.zeros(1, np.int64)
        pair_batches = [np.zeros((2, 0), np.int64)]
        pair_batches += self._descend(
            other,
            len(self._levels) - 1,
            len(other._levels) - 1,
            root,
            root,
            threshold_pct,
        )
        left, right = np.concatenate(pair_batches, axis=1)
        return self._members[left], other._members[right]

    def _descend(
        self,
        other: "CountTree",
        height: int,
        other_height: int,
        left: np.ndarray,
        right: np.ndarray,
        threshold_pct: int,
    ) -> Iterator[np.ndarray]:
        level = self._levels[height]
        other_level = other._levels[other_height]
        max_overlap = np.minimum(level.corners[left], other_level.corners[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            max_overlap, np.minimum(level.largest[left], other_level.largest[right])
        )
        is_candidate = is_similar(
            max_overlap,
            level.smallest[left],
            other_level.smallest[right],
            threshold_pct,
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if height == other_height == 0:
            yield np.stack([left, right])[
                :, left < right if other is self else slice(None)
            ]
            return
        batch_size = PAIRS_PER_BATCH // FAN_OUT**2
        for start in range(0, len(left), batch_size):
            children, other_children = np.broadcast_arrays(
                self._children(height, left[start : start + batch_size])[:, :, None],
                other._children(other_height, right[start : start + batch_size])[
                    :, None, :
                ],
            )
            is_valid = (children >= 0) & (
                other_children >= (children if other is self else 0)
            )
            child_heights = max(height - 1, 0), max(other_height - 1, 0)
            yield from self._descend(
                other,
                *child_heights,
                children[is_valid],
                other_children[is_valid],
                threshold_pct,
            )

    def _children(self, height: int, nodes: np.ndarray) -> np.ndarray:
        """Return a row of child indices for each node, padded with -1. A leaf is treated as its own only child."""
        if height == 0:
            return nodes[:, None]
        children = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
        return np.where(children < len(self._levels[height - 1].corners), children, -1)


def is_similar(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def _bulk_load_order(
    points: np.ndarray, sizes: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Order members by recursively splitting them into full subtrees along the widest axis, including set size."""
    if len(members) <= FAN_OUT:
        return members
    coords = np.column_stack([sizes[members], points[members]])
    members = members[
        np.argsort(coords[:, np.ptp(coords, axis=0).argmax()], kind="stable")
    ]
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(members):
        subtree_size *= FAN_OUT
    children = np.split(members, range(subtree_size, len(members), subtree_size))
    return np.concatenate(
        [_bulk_load_order(points, sizes, child) for child in children]
    )
