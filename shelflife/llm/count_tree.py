"""An R-tree over token count vectors that generates candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented as a point of its per-bucket counts. The
overlap of two sets is at most the sum of their element-wise minima, and the same sum against a
bounding box's upper corner is an upper bound for every set inside it (Zhang et al., 2017).
"""

import numpy as np

from shelflife.llm.batches import sizes_to_offsets

FANOUT = 16
MAX_GROUPS = 1024


def count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one count vector per set. Larger sets get more buckets to stay distinguishable."""
    sizes = np.diff(offsets)
    num_buckets = int(np.clip(sizes.mean(), 1, MAX_GROUPS))
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * num_buckets, sizes) + tokens % num_buckets
    )
    return (
        np.bincount(flat_indices, minlength=len(sizes) * num_buckets)
        .reshape(-1, num_buckets)
        .astype(np.int32)
    )


def is_similar(overlap, size, other_size, threshold_pct: int):
    """Return whether these set sizes and overlap reach ``threshold_pct`` Jaccard similarity."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` by recursively splitting the highest-variance axis at leaf boundaries."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[np.argsort(points[indices, points[indices].var(axis=0).argmax()])]
    halves = np.split(indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_bulk_load_order(points, half) for half in halves])


class PackedRTree:
    """A packed R-tree over the rows of ``points`` selected by ``indices``.

    The children of node ``i`` start at ``i * FANOUT``. Each node stores its minimum set size in
    place of its lower corner, since the similarity bound needs nothing more.
    """

    def __init__(self, points: np.ndarray, indices: np.ndarray):
        self._members = _bulk_load_order(points, indices)
        upper_corners = points[self._members]
        self._levels = [(upper_corners, upper_corners.sum(axis=1))]
        while len(self._levels[0][0]) > FANOUT:
            upper_corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            parents = np.maximum.reduceat(upper_corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, parents)

    def candidates(self, point: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return the indices of sets whose similarity bound with ``point`` meets the threshold."""
        nodes, size = np.zeros(1, np.int64), point.sum()
        for upper_corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(upper_corners)]
            max_overlap = np.minimum(upper_corners[nodes], point).sum(axis=1)
            best_case_sizes = np.maximum(min_sizes[nodes], max_overlap)
            nodes = nodes[is_similar(max_overlap, size, best_case_sizes, threshold_pct)]
        return self._members[nodes]


class Tile:
    """Sorted token sets compared in one task. Only ``targets`` are indexed; any set can probe."""

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        targets: np.ndarray,
        threshold_pct: int,
    ):
        offsets = sizes_to_offsets(sizes)
        self._sets = np.split(tokens, offsets[1:-1])
        self._percent = threshold_pct
        self._points = count_vectors(tokens, offsets)
        self._tree = PackedRTree(self._points, targets)

    def candidates(self, probe: int) -> np.ndarray:
        return self._tree.candidates(self._points[probe], self._percent)

    def verify(self, probe: int, target: int) -> bool:
        probe_set = self._sets[probe]
        target_set = self._sets[target]
        overlap = np.count_nonzero(
            target_set.take(target_set.searchsorted(probe_set), mode="clip")
            == probe_set
        )
        return is_similar(overlap, len(probe_set), len(target_set), self._percent)
