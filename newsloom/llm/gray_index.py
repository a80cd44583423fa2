"""A hierarchical index for Hamming-distance search over 64-bit fingerprints.

Fingerprints that are adjacent in Gray code order share many bits. Each internal node stores, as a
mask and a pattern, the bits common to all of its descendants that no ancestor already stores.
A search accumulates the Hamming distance as it descends and prunes a subtree as soon as it exceeds
the radius (Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce", EDBT 2015).
"""

import numpy as np

_FAN_OUT = 4
_SEARCH_BATCH_SIZE = 512


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """Index for finding nearby fingerprints that match exactly on the bits in ``exact_mask``.

    Those bits are the primary sort key, so mismatches on them are pruned near the root.
    """

    def __init__(self, fingerprints: np.ndarray, exact_mask: int = 0) -> None:
        self._exact = np.uint64(exact_mask)
        order = np.lexsort(
            [gray_rank(fingerprints), gray_rank(fingerprints & self._exact)]
        )
        self.fingerprints = fingerprints[order]

        self._levels = []
        patterns = self.fingerprints
        shared_masks = ~np.zeros_like(fingerprints)
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), _FAN_OUT)
            ones = np.bitwise_and.reduceat(patterns & shared_masks, group_starts)
            zeros = np.bitwise_and.reduceat(~patterns & shared_masks, group_starts)
            parent_masks = np.repeat(ones | zeros, _FAN_OUT)[: len(patterns)]
            self._levels.append((patterns, shared_masks & ~parent_masks))
            patterns, shared_masks = ones, ones | zeros
        self._levels.append((patterns, shared_masks))

    def later_neighbours(
        self, indices: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each of ``indices`` with every higher index whose fingerprint is within ``radius``."""
        node = np.zeros_like(indices)
        distance = np.zeros(len(indices), np.uint8)
        for height, (patterns, masks) in reversed(list(enumerate(self._levels))):
            in_range = (node < len(patterns)) & (
                (node + 1) * _FAN_OUT**height - 1 > indices
            )
            indices = indices[in_range]
            node = node[in_range]
            distance = distance[in_range]
            diff_bits = (self.fingerprints[indices] ^ patterns[node]) & masks[node]
            distance = distance + np.bitwise_count(diff_bits)
            is_close = (distance <= radius) & (diff_bits & self._exact == 0)
            indices = indices[is_close]
            node = node[is_close]
            distance = distance[is_close]
            if height:
                indices = indices.repeat(_FAN_OUT)
                distance = distance.repeat(_FAN_OUT)
                node = (node[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
        return indices, node

    def roots(self, radius: int) -> np.ndarray:
        """Map each fingerprint to the first one in its connected component at the given ``radius``."""
        root = np.arange(len(self.fingerprints))
        for start in range(0, len(root), _SEARCH_BATCH_SIZE):
            indices = np.arange(start, min(start + _SEARCH_BATCH_SIZE, len(root)))
            src, dst = self.later_neighbours(indices, radius)
            while (root[src] != root[dst]).any():
                edge_roots = root[src], root[dst]
                np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
                while (root[root] != root).any():
                    root = root[root]
        return self.fingerprints[root]
