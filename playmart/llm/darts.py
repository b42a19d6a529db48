"""Weighted MinHash signatures, following Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020.

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the (weight, rank) plane. A dart hits a
set if its weight is below the set's weight for that element. Each dart is hashed to one signature coordinate, and the
signature stores the lowest-ranked hit per coordinate. Two sets match in a coordinate exactly when the lowest-ranked
dart that hits either set hits both, which happens with probability equal to their weighted Jaccard similarity.

Only about the first k log k hits are needed for k coordinates, so a set of size n costs O(n + k log k), not O(nk).
"""

from __future__ import annotations

import math

import numpy as np

from playmart.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    mix64,
    parent_indices,
    ranges,
)

# The Poisson(1) CDF scaled to the 64-bit hash range, used to map a cell's hash to its dart count.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)


def signatures(
    elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, k: int
) -> np.ndarray:
    """Compute `k` fingerprints per set. Sets must be non-empty, with 64-bit hashes as elements and weights >= 1."""
    fingerprints = np.zeros((len(sizes), k), np.uint64)
    set_idx = parent_indices(sizes)
    rank_limit = k * (math.log(k) + 2) / np.bincount(set_idx, weights)
    # About one set in eight is left with an empty coordinate and is retried with double the rank limit.
    while len(set_idx):
        element_idx, rank, dart_hash = _generate_dart_hits(
            elements, weights, rank_limit[set_idx]
        )
        slot = set_idx[element_idx] * k + (
            (dart_hash >> 32) * np.uint64(k) >> 32
        ).astype(np.int64)
        min_rank = np.full(fingerprints.size, np.inf)
        np.minimum.at(min_rank, slot, rank)
        is_min = rank == min_rank[slot]
        fingerprints.ravel()[slot[is_min]] = dart_hash[is_min]
        retry = np.isinf(min_rank.reshape(-1, k)).any(1)[set_idx]
        elements = elements[retry]
        weights = weights[retry]
        set_idx = set_idx[retry]
        rank_limit = 2 * rank_limit
    return fingerprints


def compute_band_keys(fingerprints: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive coordinates to a signed 64-bit key, seeded so keys differ across bands."""
    keys = np.tile(
        mix64(np.arange(n_bands, dtype=np.uint64) + GOLDEN_RATIO_64),
        (len(fingerprints), 1),
    )
    for coordinate in fingerprints.reshape(len(fingerprints), n_bands, -1).transpose(
        2, 0, 1
    ):
        keys = combine_hashes(keys, coordinate)
    return keys.view(np.int64)


def _generate_dart_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and fingerprint of every dart below its element's weight and rank limit.

    Region r starts at weight 2^r - 1 and has width 2^r, so a weight spans only a few regions. Each region is split
    along the rank axis into unit-area cells, whose darts are determined solely by the cell's hash.
    """
    n_regions = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = parent_indices(n_regions)
    level = ranges(0, n_regions)
    width = (1 << level).astype(float)

    n_cells = np.ceil(rank_limits[element_idx] * width).astype(np.int64)
    region_idx = parent_indices(n_cells)
    cell_offset = ranges(0, n_cells)
    cell_hash = combine_hashes(
        combine_hashes(elements[element_idx], level)[region_idx], cell_offset
    )

    n_darts = _POISSON_CDF_THRESHOLDS.searchsorted(cell_hash)
    cell_idx = parent_indices(n_darts)
    position = combine_hashes(cell_hash[cell_idx], ranges(0, n_darts))
    region_idx = region_idx[cell_idx]
    element_idx = element_idx[region_idx]
    width = width[region_idx]
    dart_weight = width - 1 + width * ((position >> 32).astype(np.int64) / 2.0**32)
    rank = (cell_offset[cell_idx] + position.astype(np.uint32) / 2.0**32) / width
    hit_idx = np.flatnonzero(
        (dart_weight < weights[element_idx]) & (rank < rank_limits[element_idx])
    )
    return (
        element_idx[hit_idx],
        rank[hit_idx],
        mix64(position[hit_idx] + GOLDEN_RATIO_64),
    )
