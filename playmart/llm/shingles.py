"""LSH band keys and exact weighted Jaccard similarity for texts represented as multisets of word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    as_rows,
    as_structs,
    combine_hashes,
    sizes_to_offsets,
    parent_indices,
    ranges,
    segment_sums,
)
from playmart.llm.darts import compute_band_keys, signatures
from playmart.llm.texts import hash_strings, hash_windows, split_words

_OCCURRENCES_PER_MATMUL = 4_096


@dataclass(frozen=True)
class ShingleSimilarity:
    """Similarity measure and LSH candidate generation for near-duplicate detection.

    A shingle is `shingle_words` consecutive lower-case words, or all words of a shorter text; its weight is its
    frequency. Similarity is the sum of the minimum weights over the sum of the maximum weights. A pair of similarity s
    shares no band with probability (1 - s^band_size)^n_bands: by default 6 in 100,000 at 0.8, and 3 in 10^11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's total shingle weight (`mass`) and its LSH `buckets`, one per band."""
        shingles, weights, sizes = self._bags(texts)
        fingerprints = signatures(
            shingles, weights, sizes, self.n_bands * self.band_size
        )
        return as_structs(
            mass=segment_sums(weights, sizes),
            buckets=as_rows(compute_band_keys(fingerprints, self.n_bands)),
        )

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash for each (shingle, occurrence index) pair, and the number of hashes per text.

        The unweighted Jaccard similarity of these sets equals the weighted similarity of the multisets.
        """
        shingles, weights, sizes = self._bags(texts)
        return combine_hashes(np.repeat(shingles, weights), ranges(0, weights)).view(
            np.int64
        ), segment_sums(weights, sizes)

    def are_alike(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check row by row whether two text columns are near-duplicates."""
        hashes, sizes = self.occurrences(pa.concat_arrays([left_texts, right_texts]))
        sets = np.split(hashes, np.cumsum(sizes)[:-1])
        n = len(left_texts)
        overlap = np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in zip(sets, sets[n:])
            ]
        )
        return pa.array(self._reaches(overlap, sizes[:n], sizes[n:]))

    def alike_pairs(
        self, texts: pa.Array, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of near-duplicates between the texts selected by `left_mask` and `right_mask`."""
        hashes, sizes = self.occurrences(texts)
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_shared = counts[inverse] > 1
        row = parent_indices(sizes)[is_shared]
        column = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
        n_columns = np.count_nonzero(counts > 1)
        overlap = np.zeros((left_mask.sum(), right_mask.sum()))
        for start in range(0, n_columns, _OCCURRENCES_PER_MATMUL):
            presence = np.zeros(
                (len(texts), min(n_columns - start, _OCCURRENCES_PER_MATMUL)),
                np.float32,
            )
            in_chunk = (column >= start) & (column < start + _OCCURRENCES_PER_MATMUL)
            presence[row[in_chunk], column[in_chunk] - start] = 1
            overlap += presence[left_mask] @ presence[right_mask].T
        return self._reaches(overlap, sizes[left_mask, None], sizes[right_mask])

    def _reaches(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return overlap / (left_sizes + right_sizes - overlap) >= self.threshold

    def _bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array, their weights, and the count per text."""
        words, n_words = split_words(pc.utf8_lower(texts))
        shingles, sizes = hash_windows(hash_strings(words), n_words, self.shingle_words)
        starts = sizes_to_offsets(sizes)[:-1]
        for text_shingles in np.split(shingles, starts[1:]):
            text_shingles.sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[starts] = True
        return (
            shingles[is_first],
            np.diff(np.flatnonzero(is_first), append=len(shingles)),
            segment_sums(is_first, sizes),
        )
