"""Encode texts as sparse feature vectors of structural statistics, metadata and hashed words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    as_lists,
    as_structs,
    unique_counts,
    list_sizes,
    sizes_to_offsets,
    parent_indices,
    ranges,
    segment_sums,
)
from playmart.llm.texts import (
    hash_strings,
    hash_windows,
    flatten_non_empty,
    split_words,
)

# Each predicate yields one feature: the fraction of a text's words that match it.
_WORD_PREDICATES = (
    pc.utf8_is_alpha,
    pc.utf8_is_upper,
    pc.utf8_is_title,
    lambda words: pc.match_substring_regex(words, r"[0-9]"),
    lambda words: pc.match_substring_regex(words, r"[#*$%&|<>{}=~^\\]"),
    lambda words: pc.match_substring_regex(words, r"[!?]"),
    lambda words: pc.ends_with(words, "."),
    lambda words: pc.ends_with(words, ","),
)

# Feature vector layout: bias term, text statistics, hashed metadata, hashed words.
METADATA_FEATURE_OFFSET = 32
WORD_FEATURE_OFFSET = METADATA_FEATURE_OFFSET + (1 << 10)
N_FEATURES = WORD_FEATURE_OFFSET + (1 << 15)

_HASH_BITS = 44


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix of flat `index` and `value` arrays. `sizes` holds each row's entry count, at least one."""

    index: np.ndarray
    value: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> SparseRows:
        indices, values = rows.flatten()
        return cls(
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
            list_sizes(indices),
        )

    def to_arrow(self) -> pa.StructArray:
        return as_structs(
            index=as_lists(self.index, self.sizes),
            value=as_lists(self.value, self.sizes),
        )

    def take(self, row_indices: np.ndarray) -> SparseRows:
        entry_indices = ranges(
            sizes_to_offsets(self.sizes)[row_indices], self.sizes[row_indices]
        )
        return SparseRows(
            self.index[entry_indices],
            self.value[entry_indices],
            self.sizes[row_indices],
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry `values` within each row."""
        return np.add.reduceat(values, sizes_to_offsets(self.sizes)[:-1])


def features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build feature vectors from full texts and their metadata hashes. The word features have unit L2 norm."""
    words, n_words = split_words(texts)
    encoded_words = words.dictionary_encode()
    word_hashes = hash_strings(pc.utf8_lower(encoded_words.dictionary))[
        encoded_words.indices.to_numpy()
    ]

    dense = np.column_stack(
        [
            np.ones(len(texts)),
            *_compute_text_statistics(texts, encoded_words, word_hashes, n_words),
        ]
    )
    dense_rows, dense_cols = np.indices(dense.shape).reshape(2, -1)
    metadata_cols = METADATA_FEATURE_OFFSET + metadata.flatten().to_numpy() % (
        WORD_FEATURE_OFFSET - METADATA_FEATURE_OFFSET
    )
    word_buckets = WORD_FEATURE_OFFSET + (
        word_hashes % np.uint64(N_FEATURES - WORD_FEATURE_OFFSET)
    ).astype(np.int64)
    flat_indices, counts = unique_counts(
        parent_indices(n_words) * N_FEATURES + word_buckets
    )
    word_rows, word_cols = np.divmod(flat_indices, N_FEATURES)

    row_indices = np.concatenate(
        [dense_rows, parent_indices(list_sizes(metadata)), word_rows]
    )
    col_indices = np.concatenate([dense_cols, metadata_cols, word_cols]).astype(
        np.int32
    )
    values = np.concatenate(
        [
            dense.ravel(),
            np.ones(len(metadata_cols)),
            np.sqrt(counts / n_words[word_rows]),
        ]
    ).astype(np.float32)
    order = row_indices.argsort(kind="stable")
    return SparseRows(col_indices[order], values[order], np.bincount(row_indices))


def _compute_text_statistics(
    texts: pa.Array, words: pa.DictionaryArray, hashes: np.ndarray, n_words: np.ndarray
) -> list:
    """Compute ratio and log-length features, all scaled to roughly [0, 1]."""

    def mean_over_words(dictionary_values: pa.Array) -> np.ndarray:
        word_values = dictionary_values.to_numpy(zero_copy_only=False)[
            words.indices.to_numpy()
        ]
        return segment_sums(word_values, n_words) / n_words.clip(1)

    lines, n_lines = flatten_non_empty(pc.split_pattern(texts, "\n"))
    return [
        *(
            mean_over_words(predicate(words.dictionary))
            for predicate in _WORD_PREDICATES
        ),
        _duplicate_fraction(hashes, n_words),
        _duplicate_fraction(*hash_windows(hashes, n_words, 3)),
        _duplicate_fraction(hash_strings(lines), n_lines),
        np.log1p(mean_over_words(pc.utf8_length(words.dictionary))) / 3,
        np.log1p(n_words / n_lines.clip(1)) / 10,
        np.log1p(n_words) / 10,
        n_words == 0,
    ]


def _duplicate_fraction(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the fraction of each list's elements that duplicate an earlier element."""
    unique_keys, _ = unique_counts(
        parent_indices(sizes) << _HASH_BITS
        | (hashes >> (64 - _HASH_BITS)).astype(np.int64)
    )
    return (
        sizes - np.bincount(unique_keys >> _HASH_BITS, minlength=len(sizes))
    ) / sizes.clip(1)
