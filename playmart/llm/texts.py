"""Utilities for processing whole texts inside Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    as_lists,
    chunk_slices,
    combine_hashes,
    list_sizes,
    sizes_to_offsets,
    ranges,
    segment_sums,
)

CHUNK_BYTES = 1 << 18
# Per-row overhead added to the text size, which limits the row count in a chunk of very short texts.
_ROW_BYTES = 512


def whole_text(text: Column | str = "text") -> Column:
    """Sanitise a text column for operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def read_tokenizer_file(name: str) -> bytes:
    """Read a vocabulary file. Relative paths are resolved against `$TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with cloudpickle. A plain broadcast would omit its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return cloudpickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def batched_udf(
    function: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF.

    Each Spark batch is split into chunks holding about `chunk_bytes` of the first column. Rows are never split.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        first = columns[0]
        sizes = (
            list_sizes(first)
            if pa.types.is_list(first.type)
            else pc.binary_length(first).to_numpy()
        )
        chunks = chunk_slices(sizes + _ROW_BYTES, chunk_bytes)
        return pa.concat_arrays(
            [function(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return F.arrow_udf(apply, return_type)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the length of each text."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.fromiter(
        map(len, texts), np.int64
    )


def flatten_non_empty(string_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty strings as a flat array, and their count per list."""
    flat = string_lists.flatten()
    is_non_empty = pc.binary_length(flat).to_numpy() > 0
    return flat.filter(is_non_empty), segment_sums(
        is_non_empty, list_sizes(string_lists)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, returning a flat array of words and the word count per text."""
    return flatten_non_empty(pc.utf8_split_whitespace(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_windows(
    hashes: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every sliding window of `width` elements in each list, and the window count per list.

    A list shorter than `width`, even an empty one, is padded to a single window.
    """
    padded_sizes = np.maximum(sizes, width)
    starts = sizes_to_offsets(padded_sizes)[:-1]
    padded = np.zeros(padded_sizes.sum() + width, np.uint64)
    padded[ranges(starts, sizes)] = hashes
    windows = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        windows = combine_hashes(windows, padded[shift : shift + len(windows)])
    n_windows = padded_sizes - width + 1
    return windows[ranges(starts, n_windows)], n_windows


class WordTokenCache:
    """Caches the token ids of up to `capacity` words, so that frequent words are encoded once per worker."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], capacity: int = 500_000
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array, sizes: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given the flattened `words` and the word count per text in `sizes`."""
        cached_words, cached_ids = self._known
        # Dictionary order is first-seen, so cached words keep their indices and frequent words tend to come first.
        encoded = pa.concat_arrays(
            [cached_words, words.cast(pa.binary())]
        ).dictionary_encode()
        if len(encoded.dictionary) > len(cached_words):
            cached_ids = pa.concat_arrays(
                [
                    cached_ids,
                    self._encode_words(encoded.dictionary[len(cached_words) :]),
                ]
            )
        self._known = encoded.dictionary[: self._capacity], cached_ids[: self._capacity]
        ids = cached_ids.take(encoded.indices[len(cached_words) :])
        return as_lists(ids.flatten(), segment_sums(list_sizes(ids), sizes))
