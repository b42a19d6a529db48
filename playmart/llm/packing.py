"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

`tokenize_and_split` produces pieces, `assign_pieces_to_sequences` gives each a sequence and offset, and
`assemble_sequences` concatenates the token ids. See Ding et al., "Fewer Truncations Improve Language Modeling",
ICML 2024, for why keeping documents intact matters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    as_lists,
    as_structs,
    list_sizes,
    sizes_to_offsets,
    parent_indices,
    ranges,
)
from playmart.llm.numbering import number_rows_by_group, unpack_row
from playmart.llm.packing_plan import PackingPattern, plan_sequences
from playmart.llm.text_encoder import TextEncoder
from playmart.llm.texts import batched_udf, share, whole_text
from playmart.runtime import materialize

MAX_SEQUENCE_LENGTH = 4_096
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 1 << 22


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    vocabulary: str = "word_bpe_49k.json",
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize (doc_id, text) rows into (doc_id, piece, start, length, ids), without a shuffle.

    `eos_id` is appended to every document, so a null or blank text yields one piece of length 1. Documents longer than
    `capacity` are split into full-length pieces and a remainder. `ids` holds little-endian 32-bit token ids. Duplicate
    rows and null doc_ids are preserved; other columns are ignored.
    """
    shared_encoder = share(docs.sparkSession, TextEncoder(vocabulary))

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded = shared_encoder.value.encode(texts)
        sizes = list_sizes(encoded)
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(sizes), eos_id
        ).astype(TOKEN_ID_DTYPE)
        n_pieces = sizes // capacity + 1
        starts = sizes_to_offsets(sizes + 1)[
            parent_indices(n_pieces)
        ] + capacity * ranges(0, n_pieces)
        return as_lists(
            pa.array(
                [piece.tobytes() for piece in np.split(token_ids, starts[1:])],
                pa.binary(),
            ),
            n_pieces,
        )

    pieces = F.posexplode_outer(
        batched_udf(encode_and_split, "array<binary>", _CHUNK_BYTES)(whole_text())
    ).alias("piece", "ids")
    return docs.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        F.expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("length"),
        "ids",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add `sequence_id` and `offset`, both zero-based and without gaps, to (doc_id, piece, length) rows.

    A global packing plan is built from the length histogram, which has at most `capacity` entries. The n-th piece of
    a given length is assigned the plan's n-th slot for that length. Pieces are ordered by a hash of doc_id and piece,
    so adjacent pieces in a sequence are unrelated. Duplicate rows each get their own slot.
    """
    pieces = materialize(pieces, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    numbered = number_rows_by_group(
        pieces, F.col("length"), [F.xxhash64("doc_id", "piece")]
    )
    placement = _make_placement_lookup(plan_sequences(length_counts, capacity))(
        "group", "number"
    )
    return unpack_row(
        numbered, sequence_id=placement["sequence_id"], offset=placement["offset"]
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into (sequence_id, length, ids, doc_ids, offsets); the offsets are for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
    )


def _make_placement_lookup(patterns: Sequence[PackingPattern]) -> Callable[..., Column]:
    """Build a UDF that maps (length, row number within that length) to the planned (sequence_id, offset)."""
    runs, first_sequence_id = [], 0
    for pieces, repeats in patterns:
        offset = 0
        for length, copies in pieces.items():
            runs.append((length, first_sequence_id, offset, repeats, copies))
            offset += length * copies
        first_sequence_id += repeats
    lengths, first_sequence_ids, offsets, repeats, copies = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    slot_offsets = sizes_to_offsets(repeats * copies)

    def lookup_placement(length: pa.Array, row_number: pa.Array) -> pa.Array:
        slot = (
            slot_offsets[lengths.searchsorted(length.to_numpy())]
            + row_number.to_numpy()
        )
        run_idx = slot_offsets.searchsorted(slot, "right") - 1
        copy_idx, sequence_idx = np.divmod(
            slot - slot_offsets[run_idx], repeats[run_idx]
        )
        return as_structs(
            sequence_id=first_sequence_ids[run_idx] + sequence_idx,
            offset=offsets[run_idx] + copy_idx * lengths[run_idx],
        )

    return F.arrow_udf(lookup_placement, "sequence_id bigint, offset bigint")
