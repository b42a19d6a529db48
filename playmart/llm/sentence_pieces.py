"""Encode texts to SentencePiece ids and decode them back. Neither direction requires a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playmart.llm.arrays import (
    as_lists,
    as_structs,
    list_sizes,
    sizes_to_offsets,
    segment_sums,
)
from playmart.llm.piece_model import BYTE, CONTROL, SPACE_SYMBOL, UNKNOWN, PieceModel
from playmart.llm.texts import (
    WordTokenCache,
    batched_udf,
    to_code_points,
    share,
    read_tokenizer_file,
    whole_text,
)
from playmart.llm.viterbi import NO_PIECE, Lattice

UNKNOWN_TEXT = " ⁇ "

_CHUNK_BYTES = 1 << 21
_WORD_CACHE_SIZE = 250_000
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = np.array([0x80, 0x800, 0x10000])


def load_model(name: str = "piece_bpe_32k.model") -> PieceModel:
    return PieceModel.parse(read_tokenizer_file(name))


class PieceEncoder:
    """Normalises texts with the model's rules, splits them into words and segments uncached words with the lattice."""

    def __init__(self, model: PieceModel):
        self._normalizer = SentencePieceProcessor(model_proto=model.content)
        self._lattice = Lattice(model)
        self._unknown = model.unknown_id
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(model.ids_of(BYTE).items())], np.int32
        )
        self._memo = WordTokenCache(self._encode_words, _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        code_points, sizes = to_code_points(
            [self._normalizer.normalize(text) or "" for text in texts.to_pylist()]
        )
        is_start = self._lattice.word_starts(code_points)
        is_start[_first_element_indices(sizes)] = True
        offsets = (
            np.append(np.flatnonzero(is_start), len(code_points)) * code_points.itemsize
        ).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(code_points)],
        )
        ids = self._memo.encode(words, segment_sums(is_start, sizes))
        return ids if len(self._byte_ids) else self._fuse_unknown(ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint32
        )
        sizes = pc.binary_length(words).to_numpy() // code_points.itemsize
        pieces = self._lattice.segment(code_points, sizes)
        n_ids = (pieces != NO_PIECE).astype(np.int64)
        is_byte_fallback = (pieces == self._unknown) & (len(self._byte_ids) > 0)
        n_ids[is_byte_fallback] += _UTF8_LENGTH_THRESHOLDS.searchsorted(
            code_points[is_byte_fallback], "right"
        )
        ids = np.repeat(pieces, n_ids)
        fallback_bytes = (
            code_points[is_byte_fallback].tobytes().decode("utf-32-le").encode()
        )
        ids[np.repeat(is_byte_fallback, n_ids)] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return as_lists(ids, segment_sums(n_ids, sizes))

    def _fuse_unknown(self, id_lists: pa.ListArray) -> pa.ListArray:
        ids = id_lists.flatten().to_numpy()
        sizes = list_sizes(id_lists)
        keep_mask = (ids != self._unknown) | (np.roll(ids, 1) != self._unknown)
        keep_mask[_first_element_indices(sizes)] = True
        return as_lists(ids[keep_mask], segment_sums(keep_mask, sizes))


class PieceDecoder:
    """Maps ids to bytes. Each piece has a second entry for the start of a text, without the added leading space."""

    def __init__(self, model: PieceModel):
        surfaces = [
            _piece_to_bytes(piece, kind)
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        initial_surfaces = [
            (
                surface[1:]
                if model.adds_leading_space and piece.startswith(SPACE_SYMBOL)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._spellings = pa.array(surfaces + initial_surfaces, pa.binary())
        self._unknown = model.unknown_id
        self._is_visible = np.array(model.kinds) != CONTROL

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        pieces = id_lists.flatten().fill_null(self._unknown).to_numpy()
        n_pieces = len(self._is_visible)
        pieces = np.where(
            (pieces >= 0) & (pieces < n_pieces), pieces, self._unknown
        ).astype(np.int64)
        is_visible = self._is_visible[pieces]
        pieces = pieces[is_visible]
        sizes = segment_sums(is_visible, list_sizes(id_lists))
        pieces[_first_element_indices(sizes)] += n_pieces
        return pc.binary_join(
            as_lists(self._spellings.take(pieces), sizes), pa.scalar(b"")
        )


def encode(
    docs: DataFrame, model: PieceModel, text: Column | str = "text"
) -> DataFrame:
    """Add `ids`, the full text's piece ids without BOS or EOS, and `round_trip`, whether they decode back to it.

    A null or empty text has no ids. Out-of-vocabulary characters use byte fallback if the model has byte pieces;
    otherwise each run of them becomes one unknown piece. Ties between unigram paths are broken by the longer last
    piece. Duplicate rows are preserved.
    """
    broadcast_codec = share(
        docs.sparkSession, (PieceEncoder(model), PieceDecoder(model))
    )

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        encoder, decoder = broadcast_codec.value
        ids = encoder.encode(texts)
        return as_structs(
            ids=ids, round_trip=pc.equal(decoder.decode(ids), texts.cast(pa.binary()))
        )

    encoded = batched_udf(
        encode_and_verify, "ids array<int>, round_trip boolean", _CHUNK_BYTES
    )(whole_text(text))
    return docs.withColumns(
        {"ids": encoded["ids"], "round_trip": encoded["round_trip"]}
    )


def decode(df: DataFrame, model: PieceModel, ids: Column | str = "ids") -> DataFrame:
    """Add `decoded`, the text decoded from the ids: the normalised original, with U+2581 replaced by a space.

    Null or empty id lists and control pieces decode to an empty string. An id that is null, unknown or out of range
    decodes to `UNKNOWN_TEXT`. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_decoder = share(df.sparkSession, PieceDecoder(model))
    decoded_bytes = batched_udf(
        lambda id_lists: broadcast_decoder.value.decode(id_lists), "binary"
    )(ids)
    return df.withColumn("decoded", F.make_valid_utf8(decoded_bytes.cast("string")))


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return (
        UNKNOWN_TEXT if kind == UNKNOWN else piece.replace(SPACE_SYMBOL, " ")
    ).encode()


def _first_element_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the flat index of the first element of each non-empty list."""
    return sizes_to_offsets(sizes)[:-1][sizes > 0]
