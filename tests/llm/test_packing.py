import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import jobs, packing
from playmart.llm.packing_plan import (
    PieceInventory,
    pack_best_fit_decreasing,
    plan_sequences,
)
from playmart.llm.text_encoder import TextEncoder
from playmart.llm.texts import WordTokenCache, split_words, read_tokenizer_file
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read, make_texts_df

COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 9))


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def packed_lengths(patterns):
    return sorted(
        sum(pieces.elements()) for pieces, repeats in patterns for _ in range(repeats)
    )


def test_packs_each_piece_once_with_near_optimal_sequence_count(
    spark, any_corpus, tokenize
):
    expected = []
    for doc in read(any_corpus):
        token_ids = np.array(tokenize(doc["text"]), "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed_df = jobs.packed_documents(spark, any_corpus)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)

    end_offsets = Counter()
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= 4096
        end_offsets[sequence_id] += length
    assert (
        list(end_offsets) == list(range(len(end_offsets)))
        and len(end_offsets) <= math.ceil(end_offsets.total() / 4096) + 1
    )


def test_assembled_sequences_preserve_all_document_tokens(spark, tokenize):
    texts = [prose(seed, seed % 40) for seed in range(60)] + [None] * 70
    packed_df = packing.assign_pieces_to_sequences(
        packing.tokenize_and_split(make_texts_df(spark, texts), capacity=32),
        capacity=32,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    restored_tokens = [[] for _ in texts]
    for row in packed_df.orderBy("piece").collect():
        restored_tokens[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored_tokens == list(map(tokenize, texts))


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(vocabulary))
    encoder = TextEncoder(vocabulary)
    fragments = st.sampled_from(
        ["'", "s", "RE", " ", "\n", ".", "7", "é", "\u0301", "<|endoftext|>"]
    )
    fragments |= st.text(max_size=2) | st.text(
        st.characters(max_codepoint=255), max_size=3
    )

    @settings(database=None, deadline=None)
    @given(
        st.lists(
            st.lists(fragments).map("".join) | st.sampled_from(EDGE_CASE_TEXTS[1:10]),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_matches_reference()


def test_full_cache_still_encodes_every_word():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordTokenCache(encode_as_lengths, capacity=2)
    for _ in range(2):
        assert cache.encode(
            *split_words(pa.array(["a bb a", "", "ccc"]))
        ).to_pylist() == [[1, 2, 1], [], [3]]
    assert cache_misses == [b"a", b"bb", b"ccc", b"ccc"]


@settings(database=None, deadline=None)
@given(COUNTS)
def test_plan_uses_each_piece_once_and_respects_capacity(counts):
    plan = plan_sequences(counts, 40)
    assert sum(
        (Counter(list(pieces.elements()) * repeats) for pieces, repeats in plan),
        Counter(),
    ) == Counter(counts)
    assert all(0 < sequence_length <= 40 for sequence_length in packed_lengths(plan))


@settings(database=None, deadline=None)
@given(COUNTS, st.integers(1, 40))
def test_inventory_finds_smallest_complement_when_one_exists(counts, gap):
    inventory = PieceInventory(counts, 40)
    remaining = Counter(counts)
    for length in list(counts)[::2]:
        inventory.take(Counter([length]), remaining.pop(length))
    candidates = (
        candidate
        for n in range(4)
        for candidate in itertools.combinations_with_replacement(remaining, n)
    )
    valid_complements = [
        Counter(candidate)
        for candidate in candidates
        if sum(candidate) == gap and Counter(candidate) <= remaining
    ]
    actual = inventory.complement(gap, Counter())
    assert (
        actual in valid_complements and actual.total() == valid_complements[0].total()
        if valid_complements
        else actual is None
    )


@settings(database=None, deadline=None)
@given(COUNTS)
def test_best_fit_on_counts_matches_naive_best_fit(counts):
    sequence_lengths = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        sequence_lengths.append(0)
        sequence_lengths[
            sequence_lengths.index(
                max(used for used in sequence_lengths if used + length <= 40)
            )
        ] += length
    assert packed_lengths(pack_best_fit_decreasing(counts, 40)) == sorted(
        filter(None, sequence_lengths)
    )


def test_exact_complement_packing_beats_best_fit_and_scales_to_large_counts():
    counts = {4: 2 * 10**12, 3: 4 * 10**12}
    assert plan_sequences(counts, 10) == [(Counter({4: 1, 3: 2}), 2 * 10**12)]
    assert sum(repeats for _, repeats in pack_best_fit_decreasing(counts, 10)) > 2.3e12


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.assign_pieces_to_sequences(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "9 AS length"),
            capacity=8,
        )


def test_training_sequences_match_packing_index(spark, small_dir):
    sequences = {
        row.sequence_id: row
        for row in jobs.training_sequences(spark, small_dir).collect()
    }
    pieces = jobs.packed_documents(spark, small_dir).collect()
    assert sum(len(row.ids) for row in sequences.values()) == 4 * sum(
        piece.length for piece in pieces
    )
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert (
            zlib.crc32(sequence.ids[4 * piece.offset :][: 4 * piece.length])
            == piece.ids_crc32
        )
