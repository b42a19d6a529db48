import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from playmart.llm import jobs
from playmart.llm.piece_model import (
    BPE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from playmart.llm.sentence_pieces import UNKNOWN_TEXT, PieceEncoder, decode, load_model
from tests.compare import assert_rows_equal
from tests.llm.corpus import read


@pytest.fixture(scope="module")
def model():
    return load_model()


def make_model_file(pieces, model_type):
    """Serialize a synthetic SentencePiece model from (text, score, piece_type) tuples, without byte fallback."""

    def encode_field(field_number, content):
        return bytes([8 * field_number + 2, len(content)]) + content

    entries = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        ("</s>", 0, CONTROL),
        *pieces,
    ]
    encoded = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in entries
    )
    return b"".join(encode_field(1, entry) for entry in encoded) + encode_field(
        2, bytes([24, model_type])
    )


def assert_same_ids(model, texts):
    expected = SentencePieceProcessor(model_proto=model.content).encode(texts)
    assert PieceEncoder(model).encode(pa.array(texts)).to_pylist() == expected


def test_token_ids_match_sentencepiece_and_round_trip(spark, any_corpus, model):
    processor = SentencePieceProcessor(model_proto=model.content)
    encoded = [
        (doc["doc_id"], processor.encode(doc["text"] or "")) for doc in read(any_corpus)
    ]
    assert_rows_equal(
        jobs.sentence_piece_ids(spark, any_corpus),
        [(doc_id, ids, len(ids), True) for doc_id, ids in encoded],
    )


def test_merges_match_sentencepiece_for_all_pieces_and_random_concatenations(model):
    rng = random.Random(0)
    pieces = [piece.replace(SPACE_SYMBOL, " ") for piece in model.ids_of(NORMAL)]
    concatenations = [
        "".join(rng.choices(pieces[: rng.choice([300, None])], k=5))
        for _ in range(5_000)
    ]
    character_runs = [
        character * size + "a" for character in " =-.*ae" for size in range(1, 70)
    ]
    assert_same_ids(
        model,
        pieces
        + concatenations
        + character_runs
        + [f"{SPACE_SYMBOL}a{SPACE_SYMBOL}", "\U0010ffff\x00\u07ff\uffff"],
    )


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(5))
def test_small_models_with_ties_and_unknown_characters_match_sentencepiece(
    model_type, seed
):
    rng = random.Random(seed)
    pieces = {
        SPACE_SYMBOL,
        *"abc",
        *(
            "".join(rng.choices("abc" + SPACE_SYMBOL, k=rng.randint(2, 4)))
            for _ in range(60)
        ),
    }
    model = PieceModel.parse(
        make_model_file(
            [(text, -rng.randint(1, 9), NORMAL) for text in sorted(pieces)], model_type
        )
    )
    assert_same_ids(
        model,
        ["".join(rng.choices("aaabbcc x", k=rng.randint(0, 30))) for _ in range(500)],
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    word_id = model.pieces.index(f"{SPACE_SYMBOL}the")
    lead_byte_id = model.pieces.index("<0xC3>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, word_id, 2], "the the"),
        ([lead_byte_id], "\ufffd"),
    ]
    cases.append(([0, None, -1, 10**6], UNKNOWN_TEXT * 4))
    df = spark.createDataFrame(
        [(ids, "clash") for ids, _ in cases], "ids array<int>, decoded string"
    )
    assert_rows_equal(decode(df, model), cases)


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(make_model_file([("<sep>", 0, USER_DEFINED)], BPE))
    with pytest.raises(ValueError, match="only unigram and BPE"):
        PieceModel.parse(make_model_file([("a", 0, NORMAL)], model_type=4))
