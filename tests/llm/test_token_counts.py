import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm import jobs
from playmart.llm.texts import read_tokenizer_file
from playmart.llm.token_counts import OffsetEncoder, count_field_tokens, count_tokens
from tests.compare import assert_rows_equal, get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, read, make_texts_df


@pytest.fixture(scope="module")
def offsets():
    """Return a function that computes reference token spans using an independent library with the same vocabulary."""
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_counts(token_spans, start, end, rule):
    get_anchor_index = {
        "first": lambda n: 0,
        "middle": lambda n: (n - 1) // 2,
        "last": lambda n: n - 1,
    }[rule]
    overlapping_spans = [
        (low, high) for low, high in token_spans if max(low, start) < min(high, end)
    ]
    overlap_masks = [
        [start <= position < end for position in range(*span)]
        for span in overlapping_spans
    ]
    return (
        sum(mask[get_anchor_index(len(mask))] for mask in overlap_masks),
        sum(not all(mask) for mask in overlap_masks),
        float(sum(sum(mask) / len(mask) for mask in overlap_masks)),
    )


def test_section_token_counts_sum_to_document_total(spark, any_corpus, offsets):
    expected = []
    for doc in read(any_corpus):
        token_spans, matches = offsets(
            doc["text"]
        ), jobs.LEAD_AND_PARAGRAPH_PATTERN.finditer(doc["text"] or "")
        sections = [
            (
                section_index,
                match.lastgroup,
                *match.span(),
                *reference_counts(token_spans, *match.span(), "middle"),
            )
            for section_index, match in enumerate(matches)
        ]
        assert sum(section[4] for section in sections) == len(token_spans)
        expected += [
            (doc["doc_id"], *section, len(token_spans))
            for section in sections or [(None,) * 4 + (0, 0, 0.0)]
        ]
    assert_rows_equal(jobs.section_token_counts(spark, any_corpus), expected)


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_arbitrary_span_counts_match_reference_for_each_attribution_rule(
    spark, offsets, rule
):
    rng = random.Random(0)
    rows = [
        (text, [("s", rng.randint(-2, 30), rng.randint(0, 60)) for _ in range(6)])
        for text in EDGE_CASE_TEXTS[:10]
    ]
    rows += [("no spans", None), ("null ends", [(None, None, 3), ("s", 2, None), None])]
    docs = spark.createDataFrame(
        rows, "text string, sections array<struct<name: string, start: int, end: int>>"
    )
    result = count_tokens(docs, F.col("sections"), rule=rule).collect()
    for (text, spans), row in zip(rows, result):
        token_spans, text_length = offsets(text), len(text or "")
        assert row.n_tokens == len(token_spans) and len(row.sections) == len(
            spans or []
        )
        for span, section in zip(spans or [], row.sections):
            start, end = (
                min(max(bound or 0, 0), text_length)
                for bound in (span or [None] * 3)[1:]
            )
            assert section[1:] == pytest.approx(
                (
                    start,
                    max(start, end),
                    *reference_counts(token_spans, start, end, rule),
                )
            )


def test_token_spanning_two_fields_is_counted_once(spark):
    df = spark.createDataFrame(
        [("inform", "ation", None)], "head string, tail string, note string"
    )
    for rule, expected in {
        "first": [1, 0, 0],
        "middle": [1, 0, 0],
        "last": [0, 1, 0],
    }.items():
        (row,) = count_field_tokens(df, df.columns, separator="", rule=rule).collect()
        assert [section.tokens for section in row.sections] == expected
    (row,) = count_field_tokens(df, ["head", "tail"]).collect()
    assert row.unattributed_tokens == 1


def test_encodes_very_long_runs_of_one_character():
    texts = [" " * 1_200_000 + "x", "a" * 200_000]
    starts, ends, token_counts = OffsetEncoder().spans(texts)
    assert (
        ends[token_counts[0] - 1] == len(texts[0])
        and ends[-1] == sum(map(len, texts))
        and (starts[1:] == ends[:-1]).all()
    )


def test_encodes_each_document_once_without_shuffle(spark):
    plan = get_executed_plan(
        count_tokens(make_texts_df(spark, ["a b"]), re.compile(".+"))
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and plan.count("apply(") == 1
        and "Exchange" not in plan
    )
