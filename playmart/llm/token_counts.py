"""Count tokens per document field or section, based on the tokenization of the whole document.

Tokenizing each part separately gives different counts, since tokens can cross boundaries. Instead, each document is
encoded once, each token is mapped to its character span, and these spans are interval-joined with the section spans.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    as_lists,
    as_structs,
    list_sizes,
    sizes_to_offsets,
    parent_indices,
    ranges,
    segment_sums,
)
from playmart.llm.texts import batched_udf, share, read_tokenizer_file, whole_text

# Pre-tokenization pattern for byte-level BPE. Whitespace is first consumed in blocks, which doesn't change any
# match but prevents very long runs from overflowing the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64})*\s+(?!\S)|\s+"""

# Each rule picks an anchor character from a token's span; the token is attributed to the sections that contain it.
# For a token spanning two sections, `middle` picks the one with the larger overlap, or the earlier one in a tie.
BOUNDARY_RULES = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end - 1) // 2,
    "last": lambda start, end: end - 1,
}

_SPANS_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_COUNTS_SCHEMA = """n_tokens bigint, unattributed_tokens bigint, sections array<struct<
    name: string, start: bigint, end: bigint, tokens: bigint, crossing_tokens: bigint, fractional_tokens: double>>"""


class OffsetEncoder:
    """A byte-level BPE tokenizer, loaded from a ranks file, that reports each token's character offsets."""

    def __init__(
        self, vocabulary: str = "byte_bpe_50k.tiktoken", pattern: str = SPLIT_PATTERN
    ):
        lines = map(bytes.split, read_tokenizer_file(vocabulary).splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in the concatenated texts, and the token count per text.

        If a multi-byte character is split across tokens, each of their spans includes it.
        """
        ids = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        byte_offsets = sizes_to_offsets(self._token_bytes[np.concatenate(ids)])
        is_char_start = np.frombuffer("".join(texts).encode(), np.uint8) & 0xC0 != 0x80
        char_counts = np.cumsum(is_char_start)
        return (
            char_counts[byte_offsets[:-1]] - 1,
            char_counts[byte_offsets[1:] - 1],
            np.fromiter(map(len, ids), np.int64),
        )


def count_tokens(
    docs: DataFrame,
    sections: Column | re.Pattern,
    text: Column | str = "text",
    rule: str = "middle",
    encoder: OffsetEncoder | None = None,
) -> DataFrame:
    """Add `n_tokens`, `unattributed_tokens` (those in no section) and `sections` to each row, without a shuffle.

    `sections` is an array of (name, start, end) with zero-based character offsets, or a regex whose matches are the
    sections, each named after its last matched group. Sections may nest or leave gaps. Each output section has
    `tokens`, attributed by one of the `BOUNDARY_RULES`; `crossing_tokens`, which lie partly outside it; and
    `fractional_tokens`, which weights each token by the fraction of its characters inside the section.

    Null text is treated as empty and has no tokens. A null sections array is treated as empty, a null start or end
    defaults to 0, spans are clipped to the text, and reversed spans are empty. Special token strings are encoded as
    ordinary text. Duplicate rows are preserved.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"the rule must be one of {', '.join(BOUNDARY_RULES)}")
    broadcast_encoder = share(docs.sparkSession, encoder or OffsetEncoder())
    pattern = sections if isinstance(sections, re.Pattern) else None

    def count_batch_tokens(
        texts: pa.Array, spans: pa.ListArray | None = None
    ) -> pa.Array:
        texts = texts.to_pylist()
        return _attribute_tokens_to_sections(
            texts,
            _matches(pattern, texts) if pattern else spans,
            broadcast_encoder.value,
            rule,
        )

    span_columns = (
        []
        if pattern
        else [sections.cast("array<struct<name: string, start: bigint, end: bigint>>")]
    )
    counts = batched_udf(count_batch_tokens, _COUNTS_SCHEMA)(
        whole_text(text), *span_columns
    )
    return docs.withColumns(
        {name: counts[name] for name in ("n_tokens", "unattributed_tokens", "sections")}
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "middle",
    encoder: OffsetEncoder | None = None,
) -> DataFrame:
    """Apply `count_tokens` to text columns concatenated with `separator`. Null fields are treated as empty."""
    spans, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(whole_text(field))
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return count_tokens(
        df,
        F.array(*spans),
        F.concat_ws(separator, *map(whole_text, fields)),
        rule,
        encoder,
    )


def _matches(pattern: re.Pattern, texts: list[str]) -> pa.ListArray:
    spans = [
        [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]
        for text in texts
    ]
    return pa.array(spans, _SPANS_TYPE)


def _attribute_tokens_to_sections(
    texts: list[str], spans: pa.ListArray, encoder: OffsetEncoder, rule: str
) -> pa.StructArray:
    token_start, token_end, n_tokens = encoder.spans(texts)
    n_chars = np.fromiter(map(len, texts), np.int64)
    n_sections = list_sizes(spans)
    names, start, end = spans.flatten().flatten()
    doc_idx = parent_indices(n_sections)
    start = np.clip(start.fill_null(0).to_numpy(), 0, n_chars[doc_idx])
    end = np.clip(end.fill_null(0).to_numpy(), start, n_chars[doc_idx])
    doc_offset = sizes_to_offsets(n_chars)[doc_idx]

    # Tokens are sorted by offset, so those overlapping a section are a contiguous range, found by two binary searches.
    first_token = token_end.searchsorted(doc_offset + start, "right")
    n_overlapping = np.where(
        end > start, token_start.searchsorted(doc_offset + end) - first_token, 0
    )
    token_idx = ranges(first_token, n_overlapping)
    section_idx = parent_indices(n_overlapping)
    section_low = (doc_offset + start)[section_idx]
    section_high = (doc_offset + end)[section_idx]
    token_low = token_start[token_idx]
    token_high = token_end[token_idx]

    anchor = BOUNDARY_RULES[rule](token_low, token_high)
    is_attributed = (section_low <= anchor) & (anchor < section_high)
    overlap_ratio = (
        np.minimum(section_high, token_high) - np.maximum(section_low, token_low)
    ) / (token_high - token_low)
    unattributed = np.ones(len(token_start), bool)
    unattributed[token_idx[is_attributed]] = False
    counts = as_structs(
        name=names,
        start=start,
        end=end,
        tokens=segment_sums(is_attributed, n_overlapping),
        crossing_tokens=segment_sums(overlap_ratio < 1, n_overlapping),
        fractional_tokens=np.bincount(section_idx, overlap_ratio, len(names)).astype(
            float
        ),
    )
    return as_structs(
        n_tokens=n_tokens,
        unattributed_tokens=segment_sums(unattributed, n_tokens),
        sections=as_lists(counts, n_sections),
    )
