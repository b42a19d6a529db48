"""Encode texts to token ids with a `tokenizers` vocabulary, using two fast paths where the vocabulary allows.

If the tokenizer drops whitespace, each word is encoded separately and cached. If it also never splits a run of Latin
letters, such words go directly to the subword model, as normalisation and pre-tokenization would dominate the runtime.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playmart.llm.arrays import as_lists
from playmart.llm.texts import WordTokenCache, flatten_non_empty, read_tokenizer_file

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 1_000
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,"


class TextEncoder:
    """Encodes texts to token ids, validating each fast path against the tokenizer's own output before enabling it."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_buffer(read_tokenizer_file(vocabulary))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *ids_per_word = self._encode_texts(
            ["A \tb\nc.\r\n d\v\fe ", "A", "b", "c.", "d", "e"]
        ).to_pylist()
        self._memo = (
            WordTokenCache(self._encode_words)
            if text_ids == sum(ids_per_word, [])
            else None
        )

        self._spellings = {ord(letter): self._as_merged(letter) for letter in _LETTERS}
        self._spellings |= {
            ord(mark): " " + self._as_merged(mark) for mark in _PUNCTUATION
        }
        probes = [_LETTERS + mark for mark in ("", *_PUNCTUATION)]
        added_tokens = pa.array(
            [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ],
            pa.string(),
        )
        self._has_plain_words = (
            self._encode_plain(probes) == self._encode_texts(probes)
            and not _is_plain(added_tokens).any()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._memo:
            return self._memo.encode(
                *flatten_non_empty(pc.ascii_split_whitespace(texts))
            )
        return self._encode_texts(texts.to_pylist())

    def _encode_texts(self, texts: Iterable[str]) -> pa.ListArray:
        return pa.array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ],
            _TOKEN_IDS_TYPE,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.string())
        is_plain = _is_plain(words) & self._has_plain_words
        words = words.to_numpy(zero_copy_only=False)
        encoded = [self._encode_plain(words[is_plain])]
        fallback_words = words[~is_plain].tolist()
        for start in range(0, len(fallback_words), _WORDS_PER_CALL):
            batch = fallback_words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            encoded.append(as_lists(np.array(encoding.ids, np.int32), sizes))
        return pa.concat_arrays(encoded).take(
            (~is_plain).argsort(kind="stable").argsort()
        )

    def _encode_plain(self, words: Iterable[str]) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            ids += [
                token.id
                for piece in word.translate(self._spellings).split(" ")
                for token in tokenize(piece)
            ]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _as_merged(self, character: str) -> str:
        """Return a character's form after normalisation and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(character) if normalizer else character
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )


def _is_plain(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
    ).to_numpy(zero_copy_only=False)
