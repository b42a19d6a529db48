"""Vectorised subword segmentation using the Viterbi algorithm.

Words of equal length are batched into a matrix and processed one character position at a time. The hashes of the
substrings ending at each position are looked up in the sorted piece hashes, and an argmax over the candidates gives
each word's backpointer.

A unigram model scores a path by summing its piece scores. A BPE model has merge priorities instead, and summing those
would give different ids than the model was trained with. However, the BPE encoding is the only path on which every
adjacent pair is compatible, meaning that it re-encodes in isolation to the same two pieces; see Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023. A BPE transition therefore scores 0 if the piece is compatible with the
previous one, and negative infinity otherwise.
"""

from __future__ import annotations

import numpy as np

from playmart.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_slices,
    combine_hashes,
    find,
    sizes_to_offsets,
    parent_indices,
)
from playmart.llm.piece_model import BPE, NORMAL, PieceModel
from playmart.llm.texts import to_code_points

NO_PIECE = -1

_CHARACTERS_PER_MATRIX = 1 << 17
_CACHE_BITS = 21
_PAIR_BITS = 20
# A unigram model scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10


class UnigramScorer:
    """Scores lattice transitions for a unigram model."""

    def __init__(self, model: PieceModel):
        self._scores = np.array(model.scores)
        self._scores[model.unknown_id] = (
            self._scores[list(model.ids_of(NORMAL).values())].min() - _UNKNOWN_PENALTY
        )

    def steps(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return self._scores[piece_ids]


class BpeScorer:
    """Scores lattice transitions for a BPE model. The unknown piece never merges, so it also marks a word's start."""

    def __init__(self, model: PieceModel):
        vocab = model.ids_of(NORMAL)
        self._size = len(model.pieces)
        if not all(character in vocab for character in set("".join(vocab))):
            raise ValueError("every character of a BPE piece must be a piece itself")
        merges = {
            (vocab[piece[:split]], vocab[piece[split:]]): (
                model.scores[piece_id],
                piece_id,
            )
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = np.array(
            [left * self._size + right for left, right in sorted(merges)]
        )
        self._priorities = np.array(
            [*(merges[pair][0] for pair in sorted(merges)), -np.inf]
        )

        stages = [(model.unknown_id, model.unknown_id, -np.inf)]
        self._first_stage, self._forms = np.zeros(self._size, np.int64), np.ones(
            self._size, bool
        )
        for piece, piece_id in vocab.items():
            self._first_stage[piece_id] = len(stages)
            stages += _compute_merge_stages(
                [vocab[character] for character in piece], merges
            )
            self._forms[piece_id] = stages[-1][0] == piece_id
        self._first_symbol, self._last_symbol, self._next_merge = map(
            np.array, zip(*stages)
        )
        self._verdicts = None

    def steps(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        # Fixed-size, direct-mapped cache: each slot holds its latest pair key, with compatibility in the lowest bit.
        if self._verdicts is None:
            self._verdicts = np.full(1 << _CACHE_BITS, NO_PIECE)
        keys = previous_ids * self._size + piece_ids
        slots = _hash_to_slots(keys, _CACHE_BITS)
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            self._verdicts[slots[misses]] = entries[misses] = keys[
                misses
            ] << 1 | self._stay_apart(previous_ids[misses], piece_ids[misses])
        return np.where(entries & 1, 0.0, -np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check compatibility by replaying both pieces' merges in order; no cross-boundary merge may come first."""
        compatible = self._forms[right]
        indices = np.arange(len(left))
        left = self._first_stage[left]
        right = self._first_stage[right]
        while len(indices):
            boundary_keys = (
                self._last_symbol[left] * self._size + self._first_symbol[right]
            )
            boundary_priority = self._priorities[find(self._pairs, boundary_keys)]
            left_priority = self._next_merge[left]
            right_priority = self._next_merge[right]
            # Priority ties go to the leftmost merge.
            merges_across = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            compatible[indices[merges_across]] = False
            active = ~merges_across & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            left = left + (left_priority >= right_priority)
            right = right + (left_priority < right_priority)
            indices = indices[active]
            left = left[active]
            right = right[active]
        return compatible


class Lattice:
    """Indexes a model's vocabulary for Viterbi segmentation."""

    def __init__(self, model: PieceModel):
        vocab = model.ids_of(NORMAL)
        code_points, lengths = to_code_points(list(vocab))
        keys = np.zeros(len(vocab), np.uint64)
        starts = sizes_to_offsets(lengths)[:-1]
        for position in range(lengths.max()):
            active = lengths > position
            keys[active] = combine_hashes(
                keys[active], code_points[starts[active] + position]
            )
        self._keys = np.sort(keys)
        self._ids = np.append(np.array(list(vocab.values()))[keys.argsort()], NO_PIECE)
        self._longest = int(lengths.max())
        self._unknown = model.unknown_id
        self._lengths = np.ones(len(model.pieces), np.int64)
        self._lengths[list(vocab.values())] = lengths
        self._may_join = np.zeros(1 << _PAIR_BITS, bool)
        self._may_join[
            _bigram_hash_slots(code_points)[np.diff(parent_indices(lengths)) == 0]
        ] = True
        self._scoring = (
            BpeScorer(model) if model.model_type == BPE else UnigramScorer(model)
        )

    def word_starts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of word starts, splitting bigrams that occur in no piece, such as a letter then a space.

        No piece spans these boundaries, so words can be segmented independently, even in scripts without spaces.
        """
        is_start = np.ones(len(code_points), bool)
        is_start[1:] = ~self._may_join[_bigram_hash_slots(code_points)]
        return is_start

    def segment(self, code_points: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
        """Segment the words and return the id of the best-path piece ending at each character, or `NO_PIECE`."""
        piece_ids = np.empty(len(code_points), np.int32)
        starts = sizes_to_offsets(word_lengths)[:-1]
        for length in np.unique(word_lengths):
            bucket_starts = starts[word_lengths == length]
            for batch in chunk_slices(
                np.full(len(bucket_starts), length), _CHARACTERS_PER_MATRIX
            ):
                positions = bucket_starts[batch] + np.arange(length)[:, None]
                piece_ids[positions] = self._trace(
                    self._backpointers(code_points[positions])
                )
        return piece_ids

    def _backpointers(self, characters: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path for each prefix length from 0 up, with one word per column."""
        length, n_words = characters.shape
        best_scores = np.zeros((length + 1, n_words))
        last_ids = np.full((length + 1, n_words), self._unknown)
        hashes = np.zeros((length, n_words), np.uint64)
        word_indices = np.arange(n_words)
        for end in range(1, length + 1):
            window = slice(max(0, end - self._longest), end)
            hashes[window] = combine_hashes(hashes[window], characters[end - 1])
            piece_ids = self._ids[find(self._keys, hashes[window])]
            piece_ids[-1, piece_ids[-1] == NO_PIECE] = self._unknown
            found = piece_ids != NO_PIECE
            scores = np.full(piece_ids.shape, -np.inf)
            scores[found] = best_scores[window][found] + self._scoring.steps(
                last_ids[window][found], piece_ids[found]
            )
            best_rows = scores.argmax(0)
            best_scores[end], last_ids[end] = (
                scores[best_rows, word_indices],
                piece_ids[best_rows, word_indices],
            )
        return last_ids

    def _trace(self, backpointers: np.ndarray) -> np.ndarray:
        paths = np.full(backpointers.shape, NO_PIECE)
        word_indices = np.arange(backpointers.shape[1])
        ends = np.full(backpointers.shape[1], len(backpointers) - 1)
        while len(word_indices):
            paths[ends, word_indices] = piece_ids = backpointers[ends, word_indices]
            ends = ends - self._lengths[piece_ids]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return paths[1:]


def _compute_merge_stages(
    symbols: list[int], merges: dict
) -> list[tuple[int, int, float]]:
    """Apply all BPE merges in place and return (first symbol, last symbol, next merge priority) for each stage."""
    stages = []
    while True:
        candidates = [
            merges.get(pair, (-np.inf, None)) for pair in zip(symbols, symbols[1:])
        ]
        priority, merged_id = max(
            candidates, key=lambda candidate: candidate[0], default=(-np.inf, None)
        )
        stages.append((symbols[0], symbols[-1], priority))
        if merged_id is None:
            return stages
        position = candidates.index((priority, merged_id))
        symbols[position : position + 2] = [merged_id]


def _bigram_hash_slots(code_points: np.ndarray) -> np.ndarray:
    return _hash_to_slots(
        code_points[:-1].astype(np.int64) << 21 | code_points[1:], _PAIR_BITS
    )


def _hash_to_slots(values: np.ndarray, bits: int) -> np.ndarray:
    return (values.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - bits)).view(np.int64)
