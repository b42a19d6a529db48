"""Plan the bin packing of pieces into sequences, using only a histogram of piece lengths.

Each step repeats one pattern as often as the inventory allows, which exhausts or nearly exhausts one of its lengths.
Plan size and planning time therefore depend on the sequence capacity, not on the size of the corpus.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences. `pieces` maps each length to its count per sequence."""

    pieces: Counter
    repeats: int


class PieceInventory:
    """Counts of unassigned pieces, with an index of the sums reachable using one, two or three of their lengths.

    `_ways[n][total]` counts the ordered n-tuples of available lengths that sum to `total`. Totals are small enough to
    index an array directly. The index ignores how many pieces of each length remain; `complement` checks that.
    """

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(length_counts)] = list(length_counts.values())
        is_available = np.sign(self.counts)
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(np.convolve(self._ways[-1], is_available)[: capacity + 1])

    def longest(self, max_length: int, reserved: Counter) -> int:
        """Return the longest available length up to `max_length`, excluding `reserved` pieces, or 0 if none."""
        lengths = map(int, np.flatnonzero(self.counts[: max_length + 1])[::-1])
        return next(
            (length for length in lengths if self.counts[length] > reserved[length]), 0
        )

    def repeats(self, pieces: Counter) -> int:
        """Return how many sequences with this combination of pieces the inventory can supply."""
        return min(
            int(self.counts[length]) // copies for length, copies in pieces.items()
        )

    def complement(self, free_space: int, reserved: Counter) -> Counter | None:
        """Return the fewest unreserved pieces (at most three) that fill `free_space` exactly, or None."""
        candidates = (
            Counter(lengths)
            for n in range(4)
            for lengths in self._choices(n, free_space, 1)
        )
        return next(
            (
                candidate
                for candidate in candidates
                if self.repeats(candidate + reserved)
            ),
            None,
        )

    def take(self, pieces: Counter, repeats: int) -> None:
        for length, copies in pieces.items():
            self.counts[length] -= copies * repeats
            if not self.counts[length]:
                self._forget(length)

    def _choices(
        self, n: int, total: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield ascending tuples of `n` lengths that sum to `total`.

        Balanced splits come first, which saves short pieces for small gaps.
        """
        if not self._ways[n][total]:
            return
        if n == 0:
            yield ()
            return
        first_lengths = np.arange(total // n, min_length - 1, -1)
        for length in first_lengths[
            (self._ways[1][first_lengths] > 0)
            & (self._ways[n - 1][total - first_lengths] > 0)
        ].tolist():
            yield from (
                (length, *rest) for rest in self._choices(n - 1, total - length, length)
            )

    def _forget(self, length: int) -> None:
        """Remove all tuples containing `length` from the index, using the binomial theorem."""
        for n, coefficients in ((1, (1,)), (2, (2, 1)), (3, (3, 3, 1))):
            for multiplicity, coefficient in enumerate(coefficients, 1):
                affected_counts = self._ways[n][multiplicity * length :]
                affected_counts -= (
                    coefficient * self._ways[n - multiplicity][: len(affected_counts)]
                )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return packing patterns that cover `length_counts` exactly, for lengths from 1 to `capacity`.

    Each sequence is seeded with the longest unassigned piece, and the index is searched for an exact complement. If
    there is none, the longest piece that fits is added and the search repeats. If the sequence cannot be filled this
    way, the seed length is deferred to a final best-fit-decreasing pass.
    """
    inventory = PieceInventory(length_counts, capacity)
    patterns = []
    residuals = {}
    while seed_length := inventory.longest(capacity, Counter()):
        if pieces := _find_exact_fill(inventory, seed_length, capacity):
            patterns.append(PackingPattern(pieces, inventory.repeats(pieces)))
            inventory.take(*patterns[-1])
        else:
            residuals[seed_length] = int(inventory.counts[seed_length])
            inventory.take(Counter([seed_length]), residuals[seed_length])
    return patterns + pack_best_fit_decreasing(residuals, capacity)


def _find_exact_fill(
    inventory: PieceInventory, seed_length: int, capacity: int
) -> Counter | None:
    pieces = Counter([seed_length])
    free_space = capacity - seed_length
    while (complement := inventory.complement(free_space, pieces)) is None:
        length = inventory.longest(free_space, pieces)
        if not length:
            return None
        # Add copies in bulk: three pieces cannot fill more than three times the longest length.
        copies = min(
            max(1, free_space // length - 3),
            int(inventory.counts[length]) - pieces[length],
        )
        pieces[length] += copies
        free_space -= copies * length
    return pieces + complement


def pack_best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack each piece, longest first, into the fullest sequence that has room. Identical sequences are batched."""
    bins: list[tuple[int, Counter, int]] = []

    def insert_bins(free_space: int, pieces: Counter, repeats: int) -> None:
        if repeats and pieces:
            bisect.insort(bins, (free_space, pieces, repeats), key=itemgetter(0))

    for length, n_remaining in sorted(length_counts.items(), reverse=True):
        while n_remaining:
            bin_idx = bisect.bisect_left(bins, length, key=itemgetter(0))
            free_space, pieces, repeats = (
                bins.pop(bin_idx)
                if bin_idx < len(bins)
                else (capacity, Counter(), n_remaining)
            )
            copies = min(free_space // length, n_remaining)
            n_filled = min(repeats, n_remaining // copies)
            insert_bins(
                free_space - copies * length,
                pieces + Counter({length: copies}),
                n_filled,
            )
            insert_bins(free_space, pieces, repeats - n_filled)
            n_remaining -= copies * n_filled
    return [PackingPattern(pieces, repeats) for _, pieces, repeats in bins]
