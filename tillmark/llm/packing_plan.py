"""Plan bin-packing patterns from a histogram of piece lengths.

Running time and plan size scale with the sequence capacity, not with the corpus size.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

_MAX_INDEXED_SUBSET_SIZE = 3
# Pieces are classified by how many fit in a sequence: one, two, three, or four or more.
_SIZE_CLASSES = (1, 2, 3, 4)


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: list[int]
    sequences: int


class _PieceInventory:
    """Counts of unpacked pieces, with a subset-sum index over subsets of up to three pieces.

    ``ways[k, total]`` counts the subsets of ``k`` pieces that sum to ``total``, so a gap can be
    looked up directly. At most three pieces of each length are indexed, and fewer as that length
    runs out, so the index only reports combinations that are still available.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int, prefer_frequent: bool):
        self.prefers_plentiful = prefer_frequent
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((_MAX_INDEXED_SUBSET_SIZE + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length, or remove them if ``count`` is negative."""
        indexed_count = min(self.counts[length], _MAX_INDEXED_SUBSET_SIZE)
        self.counts[length] += count
        delta = min(self.counts[length], _MAX_INDEXED_SUBSET_SIZE) - indexed_count
        for _ in range(delta):
            self.ways[1:, length:] += self.ways[:-1, :-length].copy()
        for _ in range(-delta):
            for size in range(1, _MAX_INDEXED_SUBSET_SIZE + 1):
                self.ways[size, length:] -= self.ways[size - 1, :-length]

    def take_complement(self, gap: int) -> list[int]:
        """Remove and return up to three pieces that fill ``gap`` exactly, or an empty list."""
        subset_sizes = np.flatnonzero(self.ways[:, gap])
        return (
            self._take_sum(gap, subset_sizes[0 if self.prefers_plentiful else -1])
            if len(subset_sizes)
            else []
        )

    def take_best_fit(self, gap: int) -> list[int]:
        """Remove and return the longest piece that fits in ``gap``, or an empty list."""
        longest = np.flatnonzero(self.counts[: gap + 1])[-1:].tolist()
        for length in longest:
            self.add(length, -1)
        return longest

    def _take_sum(self, total: int, max_pieces: int) -> list[int]:
        """Remove and return up to ``max_pieces`` pieces summing to an indexed ``total``."""
        if total == 0:
            return []
        has_complement = self.ways[:max_pieces, total::-1].any(0)
        candidates = np.flatnonzero(has_complement & (self.counts[: total + 1] > 0))
        priority = (
            candidates * self.counts[candidates]
            if self.prefers_plentiful
            else candidates
        )
        for length in candidates[np.argsort(-priority, kind="stable")].tolist():
            self.add(length, -1)
            if self.ways[:max_pieces, total - length].any():
                return [length, *self._take_sum(total - length, max_pieces - 1)]
            self.add(length, 1)
        raise AssertionError("the index offered a sum that the stock lacks")


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Each sequence starts with the longest piece. Exact fits are built first, and the rest are packed
    by best fit. Long pieces need their own sequences regardless, so both passes run for one size
    class at a time, while shorter pieces are still available to fill the gaps.

    Two heuristics choose between exact complements: using the fewest and most frequent pieces keeps
    a variety of lengths available, while using the longest saves short pieces for last. Neither is
    always better, so both are run and the plan with fewer sequences is returned.
    """
    plans = (
        _build_patterns(_PieceInventory(counts, capacity, prefer_frequent), capacity)
        for prefer_frequent in (True, False)
    )
    return min(
        plans, key=lambda patterns: sum(pattern.sequences for pattern in patterns)
    )


def _build_patterns(inventory: _PieceInventory, capacity: int) -> list[PackingPattern]:
    patterns = []
    for upper_bound, lower_bound in pairwise(
        [*(capacity // n for n in _SIZE_CLASSES), 0]
    ):
        for require_exact_fit, first_length in product(
            (True, False), range(upper_bound, lower_bound, -1)
        ):
            while inventory.counts[first_length] and (
                pattern := _fill_sequence(
                    inventory, first_length, capacity, require_exact_fit
                )
            ):
                patterns.append(pattern)
    return patterns


def _fill_sequence(
    inventory: _PieceInventory,
    first_length: int,
    capacity: int,
    require_exact_fit: bool,
) -> PackingPattern | None:
    """Fill one sequence and remove the pieces for as many repeats as the inventory allows."""
    inventory.add(first_length, -1)
    lengths = [first_length]
    gap = capacity - first_length
    while next_lengths := inventory.take_complement(gap) or inventory.take_best_fit(
        gap
    ):
        lengths += next_lengths
        gap -= sum(next_lengths)

    required_counts = Counter(lengths)
    extra_sequences = min(
        int(inventory.counts[length]) // count
        for length, count in required_counts.items()
    )
    sequence_count = 0 if require_exact_fit and gap else 1 + extra_sequences
    for length, count in required_counts.items():
        inventory.add(length, count * (1 - sequence_count))
    return PackingPattern(lengths, sequence_count) if sequence_count else None
