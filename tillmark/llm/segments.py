"""Maximal-scoring segments of a sequence and the statistical significance of their scores."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """Inclusive range ``first`` to ``last``, where the prefix sum rises from ``low`` to ``high``."""

    first: int
    last: int
    low: float
    high: float

    @property
    def score(self) -> float:
        return self.high - self.low


def find_maximal_segments(positive_segments: Sequence[Segment]) -> list[Segment]:
    """Return all maximal-scoring segments in linear time, using the Ruzzo-Tompa algorithm.

    ``positive_segments`` holds one segment per positive element, in order; other elements affect
    only the prefix sums. The result contains the highest-scoring segment and, recursively, the
    highest-scoring segments on either side of it.
    """
    segments: list[Segment] = []
    nearest_lower: list[int] = []
    for segment in positive_segments:
        index = len(segments) - 1
        while True:
            while index >= 0 and segments[index].low >= segment.low:
                index = nearest_lower[index]
            if index < 0 or segments[index].high >= segment.high:
                break
            segment = segment._replace(
                first=segments[index].first, low=segments[index].low
            )
            merge_start, index = index, nearest_lower[index]
            del segments[merge_start:], nearest_lower[merge_start:]
        segments.append(segment)
        nearest_lower.append(index)
    return segments


class ExtremeValueLaw(NamedTuple):
    """Null distribution of segment scores.

    In n elements, the expected number of segments scoring at least s is
    ``rate * n * exp(-decay * s)``. The maximum score of a sequence then follows a Gumbel
    distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, null_scores: np.ndarray, total_length: int) -> "ExtremeValueLaw":
        """Fit to all segment scores from background sequences with ``total_length`` elements in all.

        A pseudo-observation with score 1 shrinks ``decay`` toward 1, its value for true log-odds.
        """
        count = len(null_scores) + 1
        return cls(count / (total_length + 1), count / (float(null_scores.sum()) + 1))

    def p_values(self, scores: np.ndarray, length: int) -> np.ndarray:
        """Return the null probability that a sequence of ``length`` reaches each segment score."""
        expected_count = self.rate * length * np.exp(-self.decay * scores)
        return np.maximum(-np.expm1(-expected_count), np.finfo(float).tiny)
