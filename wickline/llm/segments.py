"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of each maximal segment in linear time (Ruzzo and Tompa, 1999).

    A segment is maximal if all its proper subsegments score less and no longer such segment contains it. Only positive
    scores can end one, so ``positive_steps`` holds just their indices, with the cumulative sum before and after each.
    """
    # Each entry also stores the index of the nearest earlier entry that starts at a lower cumulative sum.
    segments: list[tuple[int, int, float, float, int]] = []
    for last, start_sum, end_sum in positive_steps:
        first, prev_index = last, len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index][2] >= start_sum:
                prev_index = segments[prev_index][4]
            if prev_index < 0 or segments[prev_index][3] >= end_sum:
                break
            merge_index = prev_index
            first, _, start_sum, _, prev_index = segments[merge_index]
            del segments[merge_index:]
        segments.append((first, last, start_sum, end_sum, prev_index))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in segments
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """A null model that expects ``density * n * exp(-decay * s)`` segments scoring at least ``s`` in ``n`` tokens.

    The maximum score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    decay: float
    density: float

    @classmethod
    def fit(
        cls, num_segments: int, total_score: float, num_tokens: int
    ) -> "ExtremeValues":
        """Fit the model to segments from background text. A pseudo-segment of score 1 handles the empty case."""
        return cls(
            (num_segments + 1) / (total_score + 1),
            (num_segments + 1) / (num_tokens + 1),
        )

    def normalized(self, scores: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Normalize scores to the standard Gumbel scale, so that texts of different lengths are comparable."""
        return self.decay * scores - np.log(self.density * np.maximum(token_counts, 1))

    def p_values(self, scores: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return the probability that background text of the same length has a segment scoring at least this high."""
        return -np.expm1(-np.exp(-self.normalized(scores, token_counts)))


def sum_statistic_significance(normalized_scores: Iterable[float]) -> float:
    """Return the negative log of the combined p-value of a text's top k segments, maximized over k.

    This is the sum statistic of Karlin and Altschul (1993), with the p-value doubled for each extra segment tested.
    """
    best = total = 0.0
    for count, score in enumerate(sorted(normalized_scores, reverse=True), start=1):
        total += score + math.log(count)
        log_factorials = math.lgamma(count + 1) + math.lgamma(count)
        best = max(
            best,
            total
            - max(0.0, (count - 1) * math.log(max(total, 1.0)) - log_factorials)
            - (count - 1) * math.log(2),
        )
    return best
