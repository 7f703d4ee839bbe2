"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    """A candidate segment.

    ``low`` and ``high`` are the prefix sums at its start and end. ``lower`` is the index of the
    nearest preceding candidate with a smaller ``low``, or -1 if there is none.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for every maximal-scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the best segments on either side of it.
    Every proper subsegment scores less than its segment. Segments can only start or end on a
    positive score, so the scan visits only those positions.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    candidates: list[_Candidate] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        low = prefix_sums[position]
        high = prefix_sums[position + 1]
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].low >= low:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].high >= high:
                break
            merged = candidates[lower_idx]
            del candidates[lower_idx:]
            start = merged.start
            low = merged.low
            lower_idx = merged.lower
        candidates.append(_Candidate(start, position + 1, low, high, lower_idx))
    return [
        (segment.start, segment.end, float(segment.high - segment.low))
        for segment in candidates
    ]
