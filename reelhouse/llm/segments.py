"""Maximal scoring segments of a score sequence and their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """A range of positions from ``start`` (inclusive) to ``stop`` (exclusive), with its total score."""

    start: int
    stop: int
    score: float


class _OpenSegment(NamedTuple):
    """A candidate segment that may still be extended.

    ``low`` and ``high`` are the cumulative scores at its start and end. ``lower`` is the stack index of the nearest
    preceding segment with a smaller ``low``, or -1 if there is none.
    """

    start: int
    stop: int
    low: float
    high: float
    lower: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``positive_scores`` contains (position, score) pairs in ascending position order. All other positions score
    ``background_score``, which must be negative.
    """
    stack: list[_OpenSegment] = []
    total, stop = 0.0, 0
    for position, score in positive_scores:
        start = position
        low = total + (position - stop) * background_score
        total = low + score
        stop = position + 1
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].low >= low:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].high >= total:
                break
            prev_segment = stack[lower_idx]
            del stack[lower_idx:]
            start = prev_segment.start
            low = prev_segment.low
            lower_idx = prev_segment.lower
        stack.append(_OpenSegment(start, stop, low, total, lower_idx))
    return [
        Segment(segment.start, segment.stop, segment.high - segment.low)
        for segment in stack
    ]


class ExtremeValueDistribution(NamedTuple):
    """Null distribution of segment scores.

    A random sequence of length ``n`` is expected to have ``n * rate * exp(-decay * s)`` segments scoring at least
    ``s``, so the maximum score follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    def normalized(self, score: float, sequence_length: int) -> float:
        """Return the negative log of the E-value, the expected number of chance segments scoring at least ``score``."""
        return self.decay * score - math.log(self.rate * sequence_length)

    def p_value(self, score: float, sequence_length: int) -> float:
        """Return the probability under the null distribution that the best segment scores at least ``score``."""
        return -math.expm1(-math.exp(-self.normalized(score, sequence_length)))

    def surprise(self, scores: Sequence[float], sequence_length: int) -> float:
        """Return the negative log p-value of the most significant set of top segments, or 0 if there are none.

        Multiple segments use the tail approximation for their sum (Karlin and Altschul, 1993), where it is accurate.
        """
        max_surprisal = total = 0.0
        for count, score in enumerate(sorted(scores, reverse=True), 1):
            total += self.normalized(score, sequence_length)
            if total > 2 * count:
                tail_surprisal = (
                    total
                    - (count - 1) * math.log(total)
                    + math.lgamma(count + 1)
                    + math.lgamma(count)
                )
                max_surprisal = max(max_surprisal, tail_surprisal)
            elif count == 1:
                max_surprisal = -math.log(self.p_value(score, sequence_length))
        return max_surprisal


def fit_null_distribution(
    null_scores: Sequence[float], n_positions: int, threshold: float
) -> ExtremeValueDistribution:
    """Fit the null distribution to all segments scoring at least ``threshold`` in sequences with no signal.

    A small pseudocount shrinks the decay towards 1, its theoretical value for log-odds scores.
    """
    pseudocount = 5
    decay = (len(null_scores) + pseudocount) / (
        sum(score - threshold for score in null_scores) + pseudocount
    )
    return ExtremeValueDistribution(
        (len(null_scores) + 1) / (n_positions + 1) * math.exp(decay * threshold), decay
    )
