"""Vectorized byte-by-byte processing of many texts in lockstep, with one array operation per step."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from forecourt.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)


class Lanes:
    """Partitions texts into lanes, sorted longest first. A lane is a whole text or a slice of at most `length` bytes."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, length: int | None = None):
        length = length or int((ends - starts).max(initial=1))
        lane_counts = -((starts - ends) // length)
        text_ids = offsets_to_group_ids(lengths_to_offsets(lane_counts))
        lane_starts = starts[text_ids] + length * concat_ranges(0, lane_counts)
        lengths = np.minimum(ends[text_ids] - lane_starts, length)
        order = np.argsort(-lengths, kind="stable")
        self.count = len(order)
        self.texts = text_ids[order]
        self.firsts = lane_starts[order]
        self.lengths = lengths[order]
        self._text_count, self._running = (
            len(starts),
            self.count - np.cumsum(np.bincount(lengths))[:-1],
        )

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the next byte position of every active lane at each step. Active lanes always come first."""
        return (
            self.firsts[:num_active] + step
            for step, num_active in enumerate(self._running)
        )

    def strides(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield byte positions `width` steps at a time, one row per active lane, with a mask of those past its end."""
        for start in range(0, len(self._running), width):
            steps = np.arange(start, start + width)
            num_active = self._running[start]
            yield self.firsts[:num_active, None] + steps, steps >= self.lengths[
                :num_active, None
            ]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-lane values by text."""
        return np.bincount(self.texts, values, self._text_count)
