"""Mergeable Misra-Gries summaries (Agarwal et al., 2012) for finding a stream's heavy hitters in bounded memory."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from dipwatch.llm.arrays import run_start_mask


class FrequencySummary(NamedTuple):
    """Sorted ``items`` and their ``counts``, underestimated by at most ``error``. Untracked items have count 0."""

    items: np.ndarray
    counts: np.ndarray
    error: int = 0

    def survivors(self, threshold: int) -> np.ndarray:
        """Return the items that may have occurred at least ``threshold`` times, with no false negatives."""
        if self.error >= threshold:
            raise ValueError(
                f"A summary with an error of {self.error} may have lost items that reach {threshold}."
            )
        return self.items[self.counts + self.error >= threshold]


def summarize(chunks: Iterable[np.ndarray], capacity: int) -> FrequencySummary:
    """Summarize a stream of n 32-bit items in ``capacity`` counters, with an error of at most n / (capacity + 1)."""
    summary = _count_exact([])
    buffer = []
    n_buffered = 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= capacity:
            summary = merge(summary, _count_exact(buffer), capacity)
            buffer = []
            n_buffered = 0
    return merge(summary, _count_exact(buffer), capacity)


def merge(
    left: FrequencySummary, right: FrequencySummary, capacity: int
) -> FrequencySummary:
    """Sum the counters, subtract the (capacity + 1)-th largest count, if any, and keep those that stay positive."""
    items = np.concatenate([left.items, right.items])
    order = np.argsort(items, kind="stable")
    items = items[order]
    starts = np.flatnonzero(run_start_mask(items))
    counts = np.add.reduceat(np.concatenate([left.counts, right.counts])[order], starts)
    cutoff = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(counts) > capacity
        else 0
    )
    top_indices = np.flatnonzero(counts > cutoff)
    return FrequencySummary(
        items[starts[top_indices]],
        counts[top_indices] - cutoff,
        left.error + right.error + cutoff,
    )


def _count_exact(chunks: list[np.ndarray]) -> FrequencySummary:
    return FrequencySummary(
        *np.unique(
            np.concatenate([np.empty(0, np.uint32), *chunks]), return_counts=True
        )
    )
