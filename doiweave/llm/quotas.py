"""Allocate document copies by size to meet a source's target word count.

Documents cannot be split, so this is a subset-sum problem. It is solved on the source's size histogram, which is far
smaller than the source: a source of ``n`` words has fewer than ``sqrt(2 * n)`` distinct document sizes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum size of the subset-sum table. Totals are exact for ranges up to this size, and bucketed for larger ranges.
_MAX_RESOLUTION = 1 << 17


@dataclass(frozen=True)
class Sizes:
    """Size histogram: each size in ``words``, its document count, and a random draw between 0 and 1 (``lots``)."""

    words: np.ndarray
    n_docs: np.ndarray
    lots: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Sizes":
        return Sizes(self.words[index], self.n_docs[index], self.lots[index])

    @property
    def total(self) -> int:
        return int(self.words @ self.n_docs)


def _allocate_proportionally(sizes: Sizes, target: int) -> np.ndarray:
    """Give each size its proportional share, rounded down, then round up in weighted random order where a copy fits."""
    epochs, remainder = divmod(target, max(sizes.total, 1))
    fractional_parts, integer_parts = np.modf(
        sizes.n_docs * (remainder / max(sizes.total, 1))
    )
    copies = sizes.n_docs * epochs + integer_parts.astype(np.int64)
    shortfall = target - int(copies @ sizes.words)
    candidates = np.flatnonzero(fractional_parts)
    for size_index in candidates[
        np.argsort(sizes.lots[candidates] / fractional_parts[candidates], kind="stable")
    ]:
        if sizes.words[size_index] <= shortfall:
            copies[size_index] += 1
            shortfall -= sizes.words[size_index]
    return copies


def _binary_split_counts(sizes: Sizes, max_epochs: int) -> Iterator[tuple[int, int]]:
    """Yield (size index, count) items of 1, 2, 4, ... documents, which can sum to any count. Earlier epochs first."""
    for size_index in np.tile(np.argsort(sizes.lots, kind="stable"), max_epochs):
        remaining = int(sizes.n_docs[size_index])
        count = 1
        while remaining > 0:
            yield size_index, min(count, remaining)
            remaining, count = remaining - count, 2 * count


def _solve_subset_sum(
    sizes: Sizes,
    max_epochs: int,
    low: int,
    high: int,
    preferred_total: float,
    slack: float,
) -> np.ndarray:
    """Return the copies per size whose total word count is closest to the range from ``low`` to ``high``.

    Among totals within ``slack`` of the range, choose the one closest to ``preferred_total``.
    """
    step = 2 * high // _MAX_RESOLUTION + 1
    totals = np.full(2 * high // step + 1, -1)
    totals[0], last_item, items = (
        0,
        np.zeros_like(totals),
        list(_binary_split_counts(sizes, max_epochs)),
    )
    for item_index, (size_index, count) in enumerate(items):
        new_totals = totals[totals >= 0] + count * sizes.words[size_index]
        new_totals = new_totals[new_totals < 2 * high]
        new_totals = new_totals[totals[new_totals // step] < 0]
        totals[new_totals // step], last_item[new_totals // step] = (
            new_totals,
            item_index,
        )

    totals = totals[totals >= 0]
    copies = np.zeros_like(sizes.n_docs)
    errors = np.maximum(np.maximum(low - totals, totals - high), slack)
    total = totals[np.lexsort((np.abs(totals - preferred_total), errors))[0]]
    while total:
        size_index, count = items[last_item[total // step]]
        copies[size_index] += count
        total -= count * sizes.words[size_index]
    return copies


def allocate_copies_by_size(
    sizes: Sizes, target: float, max_epochs: int, tolerance: float
) -> np.ndarray:
    """Return copies per size whose word count is within relative ``tolerance`` of the target, or as close as possible.

    If proportional allocation meets the tolerance, all documents get the same number of copies, give or take one.
    Otherwise long documents are chosen by dynamic programming so that the short ones, which can fill any gap to
    within the tolerance, supply the remainder.
    """
    capped_target = min(round(target), max_epochs * sizes.total)
    slack = tolerance * target
    copies = _allocate_proportionally(sizes, capped_target)
    if capped_target - copies @ sizes.words <= slack:
        return copies
    is_long = sizes.words > slack
    long, short = sizes[is_long], sizes[~is_long]
    short_capacity = max_epochs * short.total
    long_share = capped_target * long.total / sizes.total
    copies[is_long] = _solve_subset_sum(
        long,
        max_epochs,
        capped_target - short_capacity,
        capped_target,
        long_share,
        slack,
    )
    copies[~is_long] = _allocate_proportionally(
        short,
        int(np.clip(capped_target - copies[is_long] @ long.words, 0, short_capacity)),
    )
    return copies
