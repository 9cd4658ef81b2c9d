"""Brute-force Python reference implementation of source mixing."""

import numpy as np


def compute_word_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    """Allocate the total word count by weight, redistributing any excess until no source exceeds ``max_epochs``."""
    capped = set()
    while True:
        remaining_words = sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        shares = {
            source: remaining_words * weights[source] / uncapped_weight
            for source in sizes.keys() - capped
        }
        if not (
            over_cap := {
                source
                for source, share in shares.items()
                if share > max_epochs * sizes[source]
            }
        ):
            return shares | {source: max_epochs * sizes[source] for source in capped}
        capped |= over_cap


def compute_tolerance(sizes: list[int], target: float, max_epochs: int = 3) -> float:
    """Return the larger of 0.5% of the target and the minimum error using whole documents, plus 1 for rounding."""
    subset_sum_bitset = 1
    for size in sizes * max_epochs:
        subset_sum_bitset |= subset_sum_bitset << size
    reachable = np.flatnonzero(
        np.frombuffer(f"{subset_sum_bitset:b}".encode()[::-1], np.uint8) == ord("1")
    )
    return max(0.005 * target, np.abs(reachable - target).min()) + 1


def compute_schedule_position(weights: list[float], fraction: float) -> float:
    """Return the position in [0, 1] at which a schedule's cumulative demand reaches ``fraction`` of its words."""
    positions = np.linspace(0, 1, 100_001)
    cumulative_demand = np.cumsum(
        np.interp(positions, np.linspace(0, 1, len(weights)), weights)
    )
    return float(
        positions[np.searchsorted(cumulative_demand, fraction * cumulative_demand[-1])]
    )
