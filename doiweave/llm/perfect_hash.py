"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

import itertools
from dataclasses import dataclass

import numpy as np

from doiweave.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets

_SEEDS_PER_ATTEMPT = 32


def _compute_slots(hashes: np.ndarray, seeds: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64) * GOLDEN_RATIO_64) % n_slots).astype(
        np.int64
    )


def _find_collision_free_seed(
    hashes: np.ndarray, is_free: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the first seed that maps a bucket's keys to distinct free slots, along with those slots."""
    for start_seed in itertools.count(0, _SEEDS_PER_ATTEMPT):
        slots = _compute_slots(
            hashes,
            np.arange(start_seed, start_seed + _SEEDS_PER_ATTEMPT)[:, None],
            len(is_free),
        )
        is_valid = is_free[slots].all(axis=1) & np.diff(np.sort(slots)).all(axis=1)
        if is_valid.any():
            return start_seed + is_valid.argmax(), slots[is_valid.argmax()]


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` known 64-bit hashes one-to-one onto ``0 .. n - 1``. Unknown hashes map to an arbitrary slot.

    Each bucket stores its displacement seed or, if it has a single key, the bitwise complement of that key's slot.
    """

    seeds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "PerfectHash":
        n = len(hashes)
        if len(np.unique(hashes)) < n:
            raise ValueError("The keys of a perfect hash must differ.")
        buckets = (hashes % n).astype(np.int64)
        sizes = np.bincount(buckets, minlength=n)
        by_bucket = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(sizes)
        seeds = np.zeros(n, np.int32)
        is_free = np.ones(n, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            seeds[bucket], slots = _find_collision_free_seed(
                by_bucket[offsets[bucket] : offsets[bucket + 1]], is_free
            )
            is_free[slots] = False
        seeds[sizes == 1] = ~np.flatnonzero(is_free)
        return cls(seeds)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self.seeds[hashes % len(self.seeds)]
        return np.where(
            seeds < 0, ~seeds, _compute_slots(hashes, seeds, len(self.seeds))
        )
