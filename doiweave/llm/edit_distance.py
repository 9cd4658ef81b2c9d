"""Bounded edit distance checks between lines of text."""

import numpy as np

from doiweave.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, iter_batch_slices

_MAX_CHARS_IN_MEMORY = 1 << 19


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if first[low:mid] == second[low:mid] else (low, mid - 1)
    return low


def is_within_edit_distance(first: str, second: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_distance``.

    Uses the banded bit-parallel algorithm (Hyyrö, 2003). The bits represent the ``2 * max_distance + 1`` diagonals that
    such an alignment can reach. ``vp`` and ``vn`` hold the positive and negative vertical deltas of one column. The
    distance is tracked along the diagonal that ends in the last cell. It never decreases along that diagonal, so the
    loop can exit as soon as it exceeds ``max_distance``.
    """
    length_diff = len(first) - len(second)
    if abs(length_diff) > max_distance:
        return False
    for _ in ("front", "back"):
        prefix_length = _common_prefix_length(first, second)
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]

    band_mask = (2 << 2 * max_distance) - 1
    vn = (1 << max_distance) - 1
    vp, distance = band_mask & ~vn, abs(length_diff)
    for column, character in enumerate(second):
        band_start, match_mask = column - max_distance, 0
        row = first.find(character, max(band_start, 0), column + max_distance + 1)
        while row >= 0:
            match_mask |= 1 << (row - band_start)
            row = first.find(character, row + 1, column + max_distance + 1)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        distance += not d0 >> (max_distance + length_diff) & 1
        if distance > max_distance:
            return False
        hp = vn | ~(d0 | vp)
        hn = d0 & vp
        shifted_d0 = (d0 & band_mask) >> 1
        vp = (hn | ~(shifted_d0 | hp)) & band_mask
        vn = shifted_d0 & hp
    return True


def parity_sketches(lines: list[str]) -> np.ndarray:
    """Compute two 64-bit parity sketches per non-empty line, in which each character or bigram flips one bit.

    One edit flips at most two bits of the character sketch and four of the bigram sketch, so most pairs of lines can be
    pruned without computing their edit distance.
    """
    lengths = np.fromiter(map(len, lines), np.int64)
    sketches = np.zeros((2, len(lines)), np.uint64)
    for batch_slice in iter_batch_slices(lengths, _MAX_CHARS_IN_MEMORY):
        code_points = np.frombuffer(
            "".join(lines[batch_slice]).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        starts = lengths_to_offsets(lengths[batch_slice])[:-1]
        previous = np.roll(code_points, 1)
        previous[starts] = 0
        for sketch, ngrams in zip(
            sketches, (code_points, previous << 21 | code_points)
        ):
            sketch[batch_slice] = np.bitwise_xor.reduceat(
                np.uint64(1) << (ngrams * GOLDEN_RATIO_64 >> 58), starts
            )
    return sketches
