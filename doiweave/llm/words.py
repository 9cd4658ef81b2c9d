"""Whitespace tokenization. Words are delimited by spaces and the ASCII controls from tab to carriage return."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    trim,
)

from doiweave.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    take_spans,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def has_words(text: Column | str) -> Column:
    return ltrim(text, lit(" \t\n\v\f\r")) != ""


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def single_spaced(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim the result. Null becomes an empty string."""
    return trim(
        regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed across the batch. ``data`` has a space appended to each text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        empty, space = pa.array([b"", b" "], pa.large_binary())
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(to_binary_array(texts), empty, space)
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every n-gram of ``width`` words within a single text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.first[:-1], n_windows), np.repeat(
            np.arange(len(n_windows)), n_windows
        )

    def single_spaced(self) -> "Words":
        """Return a copy in which each word is followed by exactly one space."""
        data = self.data.copy()
        keep_mask = ~is_whitespace(self.data)
        data[self.ends], keep_mask[self.ends] = 0x20, True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        return Words(
            data[keep_mask],
            offsets[self.first],
            offsets[:-1],
            offsets[1:] - 1,
            self.first,
        )

    def phrases(self, start_indices: np.ndarray, n_words: np.ndarray | int) -> pa.Array:
        """Return the text of the ``n_words`` words starting at each word index in ``start_indices``."""
        return take_spans(
            self.data,
            self.starts[start_indices],
            self.ends[start_indices + n_words - 1],
        )


def window_hashes(
    hashes: np.ndarray, start_indices: np.ndarray, n_words: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial hash of each window of word hashes. Prefix sums make the cost independent of window size."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    scale = np.cumprod(np.full(len(hashes), inverse))[start_indices]
    return mix64(
        (prefix_sums[start_indices + n_words] - prefix_sums[start_indices]) * scale
    )
