"""Document fingerprinting with content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash determines the chunk boundaries, so an insertion only moves nearby boundaries. Chunking is
*normalized*: a boundary is less likely before the target chunk size and more likely after it, which reduces size
variance. A fingerprint is the sorted set of chunk digests, each with the chunk's length stored in its low bits.

These are column functions, so duplicate rows and other columns are preserved. Null and empty texts have an empty
fingerprint, and texts are never truncated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    lit,
    lpad,
    sort_array,
    transform,
    try_divide,
)

from doiweave.llm.arrays import (
    GOLDEN_RATIO_64,
    unflatten_lists,
    flatten_bytes,
    hash_spans,
    mix64,
    iter_text_slices,
)
from doiweave.llm.frames import unique_column_name

_GEAR_TABLE = (
    mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64) >> 48
).astype(np.uint16)
_WINDOW = 16
_NORMALISATION = 2
_LENGTH_MASK = (1 << 12) - 1


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum, target and maximum chunk sizes in bytes. Only a text's last chunk can be below the minimum."""

    least: int = 16
    usual: int = 48
    most: int = 256

    def __post_init__(self):
        if not _WINDOW <= self.least <= self.usual <= self.most <= _LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must ascend, from at least {_WINDOW} to at most {_LENGTH_MASK}."
            )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + gear[byte]`` at every byte, doubling the window on each pass."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, sizes: ChunkSizes
) -> np.ndarray:
    """Return the chunk start offsets of concatenated texts, plus the final end offset. Vectorized across texts."""
    hashes = gear_hashes(data)
    base_threshold = (1 << _WINDOW) / sizes.usual
    strict_candidates, loose_candidates = (
        np.append(np.flatnonzero(hashes < round(threshold)) + 1, len(data) + sizes.most)
        for threshold in (
            base_threshold / _NORMALISATION,
            base_threshold * _NORMALISATION,
        )
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    starts = offsets[:-1]
    ends = offsets[1:]
    is_boundary[offsets] = True
    while len(starts):
        next_strict = strict_candidates[
            np.searchsorted(strict_candidates, starts + sizes.least)
        ]
        next_loose = loose_candidates[
            np.searchsorted(loose_candidates, starts + sizes.usual)
        ]
        cut_points = np.minimum(
            np.minimum(next_strict, next_loose), starts + sizes.most
        )
        starts = cut_points[cut_points < ends]
        ends = ends[cut_points < ends]
        is_boundary[starts] = True
    return np.flatnonzero(is_boundary)


def _chunk_digests(texts: pa.Array, sizes: ChunkSizes) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    bounds = find_chunk_boundaries(data, offsets, sizes)
    digests = hash_spans(data, bounds[:-1], bounds[1:]).view(np.int64)
    return unflatten_lists(
        digests & ~_LENGTH_MASK | np.diff(bounds), np.searchsorted(bounds, offsets)
    )


def chunk_fingerprint(text: Column | str, sizes: ChunkSizes = ChunkSizes()) -> Column:
    """Compute the fingerprint of a text as a sorted array of distinct chunk digests."""

    @arrow_udf("ARRAY<BIGINT>")
    def chunk_digests(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _chunk_digests(texts[batch_slice], sizes)
                for batch_slice in iter_text_slices(texts, 4 << 20)
            ]
        )

    return sort_array(array_distinct(chunk_digests(text)))


def total_chunk_bytes(fingerprint: Column | str) -> Column:
    """Return the total length of a fingerprint's chunks in bytes."""
    return aggregate(
        fingerprint,
        lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )


def containment(fingerprint: Column | str, reference: Column | str) -> Column:
    """Return the fraction of ``fingerprint``'s bytes that lie in chunks shared with ``reference``.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    ratio = try_divide(
        total_chunk_bytes(array_intersect(fingerprint, reference)),
        total_chunk_bytes(fingerprint),
    )
    return coalesce(
        ratio, (array_size(fingerprint) == array_size(reference)).cast("double")
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with 16 hex digits per chunk."""
    return array_join(
        transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
    )


def compare_texts(
    docs: DataFrame, sizes: ChunkSizes = ChunkSizes(), **other_columns: str
) -> DataFrame:
    """Add the hex ``fingerprint`` of each ``text`` and compare it with other columns of the same row.

    Each ``name=column`` argument adds that column's ``<name>_fingerprint`` and ``near_<name>``, the fraction of
    ``text`` that the column contains. Existing columns with these names are overwritten, and all others are preserved.
    """
    temp_columns = {
        column: unique_column_name(docs, f"chunks_of_{column.lower()}")
        for column in ("text", *other_columns.values())
    }
    chunked = docs.withColumns(
        {
            name: chunk_fingerprint(column, sizes)
            for column, name in temp_columns.items()
        }
    )
    output_columns = {"fingerprint": fingerprint_to_hex(temp_columns["text"])}
    for name, column in other_columns.items():
        output_columns[f"{name}_fingerprint"] = fingerprint_to_hex(temp_columns[column])
        output_columns[f"near_{name}"] = containment(
            temp_columns["text"], temp_columns[column]
        )
    return chunked.withColumns(output_columns).drop(*temp_columns.values())
