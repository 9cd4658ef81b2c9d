"""Vectorized array helpers that run on executors and process a batch of texts as one contiguous byte buffer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_binary_array(values: pa.Array) -> pa.Array:
    """Cast string or binary values to ``large_binary``, replacing nulls with empty bytes."""
    return values.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    binary = to_binary_array(values)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy the given byte ranges, which may overlap, into a binary array."""
    # The odd-indexed elements are the spans. The gaps between them may have negative length but are never read.
    offsets = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    return unflatten_bytes(data, offsets).take(np.arange(1, 2 * len(starts), 2))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of each list in the flattened values, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows, followed by the end index of the last."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes to keep intermediate arrays small regardless of Spark's batch size."""
    return iter_batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return an array whose element ``i`` is the little-endian uint64 at byte ``i``, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range by summing the hashes of its 8-byte lanes."""
    lanes = sliding_uint64_view(data)

    def hash_lanes(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (lanes[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_spans] - 1) >> 3
    lane_offsets = concat_ranges(np.ones_like(long_spans), n_extra_lanes) << 3
    extra_hashes = hash_lanes(
        np.repeat(starts[long_spans], n_extra_lanes) + lane_offsets,
        np.repeat(lengths[long_spans], n_extra_lanes) - lane_offsets,
    )
    hashes[long_spans] += segment_sums(extra_hashes, lengths_to_offsets(n_extra_lanes))
    return hashes


def hash_values(values: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(values)
    return hash_spans(data, offsets[:-1], offsets[1:])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Segments may be empty, and uint64 sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
