"""Pre-tokenization and caching, so each distinct piece in a batch of texts is tokenized only once.

A byte-level BPE first splits text by ``SPLIT_PATTERN`` and never merges across matches. A match never continues from
non-whitespace into whitespace, or from a letter or digit into punctuation. Texts can therefore be split at these
boundaries with vectorized operations, and the resulting pieces, mostly duplicates, can be tokenized independently.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doiweave.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_IDS_TYPE = pa.list_(pa.int32())
BATCH_BYTES = 4 << 20

_BLANK, _ALPHANUMERIC, _PUNCTUATION = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _BLANK
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION

# The last two UTF-8 bytes of each non-ASCII whitespace character. Text is never split directly after these.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(c.encode()[-2:], "big")
    for c in map(chr, range(128, 0x3001))
    if c.isspace()
]

_CHAIN_PIECES = 256
_MAX_CACHED_PIECES = 750_000
_MAX_CACHE_BYTES = 48 << 20
_SHORT_PIECE_BYTES = 16


def _follows_multibyte_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.isin(
        data.take(positions - 2, mode="clip").astype(np.int32) << 8
        | data[positions - 1],
        _MULTIBYTE_SPACE_SUFFIXES,
    )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return them as a flat array, with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES[data]
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_class == _BLANK) & (prev_class != _BLANK)) | (
        (next_class == _PUNCTUATION) & (prev_class == _ALPHANUMERIC)
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte[_follows_multibyte_space(data, after_multibyte)]] = (
        False
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, bounds), np.searchsorted(bounds, offsets)


def concat_list_runs(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each run of lists delimited by ``offsets`` into a single list."""
    return unflatten_lists(lists.flatten(), list_offsets(lists)[offsets])


def encode_in_chains(
    pieces: pa.Array, encode: Callable[[pa.Array], pa.Array], token_bytes: np.ndarray
) -> pa.Array:
    """Encode pieces in concatenated chains to amortize the tokenizer's per-text overhead.

    A piece that starts with whitespace can be appended to one that does not end with whitespace, because the tokenizer
    splits at that boundary again. Token byte lengths are then used to map the tokens back to their pieces.
    """
    data, offsets = flatten_bytes(pieces)
    inner_offsets = offsets[1:-1]
    is_chained = (
        (_BYTE_CLASSES[data[inner_offsets]] == _BLANK)
        & (_BYTE_CLASSES[data[inner_offsets - 1]] != _BLANK)
        & ~_follows_multibyte_space(data, inner_offsets)
    )
    is_chained[::_CHAIN_PIECES] = False
    token_ids = encode(
        unflatten_bytes(
            data, np.concatenate([[0], inner_offsets[~is_chained], offsets[-1:]])
        )
    ).flatten()
    return unflatten_lists(
        token_ids, np.searchsorted(lengths_to_offsets(token_bytes[token_ids]), offsets)
    )


class PieceEncoder:
    """Encodes texts by tokenizing each distinct piece once and caching its token ids.

    When the cache is full, it retains only short pieces from the latest batch and from its oldest entries, which tend
    to be the most frequent.
    """

    def __init__(self, encode_pieces: Callable[[pa.Array], pa.Array]):
        self._encode_pieces = encode_pieces
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. A null text yields an empty list."""
        token_ids = self._encode(texts)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain the temporary arrays (half of
        # its memory) indefinitely.
        pa.default_memory_pool().release_unused()
        return token_ids

    def _encode(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        return concat_list_runs(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices), offsets
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        batch_indices = (
            pc.index_in(self._known, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_pieces(distinct_pieces.take(misses))]
        )
        self._known = pa.concat_arrays([self._known, distinct_pieces.take(misses)])
        token_ids = self._known_ids.take(cache_indices)

        if (
            len(self._known) > _MAX_CACHED_PIECES
            or self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES
        ):
            preferred = np.concatenate(
                [cache_indices, np.flatnonzero(batch_indices < 0)]
            )[: _MAX_CACHED_PIECES // 2]
            retained = preferred[
                pc.binary_length(self._known).to_numpy()[preferred]
                <= _SHORT_PIECE_BYTES
            ]
            self._known, self._known_ids = self._known.take(
                retained
            ), self._known_ids.take(retained)
        return token_ids
